"""Finding the windows of a text that occur elsewhere, without sending every window.

A text is a row of symbols, and a window is a fixed number of them. Of all short
grams inside a window, the one with the lowest hash is its anchor. Equal windows
have equal anchors, and neighbouring windows mostly share one. So the first pass
sends a short key for each anchor and learns which occur twice, as a bit map of
bounded size. Short grams are often common where the text around them is not. So the
second pass takes, for every few neighbouring windows of such an anchor, the long
core that all of them contain, and learns in the same way which cores occur twice.
The third pass sends a full key for each window whose core the map holds, and is
exact (64-bit hashes). When a map fills up, more windows are sent than need be, but
none is missed.

In all passes a block of texts sends each distinct key once, so a key that a third
of all texts share is sent once by each block. In the last pass the task for a
range of keys answers with one bit for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.common import checkpointed, tidy

Judge = Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]]
"""From the distinct keys of each batch, and the smallest owner of each, to which of them occur elsewhere."""

Keyed = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

Symbols = Callable[[str], np.ndarray]
"""From a text to its symbols as unsigned 64-bit integers."""

T = TypeVar("T")

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
BLOCK_CHARS = 2_000_000
KEYS_PER_RANGE = 1_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Roller:
    """Hashes of all stretches of one length in a row of symbols, by prefix sums modulo 2^64."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, symbols: np.ndarray):
        if len(self.powers) <= len(symbols):
            size = 2 * len(symbols) + 1
            for name, base in (("powers", FACTOR), ("inverses", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Roller, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.r_[np.uint64(0), np.cumsum(symbols * self.powers[: len(symbols)], dtype=np.uint64)]

    def hashes(self, length: int) -> np.ndarray:
        stretch = self.sums[length:] - self.sums[:-length]
        return mixed(stretch * self.inverses[: len(stretch)])

    def hashes_at(self, places: np.ndarray, length: int) -> np.ndarray:
        """Those of ``hashes`` at the given places."""
        return mixed((self.sums[places + length] - self.sums[places]) * self.inverses[places])


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


def anchor_runs(text: Roller, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (start, count) of neighbouring windows with one anchor, and the place and hash of each anchor."""
    if len(text.sums) <= window:
        return np.zeros((0, 2), np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = text.hashes(gram)
    low = np.uint64(0xFFFFFFFF)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # ties go to the first
    anchors = sliding_minimum(ranked, window - gram + 1) & low
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    counts = np.diff(np.r_[starts, len(anchors)])
    places = anchors[starts].astype(np.int64)
    # Anchors are the lowest hashes around; scrambled again, they spread over the whole map.
    return np.column_stack([starts, counts]).astype(np.int32), places, mixed(grams[places])


def ranges_of(runs: np.ndarray) -> np.ndarray:
    """All places in runs of (start, count), in order."""
    counts = runs[:, 1].astype(np.int64)
    return np.arange(counts.sum()) + np.repeat(runs[:, 0] - (np.cumsum(counts) - counts), counts)


def runs_of(places: np.ndarray) -> np.ndarray:
    """Ascending places as runs of (start, count)."""
    if not len(places):
        return np.zeros((0, 2), np.int32)
    starts = np.flatnonzero(np.r_[True, np.diff(places) != 1])
    return np.column_stack([places[starts], np.diff(np.r_[starts, len(places)])]).astype(np.int32)


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes())


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), kind)


class BitMap:
    """A set of 64-bit hashes by their first bits; it may hold more than was put in, never less."""

    def __init__(self, slices: list[tuple[int, bytes]], bits: int):
        self.shift, each = np.uint64(64 - bits), 2 ** (bits - SLICE_BITS) // 8
        self.map = np.zeros(2**bits // 8, np.uint8)
        for number, part in slices:
            self.map[number * each : (number + 1) * each] = np.frombuffer(part, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> self.shift).astype(np.int64)
        return (self.map[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


SLICE_BITS = 6
MOST_BITS = 28


def bits_for(count: int) -> int:
    """Bits of a map's index: about 32 places for each of ``count`` hashes, up to a map of 32 MB."""
    return int(min(MOST_BITS, max(16, int(32 * count).bit_length())))


def slice_of(hashes: np.ndarray, bits: int) -> bytes:
    """The part of a map for hashes that share their first ``SLICE_BITS`` bits."""
    part = np.zeros(2 ** (bits - SLICE_BITS), bool)
    part[((hashes << np.uint64(SLICE_BITS)) >> np.uint64(64 - bits + SLICE_BITS)).astype(np.int64)] = True
    return np.packbits(part).tobytes()


def row_map(rows: DataFrame, count: int) -> BitMap:
    """The map of a table's ``row`` hashes."""
    bits = bits_for(count)

    def fill(group: pa.Table) -> pa.Table:
        rows = group["row"].to_numpy()
        return pa.table({"number": [int(rows[0]) >> (64 - SLICE_BITS) & (2**SLICE_BITS - 1)], "part": [slice_of(rows.view(np.uint64), bits)]})

    # Only the bits that the map looks at are gathered, so a slice has no more rows than places.
    places = rows.select(F.shiftleft(F.shiftrightunsigned("row", 64 - bits), 64 - bits).alias("row")).distinct()
    slices = places.groupBy(F.shiftrightunsigned("row", 64 - SLICE_BITS)).applyInArrow(fill, "number long, part binary")
    return BitMap([tuple(r) for r in slices.collect()], bits)


def repeated_anchors(docs: DataFrame, keys_of: Callable[[str], np.ndarray]) -> BitMap:
    """The map of all keys that occur twice or more in the texts.

    A task sends each distinct key of a block once, with how often it occurs.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches, keys_of):
            keys, counts = np.unique(np.concatenate(texts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["row", "times"])

    keys = docs.select("text").mapInArrow(tidy(send), "row long, times long")
    repeated = checkpointed(keys.groupBy("row").agg(F.sum("times").alias("times")).where("times > 1").select("row"))
    return row_map(repeated, repeated.count())


def occurring_elsewhere(docs: DataFrame, keyed: Keyed, judge: Judge, groups: int, by_owner: bool) -> DataFrame:
    """Which places of each row have a key that occurs elsewhere: (row, runs) for the rows that have any.

    ``keyed`` makes of the documents' batches others with row and owner (long),
    runs (pairs of int32, start and count) and keys (uint64), one for each place
    in the runs. With ``by_owner`` a key
    counts if a smaller owner has it, and else if it occurs twice. A task numbers
    its keys as they first appear, so that the numbers of a repeated passage
    follow each other and pack well.
    """
    shift = np.uint64(64 - max(1, (groups - 1).bit_length()))
    fields = ["target", "batch", "part", "keys", "owners", "rows", "sizes", "runs", "own", "route"]
    schema = "target long, batch long, part int, " + ", ".join(f"{f} binary" for f in fields[3:])
    arrow_schema = pa.schema([(f, pa.int64() if i < 2 else pa.int32() if i == 2 else pa.binary()) for i, f in enumerate(fields)])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in keyed(batches):
            keys_of = [np.frombuffer(k, np.uint64) for k in batch["keys"].to_pylist()]
            keys, first_at, place = np.unique(np.concatenate([*keys_of, np.zeros(0, np.uint64)]), return_index=True, return_inverse=True)
            if not len(keys):
                continue
            order = np.argsort(first_at)
            numbers = np.empty(len(keys), np.int32)
            numbers[order] = np.arange(len(keys))
            keys, place, sizes = keys[order], numbers[place], np.array([len(k) for k in keys_of], np.int32)
            first = np.zeros(len(keys), np.int64)
            if by_owner:
                owners = np.repeat(batch["owner"].to_numpy(), sizes)
                first[:] = np.iinfo(np.int64).max
                np.minimum.at(first, place, owners)
                own = owners > first[place]
            else:
                own = (np.bincount(place) > 1)[place]
            name, number = task << 32 | number, number + 1
            target = (keys >> shift).astype(np.uint32)
            by_target = np.argsort(target, kind="stable")
            cuts = np.r_[0, np.flatnonzero(np.diff(target[by_target])) + 1, len(keys)]
            rows = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                some = by_target[a:b]
                rows.append((int(target[some[0]]), name, int(target[some[0]]), keys[some].tobytes(), packed(first[some])))
            steps = np.diff(place, prepend=0).astype(np.int32)
            local = [packed(batch["row"].to_numpy()), packed(sizes), packed(np.frombuffer(b"".join(batch["runs"].to_pylist()), np.int32)), packed(np.packbits(own)), packed(target)]
            rows.append((-1 - name % groups, name, -1, packed(steps), None, *local))
            columns = [pa.array([r[i] if i < len(r) else None for r in rows], kind) for i, kind in enumerate(arrow_schema.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def answer(group: pa.Table) -> pa.Table:
        if group["target"][0].as_py() < 0:  # what a task keeps about its own rows passes through
            return group
        keys = [np.frombuffer(k, np.uint64) for k in group["keys"].to_pylist()]
        owners = [unpacked(o, np.int64) for o in group["owners"].to_pylist()]
        found = [packed(f) for f in judge(keys, owners)]
        return group.set_column(3, "keys", pa.array(found, pa.binary())).set_column(4, "owners", pa.nulls(len(keys), pa.binary()))

    def collect(group: pa.Table) -> pa.Table:
        mine, *parts = sorted(group.to_pylist(), key=lambda r: r["part"])
        place, route = np.cumsum(unpacked(mine["keys"], np.int32)), unpacked(mine["route"], np.uint32)
        elsewhere = np.empty(len(route), bool)
        elsewhere[np.argsort(route, kind="stable")] = np.concatenate([unpacked(p["keys"], bool) for p in parts])
        found = elsewhere[place] | np.unpackbits(unpacked(mine["own"], np.uint8), count=len(place)).astype(bool)
        rows, ends = unpacked(mine["rows"], np.int64), np.cumsum(unpacked(mine["sizes"], np.int32))
        runs = unpacked(mine["runs"], np.int32).reshape(-1, 2)
        places = ranges_of(runs)
        out = [(row, runs_of(some[f])) for row, some, f in zip(rows, np.split(places, ends[:-1]), np.split(found, ends[:-1]), strict=True) if f.any()]
        return pa.table({"row": pa.array([r for r, _ in out], pa.int64()), "runs": pa.array([r.tobytes() for _, r in out], pa.binary())})

    answered = docs.mapInArrow(tidy(send), schema).groupBy("target").applyInArrow(answer, schema)
    return answered.groupBy("batch").applyInArrow(collect, "row long, runs binary").dropDuplicates(["row"])


def blocks(batches: Iterator[pa.RecordBatch], made_of: Callable[[str], T]) -> Iterator[tuple[pa.RecordBatch, list[T]]]:
    """Slices of the batches with what is made of each text, for a bounded number of characters at a time (or one long text)."""
    for batch in batches:
        start, size, some = 0, 0, []
        for i, value in enumerate(batch["text"]):  # one by one, since a batch may hold many long texts
            text = value.as_py() or ""
            some.append(made_of(text))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield batch.slice(start, i + 1 - start), some
                start, size, some = i + 1, 0, []
        if some:
            yield batch.slice(start), some


def repeated_windows(docs: DataFrame, symbols: Symbols, window: int, gram: int, spread: int, judge: Judge, by_owner: bool) -> DataFrame:
    """(row, runs): for each text the starts of its windows that occur elsewhere, as runs of (start, count) in int32 pairs.

    ``docs`` has row (a hash of the text), owner and text. Up to ``spread`` neighbouring
    windows share a core. With ``by_owner`` only windows that a smaller owner has too
    are returned.
    """
    share = docs.sparkSession.sparkContext.broadcast
    units = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors = share(repeated_anchors(docs, lambda text: anchor_runs(Roller(symbols(text)), window, gram)[2]))
    core = window - spread + 1

    def candidates(text: Roller) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose anchor repeats, and where the core of each starts: at a multiple of ``spread`` before the anchor."""
        runs, places, anchor = anchor_runs(text, window, gram)
        held = anchors.value.holds(anchor)
        windows = ranges_of(runs[held])
        return windows, windows + (np.repeat(places[held], runs[held, 1]) - windows) % spread

    def core_keys(text: str) -> np.ndarray:
        rolled = Roller(symbols(text))
        return rolled.hashes_at(np.unique(candidates(rolled)[1]), core)

    cores = share(repeated_anchors(docs, core_keys))
    names = ["row", "owner", "runs", "keys"]

    def window_keys(text: str) -> tuple[bytes, bytes]:
        rolled = Roller(symbols(text))
        windows, starts = candidates(rolled)
        windows = windows[cores.value.holds(rolled.hashes_at(starts, core))]
        return runs_of(windows).tobytes(), rolled.hashes_at(windows, window).tobytes()

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in blocks(batches, window_keys):
            runs, keys = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["owner"], pa.array(runs, pa.binary()), pa.array(keys, pa.binary())], names)

    found = checkpointed(occurring_elsewhere(docs, send_windows, judge, int(max(16, units // (8 * KEYS_PER_RANGE))), by_owner))
    anchors.destroy()
    cores.destroy()
    return found
