"""Removing passages that repeat across documents, by bytes or by words.

By bytes: every copy of a long string goes. The keys of each batch are hashes of its
windows; batch after batch is scanned against a family of sorted levels and then
becomes a level itself, and levels of equal size merge, so that a batch meets few
levels however many came before.

By words: a passage stays in the document with the smallest id. Windows of equal
hash are the copies of one passage, and the smallest id among them is its owner.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.common import read_table, restored, set_aside
from paneltide.llm.repeats import mixed, repeated_windows, row_map

BYTE_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))


class SuffixLevels:
    """Sorted arrays of keys, each at most about as large as all newer ones together."""

    def __init__(self, total: int):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.found = np.zeros(total, bool)

    def add(self, keys: np.ndarray, places: np.ndarray) -> None:
        """Mark the new keys that some level holds, and the level's own, then keep the new ones."""
        for level, level_places in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            same = level[at] == keys
            self.found[places[same]] = True
            self.found[level_places[at[same]]] = True
        if len(keys):
            self.levels.append((keys, places))
        while len(self.levels) > 1 and len(self.levels[-1][0]) >= len(self.levels[-2][0]) / 2:
            (a, a_places), (b, b_places) = self.levels.pop(), self.levels.pop()
            both, places = np.r_[b, a], np.r_[b_places, a_places]
            order = np.argsort(both, kind="stable")
            both, places = both[order], places[order]
            first = np.r_[True, both[1:] != both[:-1]]  # copies are marked already; one stands for all
            self.levels.append((both[first], places[first]))


def scan_levels(keys: list[np.ndarray], owners: list[np.ndarray]) -> list[np.ndarray]:
    """Which keys of each batch occur in another batch."""
    ends = np.cumsum([0, *map(len, keys)])
    index = SuffixLevels(int(ends[-1]))
    for batch, start in zip(keys, ends, strict=False):
        order = np.argsort(batch)
        index.add(batch[order], start + order)
    return np.split(index.found, ends[1:-1])


def earlier_below_node(keys: list[np.ndarray], owners: list[np.ndarray]) -> list[np.ndarray]:
    """Which keys of each batch have a smaller owner in another batch: suffixes below one node, by owner."""
    every, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((owner, every))
    nodes = np.flatnonzero(np.r_[True, np.diff(every[order]) != 0])
    smallest = np.empty(len(every), np.int64)
    smallest[order] = np.repeat(owner[order][nodes], np.diff(np.r_[nodes, len(every)]))
    return np.split(smallest < owner, np.cumsum([len(k) for k in keys])[:-1])


def byte_symbols(text: str) -> np.ndarray:
    return BYTE_SYMBOLS[np.frombuffer(text.encode(), np.uint8)]


def word_symbols(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def covered(runs: bytes | None, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in one of the windows that start in ``runs``."""
    edges = np.zeros(size + 1, np.int64)
    if runs:
        pairs = np.frombuffer(runs, np.int32).reshape(-1, 2)
        np.add.at(edges, pairs[:, 0], 1)
        np.add.at(edges, pairs[:, 0] + pairs[:, 1] - 1 + window, -1)
    return np.cumsum(edges[:-1]) > 0


def _keyed(docs: DataFrame) -> DataFrame:
    """Id, text and the other columns set aside, with a key of id and text; equal rows share it and fare alike."""
    return set_aside(docs, "doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))


def _with_cut(found: DataFrame, columns: list[str]) -> DataFrame:
    """The columns set aside, and ``cut``."""
    others = [c for c in columns if c != "cut"]
    return restored(found.withColumn("others", F.col("others").withField("cut", F.col("cut"))), [*others, "cut"], "doc_id", "text")


def _with_runs(docs: DataFrame, runs: DataFrame, cut: Callable, uncut: Column, schema: str) -> DataFrame:
    """``docs`` with ``cut``. Only texts that seem to have a run travel to meet it; the map that tells them is of bounded size.

    The others get ``uncut``, a column of the same fields. Spark computes it without
    Python, so no task needs a second Python worker and its memory.
    """
    known = docs.sparkSession.sparkContext.broadcast(row_map(runs.select("row"), runs.count()))

    def has_runs(rows: pa.Array) -> pa.Array:
        return pa.array(known.value.holds(rows.to_numpy().view(np.uint64)))

    docs = docs.withColumn("listed", F.arrow_udf(has_runs, "boolean")("row"))
    met = docs.where("listed").join(runs, "row", "left").withColumn("cut", F.arrow_udf(cut, schema)("text", "runs"))
    return docs.where("not listed").withColumn("cut", uncut.cast(f"struct<{schema}>")).unionByName(met.drop("runs")).drop("listed")


def remove_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 64, spread: int = 50) -> DataFrame:
    """``docs`` with ``cut``: what is left of each text after removing every string of ``length`` bytes that occurs twice or more.

    Texts count as UTF-8; matches stay inside a document but count within one
    too. ``cut`` holds n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept (binary). Null and empty texts keep nothing and lose nothing. Rows that
    repeat remove each other's strings. An empty table gives no rows; a column
    named ``cut`` is replaced.
    """
    columns, docs = docs.columns, _keyed(docs)
    runs = repeated_windows(docs.select("row", F.lit(0).cast("long").alias("owner"), "text"), byte_symbols, length, gram, spread, scan_levels, by_owner=False)

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            gone = covered(found, length, len(raw))
            rows.append({"n_bytes": len(raw), "n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), "kept": raw[~gone].tobytes()})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    raw = F.coalesce("text", F.lit("")).cast("binary")
    uncut = F.struct(F.octet_length(raw), F.lit(0), F.lit(0), raw)
    return _with_cut(_with_runs(docs, runs, cut, uncut, "n_bytes: long, n_removed: long, n_spans: long, kept: binary"), columns)


def remove_repeated_words(docs: DataFrame, length: int = 13, gram: int = 5, spread: int = 4, separate: bool = True) -> DataFrame:
    """``docs`` with ``cut``: what is left of each text after removing passages of ``length`` words that a document of smaller id has.

    Words are runs of anything but ASCII white space. ``cut`` holds n_words,
    n_removed and kept, the words left joined by a blank; without ``separate``
    the kept words keep the white space before them. A document without an id
    comes before all others. Null and empty texts have no words. Rows that share an
    id keep what only they share. An empty table gives no rows; a column named
    ``cut`` is replaced.
    """
    columns, docs = docs.columns, _keyed(docs)
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    runs = repeated_windows(docs.select("row", owner.alias("owner"), "text"), word_symbols, length, gram, spread, earlier_below_node, by_owner=True)

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            raw = (text or "").encode()
            words = raw.split()
            gone = covered(found, length, len(words))
            if separate:
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]) if found else b" ".join(words)
            else:
                kept = _without(raw, words, gone) if found else raw
            rows.append({"n_words": len(words), "n_removed": int(gone.sum()), "kept": kept.decode()})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    text = F.coalesce("text", F.lit(""))
    words = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    n_words = F.when(words == "", 0).otherwise(F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    uncut = F.struct(n_words, F.lit(0), words if separate else text)
    return _with_cut(_with_runs(docs, runs, cut, uncut, "n_words: long, n_removed: long, kept: string"), columns)


def _without(raw: bytes, words: list[bytes], gone: np.ndarray) -> bytes:
    """``raw`` without the words in ``gone`` and the white space before them."""
    parts, at = [], 0
    for word, removed in zip(words, gone.tolist(), strict=True):
        end = raw.index(word, at) + len(word)
        if not removed:
            parts.append(raw[at:end])
        at = end
    return b"".join([*parts, raw[at:]]).lstrip() if gone[:1].any() else b"".join([*parts, raw[at:]])


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes lie in strings of 400 that occur elsewhere, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in passages of 13 that an earlier document has, and a digest of the rest."""
    found = remove_repeated_words(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"))
