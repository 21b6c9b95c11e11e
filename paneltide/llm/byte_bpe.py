"""Byte-level BPE encoding and decoding by a table of token ranks.

A text is split into pieces by a pattern, and each piece is merged on its own.
Pieces of one length form the rows of a numpy matrix. In each round every row
merges its leftmost pair of lowest rank and closes up by one place; rows that
have no pair left drop out. A worker remembers the ids of words it has met, so
that only new words are merged.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.common import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
LONG_PIECE = 512
REMEMBERED_BYTES = 80_000_000  # what a worker's table of words may take, by estimate
WORD_BYTES = 200  # a table entry beside the letters and ids of its word

# A space between two visible characters always starts a piece, so the words
# around it can be encoded apart.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` rank file, to be sent to the tasks (under 1 MB for 50,000 tokens)."""
    with open(path, "rb") as file:
        return file.read()


class PairRanks:
    """Hash table from a pair of token ids to the rank of the token they form."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        bits = max(4, int(len(pairs) * 2).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, NO_PAIR, np.int32)
        slots, left = self._slots(pairs), np.arange(len(pairs))
        while len(left):
            free = left[self.keys[slots[left]] < 0]
            self.keys[slots[free]] = pairs[free]
            placed = self.keys[slots[left]] == pairs[left]
            self.ranks[slots[left[placed]]] = ranks[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & self.mask

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_PAIR`` where the two do not merge or one is padding (-1)."""
        pairs = (first.astype(np.int64) << 32) | second
        found = np.full(pairs.shape, NO_PAIR, np.int32)
        open_ = np.flatnonzero((first >= 0) & (second >= 0))
        flat, out = pairs.reshape(-1), found.reshape(-1)
        slots = self._slots(flat[open_])
        while len(open_):
            keys = self.keys[slots]
            hit = keys == flat[open_]
            out[open_[hit]] = self.ranks[slots[hit]]
            go_on = ~hit & (keys >= 0)
            open_, slots = open_[go_on], (slots[go_on] + 1) & self.mask
        return found


class ByteBpe:
    """Encoder and decoder for one rank table. A token's id is its rank."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.ids = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.split = regex.compile(pattern).findall
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs, ranks = [], []
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                first, second = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if first is not None and second is not None:
                    pairs.append(first << 32 | second)
                    ranks.append(rank)
        self.pairs = PairRanks(np.array(pairs, np.int64), np.array(ranks, np.int32))
        self.token_lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.first_words: dict[str, bytes] = {}
        self.later_words: dict[str, bytes] = {}
        self.remembered = 0

    def merge_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each distinct piece, as little-endian int32 bytes."""
        done, by_width = {}, {}
        for piece in pieces:
            if (whole := self.ids.get(piece)) is not None:
                done[piece] = whole.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                done[piece] = self._merge_long(piece).tobytes()
            else:
                n = len(piece)
                by_width.setdefault(n if n <= 24 else 1 << (n - 1).bit_length(), []).append(piece)
        for width, bucket in by_width.items():
            step = max(1, 2_000_000 // width)
            for at in range(0, len(bucket), step):
                self._merge_bucket(bucket[at : at + step], width, done)
        return done

    def _merge_bucket(self, bucket: list[bytes], width: int, done: dict[bytes, bytes]) -> None:
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in bucket), np.uint8).reshape(-1, width)
        lengths = np.array([len(p) for p in bucket])
        ids = self.byte_ids[raw]
        if padded := bool((lengths < width).any()):
            ids[np.arange(width) >= lengths[:, None]] = -1
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(bucket))
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            each = np.arange(len(rows))
            best = ranks[each, at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            over = best == NO_PAIR
            ended, left = [bucket[row] for row in rows[over].tolist()], ids[over]
            if padded:
                done.update((piece, row[row >= 0].tobytes()) for piece, row in zip(ended, left, strict=True))
            else:
                size, flat = 4 * left.shape[1], left.tobytes()
                done.update(zip(ended, [flat[i : i + size] for i in range(0, len(flat), size)], strict=True))
            live = ~over
            rows, ids, ranks, at, best = rows[live], ids[live], ranks[live], at[live], best[live]
            if not len(rows):
                break
            each = np.arange(len(rows))
            beyond = np.arange(ids.shape[1] - 1) > at[:, None]
            ids = np.where(beyond, ids[:, 1:], ids[:, :-1])
            ids[each, at] = best
            ranks = np.where(beyond[:, 1:], ranks[:, 1:], ranks[:, :-1])
            for near in (at - 1, at):
                ok = np.flatnonzero((near >= 0) & (near < ranks.shape[1]))
                ranks[ok, near[ok]] = self.pairs.find(ids[ok, near[ok]], ids[ok, near[ok] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one long piece, taking all places of the lowest pair in a round.

        That equals merging them from the left one by one unless the new token
        forms a pair of still lower rank; then only the leftmost place merges.
        """
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs.find(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_PAIR:
                break
            at = np.flatnonzero(ranks == best)
            run_starts = np.r_[True, np.diff(at) != 1]
            at = at[(at - at[run_starts][np.cumsum(run_starts) - 1]) % 2 == 0]
            merged = self._merged(ids, at, best)
            where = np.flatnonzero(merged == best)
            near = np.unique(np.r_[where - 1, where])
            near = near[(near >= 0) & (near < len(merged) - 1)]
            if len(near) and self.pairs.find(merged[near], merged[near + 1]).min() < best:
                merged = self._merged(ids, at[:1], best)
            ids = merged
        return ids

    @staticmethod
    def _merged(ids: np.ndarray, at: np.ndarray, token: int) -> np.ndarray:
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        out = ids.copy()
        out[at] = token
        return out[keep]

    def _learn(self, memory: dict[str, bytes], words: set[str], before: str) -> None:
        """Add the ids of new words to ``memory``; words with white space at an end stay out."""
        new = [w for w in words if w not in memory and w and not w[0].isspace() and not w[-1].isspace()]
        self.remembered += WORD_BYTES * len(new) + 5 * sum(map(len, new))
        memory.update(zip(new, self.encode_apart([before + w for w in new]), strict=True))

    def _pieces(self, text: str) -> list[str]:
        """The pattern's matches in ``text``; most words are a single one, or one and a stop."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [text]
        if text[-1:] in ".,;:!?" and text[1:-1].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [text[:-1], text[-1]]
        return self.split(text)

    def encode_apart(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as int32 bytes, without the memory of words."""
        split = list(map(self._pieces, texts))
        distinct = {p: p.encode() for pieces in split for p in pieces}
        ids = self.merge_pieces(set(distinct.values()))
        ids = {p: ids[raw] for p, raw in distinct.items()}
        return [ids[pieces[0]] if len(pieces) == 1 else b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as int32 bytes; a missing text has none.

        New words are merged together for two million characters of text at a time.
        """
        block, size = [], 0
        for text in texts:
            block.append((text or "").split(" "))
            size += len(text or "")
            if size > 2_000_000:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> Iterator[bytes]:
        if self.remembered > REMEMBERED_BYTES:
            self.first_words, self.later_words, self.remembered = {}, {}, 0
        self._learn(self.first_words, {words[0] for words in block}, "")
        self._learn(self.later_words, set().union(*(words[1:] for words in block)), " ")
        first, later = self.first_words, self.later_words
        for words in block:
            try:
                yield first[words[0]] + b"".join(map(later.__getitem__, words[1:]))
            except KeyError:  # an empty text, or white space other than lone spaces
                head, *rest = LONE_SPACE.split(" ".join(words))
                yield b"".join(self.encode_apart([head, *(" " + w for w in rest)]))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def bpe_of(rank_file: bytes) -> ByteBpe:
    """One ``ByteBpe`` for each rank table in a worker, so that its words stay known."""
    return ByteBpe(rank_file)


def encoder(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """A column function from text to token ids (array of int). A null text has no ids."""
    table = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = bpe_of(table.value)
        for texts in batches:
            encoded = list(bpe.encode(t.as_py() for t in texts))
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return encode


def decoder(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """A column function from token ids to the bytes they stand for."""
    table = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = bpe_of(table.value)
        for lists in batches:
            yield pa.array([bpe.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.binary())

    return decode


def encode_documents(docs: DataFrame, rank_file: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in column ``into``.

    Null and empty texts get an empty array. Other columns pass unchanged; one
    named like ``into`` is replaced.
    """
    return docs.withColumn(into, encoder(docs.sparkSession, rank_file)(F.col(text)))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of tokens, a digest of the ids, and one of the bytes decoded from them.

    The rank table lies in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = F.col("token_ids")
    return encode_documents(docs, ranks).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoder(spark, ranks)(ids), 256).alias("decoded_sha256"),
    )
