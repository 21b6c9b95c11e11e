"""Packing documents into fixed-length training sequences: concatenate and cut.

All documents' ids, each followed by an end id, form one long stream that is cut
every ``length`` ids. The first pass encodes the documents and notes where each
starts within its partition. The partitions' totals, summed up in order, give
each partition's place in the stream, so the second pass cuts every document
without moving any data. Only the last sequence is not full.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paneltide.llm.common import read_table, rewritten, tidy
from paneltide.llm.repeats import ranges_of

REMEMBERED_PARTS = 600_000
BLOCK_BYTES = 2_000_000
WORD_END = "</w>"

WHITE, LETTERS, MARKS, WHOLE, DIGIT, END = range(6)
"""Kinds of bytes: WHOLE are those whose word is left to the tokenizer; each DIGIT and END is a part of its own."""


def _kinds() -> np.ndarray:
    kinds = np.full(256, WHOLE, np.uint8)
    for kind, some in (
        (WHITE, b" \t\n\v\f\r"),
        (LETTERS, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ\xc3"),  # C3 leads the letters from À to ÿ
        (LETTERS, bytes(range(0x80, 0xC0))),  # what follows a leading byte, which settles the kind
        (MARKS, b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"),
        (DIGIT, b"0123456789"),
        (END, b"\xff"),  # never occurs in UTF-8
    ):
        kinds[list(some)] = kind
    return kinds


KINDS = _kinds()


class WordEncoder:
    """Encodes texts part by part, for tokenizers that ignore case and never merge across white space, marks or digits.

    Most words are letters with some marks behind them. Each run of letters, in lower
    case, and each run of marks is a part, so that forms of one word share the work.
    Arrow finds the distinct parts of many texts at once. New ones go to the tokenizer
    many at a time; an id that ends a word tells where the next part begins.
    """

    def __init__(self, definition: str, end_id: int):
        self.whole, self.end_id = Tokenizer.from_str(definition), end_id
        self.whole.encode_special_tokens = True  # a special token spelt out in a text is ordinary text
        steps = json.loads(definition)
        split = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        steps |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, to_bytes]}}
        self.parts = Tokenizer.from_str(json.dumps(steps))  # for parts that are in lower case and split already
        self.ends_word = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.whole.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # of all known parts, one after the other

    def _places(self, parts: pa.Array, kinds: np.ndarray) -> np.ndarray:
        """Where each of the distinct parts stands among the known ones, once the new ones are encoded."""
        places = np.array(pc.fill_null(pc.index_in(parts, value_set=self.known), -1))
        new = np.flatnonzero(places < 0)
        if len(self.known) + len(new) > REMEMBERED_PARTS:
            self.forget()
            new = np.arange(len(parts))
        plain = np.isin(kinds[new], (LETTERS, MARKS, DIGIT))
        others, new = new[~plain], np.r_[new[plain], new[~plain]]
        places[new] = len(self.known) + np.arange(len(new))
        added = parts.take(pa.array(new))
        texts, found = added[: plain.sum()].cast(pa.string()).to_pylist(), [self.ids]
        for at in range(0, len(texts), 200):
            found.append(np.array(self.parts.encode_batch_fast([" ".join(texts[at : at + 200])], add_special_tokens=False)[0].ids, np.uint32))
        ends = [self.ends, len(self.ids) + 1 + np.flatnonzero(self.ends_word[np.concatenate([found[0][:0], *found[1:]])])]
        sizes = []
        for kind, part in zip(kinds[others].tolist(), added[plain.sum() :].to_pylist(), strict=True):
            ids = [self.end_id] if kind == END else [] if kind == WHITE else self.whole.encode(part.decode(), add_special_tokens=False).ids
            found.append(np.array(ids, np.uint32))
            sizes.append(len(ids))
        self.ids = np.concatenate(found)
        self.ends = np.concatenate([*ends, len(self.ids) - sum(sizes) + np.cumsum(sizes, dtype=np.int64)])
        self.known = pa.concat_arrays([self.known, added])
        if len(self.ends) != len(self.known) + 1:
            raise ValueError("the tokenizer does not end every word with an id of its own")
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and where each text's ids end."""
        ended = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.binary()), b"", b"\xff")
        raw = np.frombuffer(ended.buffers()[2], np.uint8)[: pc.sum(pc.binary_length(ended)).as_py()]
        kinds = KINDS[raw]
        accented = np.flatnonzero(raw == 0xC3) + 1
        kinds[accented[np.isin(raw[accented], (0x97, 0xB7))]] = WHOLE  # the signs × and ÷
        odd = np.flatnonzero(kinds == WHOLE)
        if len(odd):
            breaks = np.flatnonzero((kinds == WHITE) | (kinds == END))
            words = np.unique(np.searchsorted(breaks, odd))
            starts = np.r_[0, breaks + 1][words]
            kinds[ranges_of(np.column_stack([starts, breaks[words] - starts]))] = WHOLE
        letters = kinds == LETTERS
        raw = raw + (((raw - np.uint8(65) < 26) & letters).view(np.uint8) << 5)
        raw[accented[letters[accented] & (raw[accented] < 0x9F)]] += 32
        cuts = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] >= DIGIT)) + 1
        starts = np.r_[0, cuts]
        offsets = np.r_[starts, len(raw)].astype(np.int32)
        parts = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]).dictionary_encode()
        index, kinds = parts.indices.to_numpy(), kinds[starts]
        kind_of = np.empty(len(parts.dictionary), np.uint8)
        kind_of[index] = kinds
        places = self._places(parts.dictionary, kind_of)[index]
        sizes = np.diff(self.ends)[places]
        ids = self.ids[ranges_of(np.column_stack([self.ends[places], sizes]))]
        return ids, np.cumsum(sizes)[kinds == END]


def binary_array(ends: np.ndarray, values: pa.Buffer) -> pa.Array:
    """The stretches of ``values`` between neighbouring ``ends``, without a copy."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), values])


@lru_cache(maxsize=2)
def encoder_of(definition: str, end_id: int) -> WordEncoder:
    """One encoder for each tokenizer in a worker, since reading the definition takes a while."""
    return WordEncoder(definition, end_id)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, keep_words: bool = True) -> DataFrame:
    """The pieces of the packed sequences, one row each.

    ``tokenizer`` is the content of a tokenizer file. A piece is ``length`` ids
    of a document from ``start`` on, at ``offset`` of sequence ``sequence_id``;
    ``token_bytes`` holds them as little-endian unsigned 32-bit integers and
    ``doc_tokens`` counts the whole document's, the end id included. Null and
    empty texts give one piece, the end id. Repeated rows are packed each.
    Columns other than doc_id and text are not kept. Workers remember the parts of words
    they have encoded, which can save later tasks some work; without
    ``keep_words`` each task forgets them, which leaves other jobs more memory.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    schema = "part int, start_in_part long, doc_id long, token_bytes binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, words = TaskContext.get().partitionId(), 0, encoder_of(definition.value, end_id)
        for batch in batches:
            blocks = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64) // BLOCK_BYTES
            edges = np.unique(np.r_[0, np.flatnonzero(np.diff(blocks)) + 1, len(blocks)])
            for a, b in pairwise(edges.tolist()):
                ids, ends = words.encode(batch["text"][a:b])
                ends = np.r_[0, ends]
                columns = [pa.array(np.full(b - a, part, np.int32)), pa.array(total + ends[:-1]), batch["doc_id"][a:b], binary_array(4 * ends, pa.py_buffer(ids))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "start_in_part", "doc_id", "token_bytes"])
                total += len(ids)
        if not keep_words:
            words.forget()

    encoded = rewritten(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tidy(encode), schema), "encoded")
    ends = F.max(F.col("start_in_part") + F.octet_length("token_bytes") / 4).cast("long")
    totals = encoded.groupBy("part").agg(ends.alias("n")).orderBy("part").collect()  # a number for each partition
    bases = dict(zip([r["part"] for r in totals], np.cumsum([0, *(r["n"] for r in totals)]).tolist(), strict=False))
    bases = spark.sparkContext.broadcast(bases)
    names = ["doc_id", "start", "length", "token_bytes", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, starts, tokens = batch["part"].to_numpy(), batch["start_in_part"].to_numpy(), batch["token_bytes"]
            n = pc.binary_length(tokens).to_numpy().astype(np.int64) // 4
            at = starts + np.array([bases.value[p] for p in parts.tolist()], np.int64)
            first = at // length
            pieces = (at + n - 1) // length - first + 1
            doc = np.repeat(np.arange(len(n)), pieces)
            sequence = ranges_of(np.column_stack([first, pieces]))
            begin, end = np.maximum(at[doc], sequence * length), np.minimum((at + n)[doc], (sequence + 1) * length)
            # The pieces of all documents follow each other as the documents do, so only their bounds are new.
            bounds = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset] + 4 * np.r_[0, np.cumsum(end - begin)] if len(n) else np.zeros(1)
            columns = [batch["doc_id"].take(pa.array(doc)), begin - at[doc], end - begin, binary_array(bounds, tokens.buffers()[2]), n[doc], sequence, begin - sequence * length]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    return encoded.mapInArrow(cut, ", ".join(f"{n} {'binary' if n == 'token_bytes' else 'long'}" for n in names))


def tokenizer_file() -> str:
    """The content of the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")
