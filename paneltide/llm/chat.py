"""Chat formatting: conversations to token ids with a loss mask, and back.

A user's turn is ``[INST] text [/INST]`` without the blanks, an assistant's is
``text </s>``, and any other role's is ``[ROLE] role [/ROLE] text </s>``; the
conversation opens with ``<s>``. The marks are reserved ids after the
tokenizer's own. Turns are encoded apart and the reserved ids put between them,
so a mark never merges with text. A mark spelt out inside a text gets a
backslash after its first character; reading back takes it away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.byte_bpe import bpe_of

MARKS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"]
BEGIN, END, USER, USER_END, ROLE, ROLE_END = range(len(MARKS))

_spelt = re.compile("|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in MARKS))
_escaped = re.compile("|".join(rf"{re.escape(m[0])}\\+{re.escape(m[1:])}" for m in MARKS))


def escape(text: str) -> str:
    """``text`` with one more backslash in everything that looks like a mark."""
    return _spelt.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _escaped.sub(lambda m: m[0][0] + m[0][2:], text)


def segments(turns: list[dict]) -> list[tuple[int | str, bool]]:
    """A conversation's marks (their numbers) and texts in order, each with whether it is trained on."""
    out: list[tuple[int | str, bool]] = [(BEGIN, False)]
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        if role == "user":
            out += [(USER, False), (text, False), (USER_END, False)]
        elif role == "assistant":
            out += [(text, True), (END, False)]
        else:
            out += [(ROLE, False), (escape(role), False), (ROLE_END, False), (text, False), (END, False)]
    return out


def read_turns(ids: np.ndarray, first_mark: int, decode) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted conversation holds."""
    places = np.flatnonzero(ids >= first_mark)
    turns, role = [], None
    for start, end in zip(places, places[1:], strict=False):
        mark = ids[end] - first_mark
        text = unescape(decode(ids[start + 1 : end]).decode())
        if mark == USER_END:
            turns.append(("user", text))
        elif mark == ROLE_END:
            role = text
        elif mark == END:
            turns.append(("assistant" if role is None else role, text))
            role = None
    return turns


def format_conversations(turns: DataFrame, rank_file: bytes) -> DataFrame:
    """One row per ``conv_id``: ``token_ids``, and ``loss_spans``, the [start, end) ranges of ids to train on.

    ``turns`` has conv_id, turn, role and text. Turns follow ``turn``, a missing
    one first, equal ones by role and text. Null roles and texts count as empty,
    repeated rows as turns of their own, and an empty table gives no rows. A
    conversation is one training example and has to fit a task's memory.
    """
    table = turns.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("token_ids array<int>, loss_spans array<struct<start:int,end:int>>")
    def assemble(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = bpe_of(table.value)
        first_mark = len(bpe.tokens)
        for conversations in batches:
            plans = [segments(c) for c in conversations.to_pylist()]
            texts = bpe.encode(s for plan in plans for s, _ in plan if isinstance(s, str))
            ids, spans = [], []
            for plan in plans:
                parts = [next(texts) if isinstance(s, str) else (first_mark + s).to_bytes(4, "little") for s, _ in plan]
                ends = np.cumsum([len(p) // 4 for p in parts]).tolist()
                ids.append(np.frombuffer(b"".join(parts), np.int32))
                trained = [i for i, (_, loss) in enumerate(plan) if loss]
                spans.append([{"start": ends[i - 1], "end": ends[i]} for i in trained])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(spans, kind)], ["token_ids", "loss_spans"])

    by_turn = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(by_turn.alias("turns")).select("conv_id", assemble("turns").alias("f")).select("conv_id", "f.*")


def read_conversations(formatted: DataFrame, rank_file: bytes) -> DataFrame:
    """The turns, the text to train on and the marked-up text, all read back from the ids."""
    table = formatted.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("turns array<struct<role:string,text:string>>, loss_text string, formatted string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bpe = bpe_of(table.value)
        first_mark = len(bpe.tokens)
        tokens = bpe.tokens + [m.encode() for m in MARKS]
        for all_ids, all_spans in batches:
            turns, losses, whole = [], [], []
            for ids, spans in zip(all_ids, all_spans.to_pylist(), strict=True):
                ids = ids.values.to_numpy()
                turns.append([{"role": r, "text": t} for r, t in read_turns(ids, first_mark, bpe.decode)])
                losses.append("".join(unescape(bpe.decode(ids[s["start"] : s["end"]]).decode()) for s in spans))
                whole.append(b"".join(map(tokens.__getitem__, ids.tolist())).decode())
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(losses, pa.string()), pa.array(whole, pa.string())], ["turns", "loss_text", "formatted"])

    return formatted.select("conv_id", read("token_ids", "loss_spans").alias("r")).select("conv_id", "r.*")


def conversation_digests(turns: DataFrame, rank_file: bytes) -> DataFrame:
    """Per conversation: counts and digests of what its formatted form gives back."""
    back = read_conversations(format_conversations(turns, rank_file), rank_file)
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
