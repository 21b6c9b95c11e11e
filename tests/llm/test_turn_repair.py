"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from paneltide.llm.turn_repair import cheapest_repair, repair_conversations, repaired, with_faults

PATTERN = re.compile(r"(s?(ua)+)?")


def brute_force(turns) -> tuple[int, str, list]:
    """All ways to keep, rerole and delete turns, with up to two empty ones before each and at the end."""
    found, put_in = [], ["", "u", "a", "ua", "au"]
    choices = ["D" if t.deleted else "DKua" for t in turns]
    full = {"u": "user", "a": "assistant"}
    for edits in itertools.product(*choices):
        for extra in itertools.product(put_in, repeat=len(turns) + 1):
            cost, audit, out = 0, "", []
            for i, more in enumerate(extra):
                cost, audit, out = cost + 2 * len(more), audit + "I" * len(more), out + [(full[m], "") for m in more]
                if i < len(turns):
                    turn, edit = turns[i], edits[i]
                    cost += 3 if edit == "D" else turn.extra + (0 if edit == "K" else 2)
                    audit += edit if edit in "DK" else "R"
                    out += [] if edit == "D" else [(turn.role if edit == "K" else full[edit], turn.text)]
            if PATTERN.fullmatch("".join(role[:1] or "?" for role, _ in out)):
                found.append((cost, audit, out))
    return min(found)


def test_repairs_equal_a_search_through_all_edits():
    rng = random.Random(2)
    for size in [0, 1, 1, 1, 2, 2, 2, 2] + [3] * 24:
        said = [(rng.choice(["user", "assistant", "system", " ", ""]), rng.choice(["", " ", "a.", "b", "c!", "d?", "e"])) for _ in range(size)]
        turns = with_faults(said)
        cost, audit = cheapest_repair(turns)
        assert (cost, audit, repaired(turns, audit)) == brute_force(turns), said


def test_a_long_conversation_stays_cheap():
    rng = random.Random(4)
    turns = with_faults([(rng.choice(["user", "assistant"]), f"{i}.") for i in range(3000)])
    cost, audit = cheapest_repair(turns)
    roles = "".join(role[0] for role, _ in repaired(turns, audit))
    assert PATTERN.fullmatch(roles)
    assert cost == sum({"K": 0, "R": 2, "I": 2, "D": 3}[e] for e in audit) < 3000


def test_table_with_odd_conversations(spark):
    kind = "conv_id long, said array<struct<turn:int,role:string,text:string>>, cost int"
    rows = [
        (1, [(5, "assistant", "Yes."), (2, "user", "Well?"), (None, "system", "Be kind."), (5, "assistant", "Yes.")], 0),
        (2, [], 0),
        (3, [(None, None, None), (None, "user", "Hi")], 0),
        (None, [(1, "user", "Hi.")], 0),
    ]
    got = {r["conv_id"]: r.asDict() for r in repair_conversations(spark.createDataFrame(rows, kind)).collect()}
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["illegal"], got[1]["cost"], got[1]["audit"]) == (2, 1, 1, 3, "KKKD")
    assert [t["role"] for t in got[1]["turns"]] == ["system", "user", "assistant"]
    assert (got[2]["gaps"], got[2]["cost"], got[2]["audit"], got[2]["turns"]) == (0, 0, "", [])
    assert (got[3]["blank"], got[3]["truncated"], got[3]["audit"]) == (1, 1, "DD")
    assert (got[None]["cost"], got[None]["audit"]) == (2, "KI")
