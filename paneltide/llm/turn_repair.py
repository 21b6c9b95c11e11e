"""Repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong speaker.

A sound conversation is an optional system turn followed by user and assistant
turns in pairs. A damaged one is aligned to that pattern at every length it could
have, by edit distance: a turn is kept, given to the other speaker or deleted, and
an empty one can be put in. All lengths share one table of costs, filled from the
last turn backwards, since the patterns of all lengths end alike. Ukkonen's
cut-off keeps it narrow: a length whose cost passes that of the incumbent is
dropped, as no later turn can make up for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, INSERT, DELETE, CUT_OFF = 0, 2, 2, 3, 1  # costs; the last is added to a truncated turn that stays
ROLES = ["user", "assistant"]  # by whether an even or an odd number of turns is left, this one included


class Turn(NamedTuple):
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or nothing

    @property
    def deleted(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def extra(self) -> int:
        return CUT_OFF if self.fault == "truncated" else 0


def with_faults(turns: list[tuple[str, str]]) -> list[Turn]:
    """Each (role, text) with the first fault that applies."""
    seen, out = set(), []
    for turn in turns:
        said = turn[1].rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add(turn)
        out.append(Turn(*turn, fault))
    return out


def alignment_costs(turns: list[Turn]) -> list[dict[int, int]]:
    """For each turn on, the cost of aligning it and all later ones to the last ``left`` turns of the pattern.

    Lengths are told apart as none, odd and even: what comes before does not
    depend on anything else, so in each of these only the cheapest stay.
    """
    table: list[dict[int, int]] = [{}] * (len(turns) + 1)
    for i in range(len(turns), -1, -1):
        costs: dict[int, int] = {} if i < len(turns) else {0: 0}
        if i < len(turns):
            turn = turns[i]
            for left, cost in table[i + 1].items():
                costs[left] = min(costs.get(left, cost + DELETE), cost + DELETE)
                if not turn.deleted:
                    cost += turn.extra + (KEEP if turn.role[:1] == ROLES[(left + 1) % 2][0] else REROLE)
                    costs[left + 1] = min(costs.get(left + 1, cost), cost)
        for left in sorted(costs.keys() | {n + 1 for n in costs} | {n + 2 for n in costs}):
            if left - 1 in costs:
                costs[left] = min(costs.get(left, costs[left - 1] + INSERT), costs[left - 1] + INSERT)
        incumbent: dict[int, int] = {}
        for left, cost in costs.items():
            group = left and 2 - left % 2
            incumbent[group] = min(incumbent.get(group, cost), cost)
        table[i] = {left: cost for left, cost in costs.items() if cost == incumbent[left and 2 - left % 2]}
    return table


def backtraced(turns: list[Turn], table: list[dict[int, int]], i: int, left: int) -> str:
    """The first in ASCII order of the cheapest edits from turn ``i`` on, by their initials."""
    edits = []
    while i < len(turns) or left:
        cost, later = table[i][left], table[i + 1] if i < len(turns) else {}
        if later.get(left, cost) + DELETE == cost:
            edit = "D"
        elif table[i].get(left - 1, cost) + INSERT == cost:
            edit = "I"
        else:
            edit = "K" if turns[i].role[:1] == ROLES[left % 2][0] else "R"
        edits.append(edit)
        i, left = i + (edit != "I"), left - (edit != "D")
    return "".join(edits)


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """The lowest cost over all lengths of the pattern, and the first in ASCII order of its audits."""
    table = alignment_costs(turns)
    ends = [(cost, 0, left) for left, cost in table[0].items() if left % 2 == 0]
    for i, turn in enumerate(turns):  # a system turn can only open the conversation
        if turn.role[:1] == "s" and not turn.deleted:
            ends += [(i * DELETE + turn.extra + cost, i + 1, left) for left, cost in table[i + 1].items() if left and left % 2 == 0]
    best = min(ends)[0]
    opening = lambda i: "D" * (i - 1) + "K" if i else ""
    return best, min(opening(i) + backtraced(turns, table, i, left) for cost, i, left in ends if cost == best)


def repaired(turns: list[Turn], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns that an audit leaves; those put in are empty."""
    rest, out = iter(turns), []
    left = len(audit) - audit.count("D")
    for edit in audit:
        turn = None if edit == "I" else next(rest)
        if edit != "D":
            out.append((turn.role if edit == "K" else ROLES[left % 2], turn.text if turn else ""))
            left -= 1
    return out


RESULT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role:string,text:string>>"


def _repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
                     + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    for conversations in batches:
        out = []
        for said in conversations:
            turns = with_faults([(t["role"].as_py(), t["text"].as_py()) for t in said])
            cost, audit = cheapest_repair(turns)
            faults, initials = [t.fault for t in turns], [t.role[:1] for t in turns]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
            row = {f: faults.count(f) for f in ("blank", "duplicate", "truncated")} | {"illegal": illegal, "cost": cost, "audit": audit}
            out.append(row | {"turns": [{"role": r, "text": t} for r, t in repaired(turns, audit)]})
        yield pa.array(out, kind)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and initials of the cheapest edits, and the repaired turns.

    ``conversations`` has conv_id and ``said``, an array of (turn, role, text).
    Turns follow their number, missing ones first, and equal ones role and text.
    Null roles and texts count as one blank. ``gaps`` is how many numbers are
    missing between the first and the last turn. A conversation without turns
    needs no repair. Rows are conversations of their own, even if they share an
    id; each has to fit a task's memory, as a training example does.
    """
    told = lambda t: F.struct(t["turn"].alias("turn"), F.coalesce(t["role"], F.lit(" ")).alias("role"), F.coalesce(t["text"], F.lit(" ")).alias("text"))
    rows = conversations.select("conv_id", F.sort_array(F.transform("said", told)).alias("said"))
    numbers = F.array_distinct(F.filter(F.transform("said", lambda t: t["turn"]), lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    return rows.select("conv_id", gaps.alias("gaps"), F.arrow_udf(RESULT)(_repair)("said").alias("r")).select("conv_id", "gaps", "r.*")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """``repair_conversations`` with a digest in place of the repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    done = repair_conversations(conversations)
    return done.select(*(c for c in done.columns if c != "turns"), F.sha2(lines.cast("binary"), 256).alias("repaired_sha256"))
