"""Repair of the turn structure of conversations: an optional system turn, then user and assistant in turn.

For each conversation the cheapest edits are found by depth-first branch and bound. A node is a number of rows read and
the state of the dialogue reached; lower bounds of what the rest must cost steer the search and cut it off.
"""

from __future__ import annotations

import hashlib
import itertools
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaycast.llm.tables import save_table

BLANKS = r"\x20\x09-\x0D"
START, SYSTEM, USER, ASSISTANT = range(4)
#: State that a turn leads to, by the initial of its role; other turns are not allowed in a state.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The user or assistant turn that fits next, as (initial, role, state).
FITTING = (("u", "user", USER), ("u", "user", USER), ("a", "assistant", ASSISTANT), ("u", "user", USER))
COMPLETE = (True, False, False, True)
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of ``turns``: (initial of the role, must go, breaks off).

    Edits are D(elete), I(nsert) an empty turn, K(eep) and R(erole); turns that break off cost one more unless deleted.
    Of equally cheap repairs the audit that comes first in ASCII order is taken.
    """
    def with_inserts(row):
        for _ in range(2):
            for s in range(4):
                row[s] = min(row[s], INSERT + row[FITTING[s][2]])
        return row

    # Lower bounds of the remaining cost, from the last turn back.
    bounds = [with_inserts([0 if done else math.inf for done in COMPLETE])]
    for initial, gone, broken in reversed(turns):
        after = bounds[-1]
        bounds.append(with_inserts([DELETE + after[s] if gone else min(
            DELETE + after[s], REROLE + broken + after[FITTING[s][2]],
            broken + after[FOLLOWS[s][initial]] if initial in FOLLOWS[s] else math.inf) for s in range(4)]))
    bounds.reverse()

    best, audit = math.inf, ""
    cheapest: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, None)]
    while stack:
        at, state, cost, path = stack.pop()
        # Nodes are reached in the order of their audits, so a later prefix of the same cost is the worse one.
        if cost + bounds[at][state] >= best or cheapest.get((at, state), math.inf) <= cost:
            continue
        cheapest[at, state] = cost
        if at == len(turns) and COMPLETE[state]:
            letters = []
            while path:
                letters.append(path[0])
                path = path[1]
            best, audit = cost, "".join(reversed(letters))
            continue
        fitting = FITTING[state][2]
        edits = [(INSERT, "I", at, fitting)]
        if at < len(turns):
            initial, gone, broken = turns[at]
            edits.append((DELETE, "D", at + 1, state))
            if not gone:
                edits.append((REROLE + broken, "R", at + 1, fitting))
                if initial in FOLLOWS[state]:
                    edits.append((int(broken), "K", at + 1, FOLLOWS[state][initial]))
        edits.sort(key=lambda e: (cost + e[0] + bounds[e[2]][e[3]], e[1]), reverse=True)
        stack += [(to, then, cost + price, (letter, path)) for price, letter, to, then in edits]
    return best, audit


def _runs(batches):
    """Rows of consecutive equal first columns, across batches, as (key, iterator of rows)."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return itertools.groupby(rows, key=lambda r: r[0])


def _examine(rows) -> tuple:
    """Counts, cheapest repair and audit of one conversation from (conv_id, turn, initial, blank, open end, mark)."""
    turns, seen, marks, faults, illegal, last = [], set(), set(), [0, 0, 0], 0, None
    for _, turn, initial, blank, broken, mark in rows:
        if mark is None:
            continue
        seen.add(turn)
        fault = 0 if blank else 1 if mark in marks else 2 if broken else None
        marks.add(mark)
        if fault is not None:
            faults[fault] += 1
        illegal += last is not None and last + initial not in ("su", "ua", "au")
        last = initial
        turns.append((initial, fault in (0, 1), fault == 2))
    seen.discard(None)
    gaps = max(seen) - min(seen) + 1 - len(seen) if seen else 0
    return (gaps, *faults, illegal, *cheapest_edits(turns))


def _repaired(audit: str, rows) -> str:
    """SHA-256 of the repaired conversation: its turns as role:text, joined by newlines."""
    digest, state, first = hashlib.sha256(), START, True
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter == "K":
            state = FOLLOWS[state][role[:1]]
        else:
            _, role, state = FITTING[state]
        digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
        first = False
    return digest.hexdigest()


PLAN = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Null roles and texts count as one space. Turns come in the order of ``turn``, nulls first; of the same turn, in the
    order of a digest of role and text. A row whose role, text and turn are null only names its conversation. Returns
    per conv_id, null ids together: gaps in the turn numbers, the faults (blank, duplicate, truncated: each row's first),
    illegal neighbours, the cost, the audit of edits and repaired_sha256. A conversation without turns has zeros, an
    empty audit and the digest of the empty string.

    Turns are read twice, in order: first without their texts, to find the edits, then with them. So a task holds a few
    bytes per turn of one conversation, however long its texts are.
    """
    named = F.coalesce("role", "text", F.col("turn").cast("string")).isNull()
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.when(~named, F.md5(F.concat(
        F.length(role).cast("string"), F.lit(":"), role, text))).alias("mark"))
    rows = save_table(rows, "turns")
    marks = rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), (~F.col("text").rlike(f"[^{BLANKS}]")).alias("blank"),
                        F.col("text").rlike(rf"[^{BLANKS}.!?][{BLANKS}]*\z").alias("broken"), "mark")

    def examine(batches):
        for conv_id, group in _runs(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(["conv_id", *PLAN, "audit"], (conv_id, *_examine(group))))], schema=found)

    longs = [pa.field(n, pa.int64()) for n in ["conv_id", *PLAN]]
    found = pa.schema([*longs, pa.field("audit", pa.string())])
    order = [F.col("turn").asc_nulls_first(), F.col("mark")]
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    plans = marks.repartition("conv_id").sortWithinPartitions(F.col("conv_id"), *order).mapInArrow(examine, schema)

    def apply(batches):
        for conv_id, group in _runs(batches):
            *_, plan = next(group)
            digest = _repaired(plan["audit"], ((r[2], r[3]) for r in group))
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **plan, "repaired_sha256": digest}], schema=repaired)

    repaired = found.append(pa.field("repaired_sha256", pa.string()))
    plan = plans.select("conv_id", F.struct(*PLAN, "audit").alias("plan"))
    both = rows.where("mark IS NOT NULL").unionByName(plan, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions(F.col("conv_id"), F.col("plan").isNull(), *order)
    return ordered.drop("mark").mapInArrow(apply, schema + ", repaired_sha256 string")
