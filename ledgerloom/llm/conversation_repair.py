"""Repair of damaged conversations: the cheapest edits that restore alternating turns.

A sound conversation has an optional system turn, then user and assistant in turn, ending
with the assistant.  Blank and repeated turns must go; others are kept, given another role or
deleted, and missing turns are inserted without text.  The edits come from an alignment of the
turns with every possible length of the alternating pattern.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.common import SPACES
from ledgerloom.plans.workspace import stored

#: What each edit costs.  A turn that is cut off adds ``CUT_OFF`` unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: Turns up to which the alignment table is filled; longer conversations take its folded form.
TABLE_TURNS = 1000

#: Alignments that a task remembers; many conversations have the same roles and faults.
_REMEMBERED = 100_000

_NEVER = 1 << 60
_ROLES = {"u": "user", "a": "assistant"}


def judged_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` in the conversation and a two-letter ``mark``.

    A null role or text counts as one space.  Turns are ordered by number, null first, then
    role and text.  The mark is the role's initial (s, u, a, or x for any other) and the first
    fault that holds: b for a text without any word, d for a role and text seen earlier in the
    conversation, t for a text whose last visible character is none of ``.!?``, else a dash.
    """
    texts = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    visible = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    by_turn = F.asc_nulls_first("turn")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    fault = (
        F.when(visible == "", "b").when(F.col("seen"), "d").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "text"))
    return (
        texts.repartition("conv_id")
        .withColumn("seen", seen)
        .withColumn("place", place)
        .select(
            "conv_id", "place", "turn", "role", "text",
            F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault).alias("mark"),
        )
    )


def _match(mark: str, role: str) -> int:
    """The cost of letting a turn stand for ``role``."""
    if mark[1] in "bd" or (role == "s" and mark[0] != "s"):
        return _NEVER
    return (0 if mark[0] == role else REROLE) + (CUT_OFF if mark[1] == "t" else 0)


def _incumbent(marks: list[str]) -> int:
    """The cost of a plain repair: give every turn that may stay the role that is next."""
    cost, kept = 0, 0
    for mark in marks:
        if mark[1] in "bd":
            cost += DELETE
        else:
            cost += _match(mark, "ua"[kept % 2])
            kept += 1
    return min(cost + INSERT * (kept % 2), DELETE * len(marks))


def table_alignment(marks: list[str]) -> tuple[int, str]:
    """The least cost and the first, in ASCII order, of the cheapest edit texts.

    ``left[i][k]`` is the cheapest alignment of the turns from i on with the last k roles of
    the pattern, so one table serves every length.  Only cells within the incumbent's cost
    of the diagonal are filled: a path beyond them would need more insertions or deletions
    than the incumbent pays for.
    """
    n, bound = len(marks), _incumbent(marks)
    fewer, more = bound // DELETE + 1, bound // INSERT + 1
    left: list[dict[int, int]] = [{} for _ in range(n + 1)]
    led: list[dict[int, int]] = [{} for _ in range(n + 1)]  # the same, with a system turn before the k roles
    for i in range(n, -1, -1):
        row, below = left[i], left[i + 1] if i < n else {}
        for k in range(max(0, n - i - fewer), n - i + more + 1):
            best = 0 if i == n and k == 0 else _NEVER
            if i < n:
                best = min(best, DELETE + below.get(k, _NEVER))
            if k:
                best = min(best, INSERT + row.get(k - 1, _NEVER))
                if i < n:
                    best = min(best, _match(marks[i], "ua"[k % 2]) + below.get(k - 1, _NEVER))
            row[k] = best
            if i < n and k and k % 2 == 0:
                led[i][k] = min(DELETE + led[i + 1].get(k, _NEVER), _match(marks[i], "s") + below.get(k, _NEVER))

    def backtraced(k: int, system: bool) -> str:
        i, edits = 0, []
        while i < n or k:
            cost = (led if system else left)[i][k]
            if i < n and cost == DELETE + (led if system else left)[i + 1].get(k, _NEVER):
                edits.append("D")
                i += 1
            elif system:
                edits.append("K")
                i, system = i + 1, False
            elif k and cost == INSERT + left[i].get(k - 1, _NEVER):
                edits.append("I")
                k -= 1
            else:
                edits.append("K" if marks[i][0] == "ua"[k % 2] else "R")
                i, k = i + 1, k - 1
        return "".join(edits)

    ends = [(cost, k, system) for system, table in ((False, left), (True, led)) for k, cost in table[0].items() if k % 2 == 0]
    least = min(cost for cost, _, _ in ends)
    return least, min(backtraced(k, system) for cost, k, system in ends if cost == least)


def folded_alignment(marks: list[str]) -> tuple[int, str]:
    """The same result in time that grows with the number of turns.

    The pattern repeats, so what follows depends on the next role only: states are 0 for
    nothing yet, 1 after a system turn, 2 for an assistant due and 3 for a user due or the end.
    """
    n = len(marks)
    steps = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
    costs = [[_NEVER] * 4 for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row = costs[i]
        if i == n:
            row[0] = row[3] = 0
        else:
            below = costs[i + 1]
            for state, (role, after) in steps.items():
                row[state] = min(DELETE + below[state], _match(marks[i], role) + below[after])
            row[0] = min(row[0], _match(marks[i], "s") + below[1])
        for state in (2, 3, 2, 1, 0):  # an insertion leads from one state to another of the same row
            row[state] = min(row[state], INSERT + row[steps[state][1]])
    i, state, edits = 0, 0, []
    while i < n or costs[i][state]:
        cost, (role, after) = costs[i][state], steps[state]
        if i < n and cost == DELETE + costs[i + 1][state]:
            edits.append("D")
            i += 1
        elif cost == INSERT + costs[i][after]:
            edits.append("I")
            state = after
        elif state == 0 and cost == _match(marks[i], "s") + costs[i + 1][1]:
            edits.append("K")
            i, state = i + 1, 1
        else:
            edits.append("K" if marks[i][0] == role else "R")
            i, state = i + 1, after
    return costs[0][0], "".join(edits)


def _report(conv_id: object, marks: list[str], turns: list[int], known: dict[str, tuple[int, str]]) -> dict:
    """One conversation's counts and cheapest edits; ``turns`` holds least, greatest and distinct numbers."""
    key = "".join(marks)
    if key not in known:
        if len(known) >= _REMEMBERED:
            known.clear()
        known[key] = table_alignment(marks) if len(marks) <= TABLE_TURNS else folded_alignment(marks)
    cost, audit = known[key]
    faults = key[1::2]
    pairs = zip(key[::2], key[2::2])
    return {
        "conv_id": conv_id,
        "gaps": turns[1] - turns[0] + 1 - turns[2] if turns else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairs),
        "cost": cost, "audit": audit,
    }


def repair_plans(judged: DataFrame) -> DataFrame:
    """Per conversation, what is wrong with it and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the faults,
    ``illegal`` neighbours whose roles may not follow each other.  ``audit`` has one letter per
    edit: K keep, R other role, D delete, I insert.  Only marks are read, two letters a turn.
    """
    kind = judged.schema["conv_id"].dataType
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([T.StructField("conv_id", kind), *[T.StructField(n, T.LongType()) for n in names], T.StructField("audit", T.StringType())])

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, str]] = {}
        current, marks, turns, last = None, [], [], None
        for batch in batches:
            done = []
            for conv_id, place, turn, mark in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "place", "turn", "mark")]):
                if place == 1:
                    if marks:
                        done.append(_report(current, marks, turns, known))
                    current, marks, turns, last = conv_id, [], [], None
                marks.append(mark)
                if turn is not None:
                    turns = [turns[0] if turns else turn, turn, (turns[2] if turns else 0) + (turn != last)]
                    last = turn
            yield pa.RecordBatch.from_pylist(done, batch_schema(batch))
        if marks:
            yield pa.RecordBatch.from_pylist([_report(current, marks, turns, known)], batch_schema(batch))

    def batch_schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([("conv_id", batch.schema.field("conv_id").type), *[(n, pa.int64()) for n in names], ("audit", pa.string())])

    narrow = judged.select("conv_id", "place", "turn", "mark")
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(planned, schema)


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits: conv_id, place, role and text, in order within partitions.

    Each conversation's plan travels ahead of its turns, which then stream past one by one.
    """
    rows = judged.select("conv_id", "place", "role", "text").unionByName(
        plans.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    )

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, due, place = "", 0, "u", 0
        for batch in batches:
            out: list[tuple] = []

            def put(conv_id: object, role: str, text: str) -> None:
                nonlocal due, place
                place += 1
                due = "a" if role[:1] == "u" else "u"
                out.append((conv_id, place, role, text))

            for conv_id, row, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if row == 0:
                    audit, at, due, place = text, 0, "u", 0
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        put(conv_id, role if edit == "K" else _ROLES[due], text)
                while audit[at : at + 1] == "I":
                    at += 1
                    put(conv_id, _ROLES[due], "")
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, batch.schema)], schema=batch.schema)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(edited, rows.schema)


def _digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; ``turns`` come in order within partitions."""
    kind = turns.schema["conv_id"].dataType

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, id_type = None, None, None
        for batch in batches:
            done, id_type = [], batch.schema.field("conv_id").type
            for conv_id, place, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if place == 1:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield _pairs(done, id_type)
        if digest:
            yield _pairs([(current, digest.hexdigest())], id_type)

    def _pairs(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, texts = zip(*rows) if rows else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(texts, pa.string())], names=["conv_id", "repaired_sha256"])

    return turns.mapInArrow(hashed, T.StructType([T.StructField("conv_id", kind), T.StructField("repaired_sha256", T.StringType())]))


def _same(one: str) -> Column:
    return F.struct(F.col(one)).alias("key")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: its plan (:func:`repair_plans`) and a digest of the repaired text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  ``conversations``
    names every conv_id to report, also those without a turn: they have zeros, no edits and
    the digest of an empty text.  A null conv_id is a conversation like any other.  However long
    a conversation is, its texts are only streamed; what a task holds are two letters a turn.
    """
    judged = stored(judged_turns(turns), "judged-turns")
    plans = stored(repair_plans(judged), "repair-plans")
    digests = _digests(repaired_turns(judged, plans)).select(_same("conv_id"), "repaired_sha256")
    numbers = [c for c in plans.columns if c not in ("conv_id", "audit")]
    return (
        conversations.select("conv_id").distinct().select("conv_id", _same("conv_id"))
        .join(plans.select(_same("conv_id"), *numbers, "audit"), "key", "left")
        .join(digests, "key", "left")
        .select(
            "conv_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
        )
    )
