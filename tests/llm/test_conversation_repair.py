"""Conversation repair against all possible edits of small, invented conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from ledgerloom.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_by_trying_everything(marks: list[str]) -> tuple[int, str]:
    """Least cost and first edit text over all ways to edit, with up to two insertions between turns."""
    inserted = [""] + ["u", "a", "ua", "au"]
    best = None
    for edits in itertools.product(*[["D"] if m[1] in "bd" else ["D", "K", "u", "a"] for m in marks]):
        for gaps in itertools.product(inserted, repeat=len(marks) + 1):
            roles, audit, cost = gaps[0], "I" * len(gaps[0]), 3 * sum(map(len, gaps))
            for mark, edit, gap in zip(marks, edits, gaps[1:]):
                roles += "" if edit == "D" else mark[0] if edit == "K" else edit
                audit += (edit if edit in "DK" else "R") + "I" * len(gap)
                cost += {"D": 4, "K": 0}.get(edit, 3) + (3 if mark[1] == "t" and edit != "D" else 0)
                roles += gap
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_alignments_equal_trying_everything():
    kinds = [role + fault for role in "suax" for fault in "-t"] + ["ub", "ad"]
    for n in range(3):
        for marks in itertools.product(kinds, repeat=n):
            want = cheapest_by_trying_everything(list(marks))
            assert repair.table_alignment(list(marks)) == want == repair.folded_alignment(list(marks)), marks
    draw = random.Random(3)
    for _ in range(60):
        marks = draw.choices(kinds, k=3)
        assert repair.table_alignment(marks) == cheapest_by_trying_everything(marks), marks


def test_table_and_folded_form_agree_on_long_conversations():
    draw = random.Random(4)
    kinds = [role + fault for role in "suax" for fault in "-tbd"]
    for n in [*range(4, 40), 150]:
        for weights in ([1] * 16, [0, 0, 0, 0, 9, 1, 1, 1, 9, 1, 1, 1, 1, 0, 0, 0]):
            marks = draw.choices(kinds, weights, k=n)
            assert repair.table_alignment(marks) == repair.folded_alignment(marks), marks


def test_reports_and_repaired_turns(spark):
    # Invented turns: 1 is sound, 2 has every fault, 3 lacks turns, 5 has null values, 6 is very long.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi there!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 1, "assistant", " \n"), (2, 4, "assistant", "Because of"), (2, 5, "tool", "ok. \t"),
        (3, 7, "assistant", "Late."),
        (5, None, None, "What?"), (5, 3, "assistant", None),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
        *[(6, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)],
    ]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, mark string, place int")
    named = turns.select("conv_id").unionByName(spark.createDataFrame([(9,)], "conv_id bigint"))
    found = {r.conv_id: r for r in repair.repair_report(turns, named).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert len(found) == 7
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hi there!\nassistant:Hello."))
    assert tuple(found[2])[1:8] == (2, 1, 1, 1, 3, 15, "KDDDR")
    assert found[2].repaired_sha256 == digest("user:Why?\nassistant:ok. \t")
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:Late."))
    assert tuple(found[5])[1:] == (0, 1, 0, 0, 1, 8, "DD", digest(""))
    assert found[None].audit == "KK"
    assert tuple(found[6])[1:7] == (0, 0, 0, 0, 0, 0) and found[6].audit == "K" * 3000
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0
