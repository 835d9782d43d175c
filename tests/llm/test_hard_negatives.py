"""Hard negatives against all pairs of small random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerloom.llm import hard_negatives as mining


def all_pairs(rows: list[tuple], anchor_ids: set[int]) -> set[tuple]:
    usable = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, label, vector in rows
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = set()
    for i, label, vector in usable:
        if i not in anchor_ids:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), j, other_label) for j, other_label, other in usable if j != i and len(other) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(-n, j) for n, j, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(i, positive, rank, j, -p, n) for rank, (n, j) in enumerate(fits[:10], 1)}
    return found


@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(mining, "SLABS", 3)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 20))
    vectors = [(centres[i % 4] + spread * draw.normal(size=20)).round(3).tolist() for i in range(400)]
    rows = [(i, int(draw.integers(5)), vector) for i, vector in enumerate(vectors)]
    rows += [(1000 + i, i % 3, vectors[0]) for i in range(60)]  # copies, with ties in every window
    rows += [(2000, None, vectors[1]), (2001, 1, None), (2002, 1, [None] * 20), (2003, 1, [math.nan] * 20), (2004, 1, [math.inf] * 20), (2005, 1, [0.5] * 3), (2006, 9, [0.0] * 20)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, embedding array<double>, score string")
    anchors = {i for i, *_ in rows if i % 20 == 0}
    result = [tuple(r) for r in mining.hard_negatives(table, "vec_id % 20 = 0").collect()]
    assert len(result) == len(set(result))
    assert set(result) == all_pairs(rows, anchors)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert mining.hard_negatives(table, "vec_id % 100 = 0").count() == 0
