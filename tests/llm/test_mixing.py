"""Source mixing with unequal priors against plain computations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import mixing


def shared_out(sizes: dict[str, int]) -> dict[str, float]:
    """Targets by weight 1, 2, 3, repeating, with a ceiling of three times a source's size."""
    weights = {source: place % 3 + 1 for place, source in enumerate(sorted(sizes))}
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if share * weights[s] > 3 * sizes[s]}
        if not above:
            return targets | {s: share * weights[s] for s in open_sources}
        targets |= {s: 3.0 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        open_sources -= above
    return targets


def balanced_factor(docs: list[tuple[int, float]], target: float) -> float:
    """By bisection: the factor at which documents taken ``min(3, prior * factor)`` times meet the target."""
    low, high = 0.0, 1e6
    for _ in range(200):
        middle = (low + high) / 2
        if sum(size * min(3, prior * middle) for size, prior in docs) < target:
            low = middle
        else:
            high = middle
    return high


def test_unequal_priors_meet_targets_with_tilted_rates(spark):
    draw = random.Random(8)
    rows = [(i, i, " ".join(["word"] * draw.choice([1, 5, 40, 300])), "abcd"[min(i % 11, 3)], draw.choice([0.2, 1.0, 5.0, 40.0])) for i in range(600)]
    docs = spark.createDataFrame(rows, "row_id bigint, doc_id bigint, text string, source string, prior double")
    sizes = {s: sum(len(r[2].split()) for r in rows if r[3] == s) for s in "abcd"}
    plan = mixing.plan_copies(docs, F.col("prior")).collect()
    targets = shared_out(sizes)
    assert {r.source: r.target for r in plan} == pytest.approx(targets)
    copies = {r.row_id: r.copies for r in plan}
    exchanged = 0
    for source in "abcd":
        own = [(i, len(text.split()), prior) for i, _, text, s, prior in rows if s == source]
        factor = balanced_factor([(size, prior) for _, size, prior in own], targets[source])
        for i, _, prior in own:
            rate = min(3, prior * factor)
            exchanged += not rate - 1 - 1e-6 <= copies[i] <= rate + 1 + 1e-6
        assert abs(sum(copies[i] * size for i, size, _ in own) - targets[source]) <= 150
    assert exchanged <= 4 and set(copies.values()) <= {0, 1, 2, 3}
