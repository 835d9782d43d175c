"""Approximate percentiles stay within their rank error, checked against exact ranks."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerloom.plans.reports import revenue_percentiles_approx
from ledgerloom.plans.transactions import load_tx
from tests.conftest import data_root


def within_rank(values: np.ndarray, x: float, target: float, slack: float) -> bool:
    """``x`` occurs in ``values`` at some 1-based ascending rank within ``slack`` of ``target``.

    Ranks are whole numbers while ``target`` (such as 0.5 * n) need not be, so one rank
    of rounding is allowed on top of ``slack``.
    """
    ordered = np.sort(values)
    first = np.searchsorted(ordered, x, side="left") + 1
    last = np.searchsorted(ordered, x, side="right")
    if last < first:
        return False
    nearest = min(max(target, first), last)
    return abs(nearest - target) <= slack + 1 + 1e-9


def groups(spark, data_dir: str, by: str) -> dict:
    pdf = load_tx(spark, data_dir).where("revenue is not null").select(by, "revenue").toPandas()
    return {k: g["revenue"].to_numpy() for k, g in pdf.groupby(by, dropna=False)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_rank_error(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    exact = groups(spark, data_dir, "region")
    rows = revenue_percentiles_approx(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[r.region] if r.region is not None else next(v for k, v in exact.items() if not isinstance(k, str))
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(values, x, q * n, 0.01 * n), (r.region, q, x)
