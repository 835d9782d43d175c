"""Edge cases: ties, tile remainders, rule order, boundaries, nulls, flat groups, money."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import features, ingest, reports
from tests.rows import raw_rows, tx_rows

# All rows below are made up for the tests.


def _row(i, region="North", price=10.0, qty=1, ts="2024-01-01 10:00:00", customer="C1", category="Food", tid=None):
    return (i, tid or f"T{i:03d}", customer, region, category, price, qty, ts, "cash")


def test_boundaries_set_no_flag(spark):
    tx = tx_rows(spark, [_row(1, qty=3, price=1.0), _row(2, qty=1, price=3.0)])
    f = features.transaction_features(tx).orderBy("id").collect()
    assert [r.high_quantity for r in f] == [0, 0]
    assert [r.is_high_value for r in f] == [0, 0]  # both equal the mean of 3.00


def test_bad_timestamps_are_quarantined(spark):
    bad = ["2024-02-30 10:00:00", "2024-01-01T10:00:00", "2024-01-01", "01/02/2024 10:00:00", "", "n/a", "0000-01-01 00:00:00"]
    rows = [_row(i, ts=t) for i, t in enumerate(bad, start=1)] + [_row(99, ts=None), _row(100, ts="2024-02-29 23:59:59")]
    raw = raw_rows(spark, rows)
    assert sorted(r.id for r in ingest.enrich(raw).collect()) == [99, 100]
    q = ingest.quarantine(raw).collect()
    assert sorted(r.id for r in q) == list(range(1, len(bad) + 1))
    assert {r.reason for r in q} == {"bad_timestamp"}


def test_two_years_two_trend_rows_one_month_value(spark):
    tx = tx_rows(spark, [_row(1, ts="2023-01-10 10:00:00"), _row(2, ts="2024-01-10 10:00:00")])
    assert reports.monthly_trend(tx).count() == 2
    assert features.transaction_features(tx).select("month").distinct().count() == 1


def test_nulls_are_counted_and_grouped(spark):
    rows = [
        (1, "T1", None, "North", None, None, 2, None, "cash"),
        (2, "T2", "C", "North", None, 4.0, 1, "2024-01-01 10:00:00", "cash"),
        (3, "T3", "C", "North", "Food", 2.0, None, "2024-01-01 10:00:00", "cash"),
    ]
    tx = tx_rows(spark, rows)
    cat = {r.category: (r.total_revenue, r.avg_revenue, r.transaction_count) for r in reports.revenue_by(tx, "category").collect()}
    assert cat == {None: (4.0, 4.0, 2), "Food": (None, None, 1)}
    f = features.transaction_features(tx).orderBy("id").collect()
    assert [(r.is_weekend, r.is_high_value, r.high_quantity) for r in f] == [(0, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_half_cent_means_round_away_from_zero(spark):
    rows = [_row(1, price=1.00), _row(2, price=1.01), _row(3, region="South", price=-1.00), _row(4, region="South", price=-1.01)]
    got = {r.region: r.avg_revenue for r in reports.revenue_by(tx_rows(spark, rows), "region").collect()}
    assert got == {"North": 1.01, "South": -1.01}


def test_revenue_uses_shortest_decimal_price(spark):
    tx = tx_rows(spark, [_row(1, price=1.005, qty=1), _row(2, price=2.675, qty=1), _row(3, price=0.125, qty=3)])
    assert [r.revenue for r in tx.orderBy("id").collect()] == [1.01, 2.68, 0.38]


def test_strict_parse_raises_lenient_gives_null(spark):
    raw = raw_rows(spark, [_row(1, ts="2024-02-30 10:00:00"), _row(2)])
    assert [r.event_time for r in ingest.with_event_time(raw).orderBy("id").collect()] == [None, dt.datetime(2024, 1, 1, 10)]
    with pytest.raises(Exception, match="malformed sale time"):
        ingest.with_event_time(raw, strict=True).collect()


def test_zero_filled_pivot_keeps_every_pair_and_total(spark, small_dir):
    from ledgerloom.plans.reports import pivot_zero_filled, revenue_by_category
    from ledgerloom.plans.transactions import load_tx

    wide = pivot_zero_filled(spark, small_dir)
    tx = load_tx(spark, small_dir)
    value_cols = [c for c in wide.columns if c != "customer"]
    assert wide.count() == tx.select("customer").distinct().count()
    assert wide.select(*[F.sum(F.col(f"`{c}`").isNull().cast("int")) for c in value_cols]).first() == tuple([0] * len(value_cols))
    per_category = {r.category: r.total_revenue for r in revenue_by_category(spark, small_dir).collect() if r.total_revenue is not None}
    sums = wide.select(*[F.sum(F.col(f"`{c}`")).alias(c) for c in value_cols]).first().asDict()
    for category, total in per_category.items():
        name = "null" if category is None else category
        assert sums[name] == pytest.approx(total, abs=0.005)


def test_read_back_without_schema_recovers_partition_column(spark, small_dir):
    from ledgerloom.plans.publishing import parquet_read_back
    from ledgerloom.plans.transactions import load_tx

    back = parquet_read_back(spark, small_dir)
    assert dict(back.dtypes)["region"] == "string"
    a = back.groupBy("region").count()
    b = load_tx(spark, small_dir).groupBy("region").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
