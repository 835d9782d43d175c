"""Known answers on a 10-row sample of sales, worked out by hand."""

from __future__ import annotations

import pytest

from ledgerloom.operators import features, reports
from tests.rows import SAMPLE_SALES, tx_rows


@pytest.fixture(scope="module")
def tx(spark):
    return tx_rows(spark, SAMPLE_SALES).cache()


def test_totals_and_rollups(tx):
    cat = reports.revenue_by(tx, "category").collect()
    assert [(r.category, r.total_revenue, r.avg_revenue, r.transaction_count, r.units_sold) for r in cat] == [
        ("Tools", 1700.00, 566.67, 3, 4),
        ("Garden", 206.00, 68.67, 3, 6),
        ("Books", 171.50, 42.88, 4, 17),
    ]
    region = {r.region: (r.total_revenue, r.avg_revenue, r.transaction_count, r.units_sold) for r in reports.revenue_by(tx, "region").collect()}
    assert region == {"Delta": (1261.00, 420.33, 3, 8), "Coast": (525.00, 131.25, 4, 7), "Hills": (291.50, 97.17, 3, 12)}
    # The mean of the cash sales is exactly 58.375; exact cents round it half-up.
    pay = [(r.payment_method, r.total_revenue, r.avg_revenue, r.transaction_count) for r in reports.payment_summary(tx).collect()]
    assert pay == [("credit_card", 1700.00, 566.67, 3), ("cash", 233.50, 58.38, 4), ("debit_card", 144.00, 48.00, 3)]
    months = [(r.month, r.total_revenue, r.transaction_count) for r in reports.monthly_trend(tx).collect()]
    assert months == [("2023-05", 479.00, 3), ("2023-06", 273.50, 3), ("2023-07", 1325.00, 4)]


def test_summary_statistics(tx):
    s = {r.summary: r.revenue for r in reports.summary_stats(tx).collect()}
    assert s["count"] == 10.0
    assert s["mean"] == pytest.approx(207.75)
    assert s["stddev"] == pytest.approx(360.04, abs=0.005)
    assert s["min"] == 30.0 and s["max"] == 1200.0


def test_pivot_columns_differ_without_regard_to_case(spark, scratch):
    # Categories invented for the test: variants in case, null and the text 'null'.
    names = ["Electronics", "ELECTRONICS", None, "null", ""]
    rows = [(i, f"T{i}", "C", "North", name, 1.0 + i, 1, "2024-01-01 10:00:00", "cash") for i, name in enumerate(names)]
    reports.region_category_pivot(tx_rows(spark, rows)).write.parquet(f"{scratch}/wide")
    wide = spark.read.parquet(f"{scratch}/wide").first().asDict()
    assert wide == {"region": "North", "(empty)": 5.0, "ELECTRONICS": 2.0, "Electronics (2)": 1.0, "null": 4.0, "null (2)": 3.0}


def test_large_amounts_are_kept(spark):
    rows = [(i, f"T{i}", "C", "North", "Food", price, 2, "2024-01-01 10:00:00", "cash") for i, price in enumerate([1e17, 1e25])]
    assert sorted(r.revenue for r in tx_rows(spark, rows).collect()) == [2e17, 2e25]


def test_feature_flags(tx):
    f = features.transaction_features(tx)

    def ids(cond):
        return sorted(r.transaction_id for r in f.where(cond).collect())

    assert ids("is_weekend = 1") == ["A02", "A03", "A05", "A08"]
    assert ids("high_quantity = 1") == ["A02", "A06", "A09"]
    assert ids("is_high_value = 1") == ["A03", "A07"]


def test_region_health(tx):
    got = {r.region: round(r.region_health_score, 4) for r in reports.region_health_score(tx).collect()}
    assert got == {"Delta": 0.6667, "Coast": 0.4488, "Hills": 0.0}
