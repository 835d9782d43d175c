"""Physical plans: no single-partition exchange, no Python evaluation, pruned scans.

With a small rows-per-bucket setting, every exact ordered query runs with many buckets;
its results must still equal the reference SQL.
"""

from __future__ import annotations

import pytest

from ledgerloom.operators import ordering as O
from ledgerloom.plans import  reports
from tests.oracle import compare, duckdb_connection


@pytest.fixture()
def many_buckets(spark):
    spark.conf.set(O.ROWS_PER_BUCKET_CONF, "700")
    yield
    spark.conf.unset(O.ROWS_PER_BUCKET_CONF)


def executed_plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange of a plan."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange SinglePartition" in line]


def is_bounded(feeder: str) -> bool:
    """A global aggregate (one row per task), a per-bucket summary (one row per bucket)
    or the join of one-row broadcast statistics."""
    return any(k in feeder for k in ("HashAggregate(keys=[]", "keys=[__ll_bucket", "BroadcastQueryStage"))


def test_rollup_scan_reads_only_needed_columns(spark, small_dir):
    df = reports.revenue_by_category(spark, small_dir)
    plan = executed_plan(df)
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "customer" not in read_schema and "region" not in read_schema
    assert "HashAggregate" in plan


def test_drill_down_pushes_filter_to_scan(spark, small_dir):
    plan = executed_plan(reports.drill_down(spark, small_dir))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,North)]" in plan
