"""Streams converge to the batch result whatever the batch sizes, stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerloom.operators import ingest, reports
from ledgerloom.operators import ordering as O
from ledgerloom.plans.transactions import load_raw
from ledgerloom.sources.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from ledgerloom.streaming import jobs as streams


def _split_source(spark, small_dir, folder, parts):
    """Write the raw table as ``parts`` files, in arrival order, into ``folder``."""
    order = [O.asc("ingest_time"), O.asc("id")]
    raw = O.equal_count_tiles(load_raw(spark, small_dir), order, parts, "__part")
    for p in range(1, parts + 1):
        raw.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"arrival-{p:03d}"))
    return [os.path.join(folder, f"arrival-{p:03d}") for p in range(1, parts + 1)]


def _land(src, landing):
    """Make the Parquet files of ``src`` arrive in the landing folder."""
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(landing, f"{os.path.basename(src)}-{f}"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_survives_restart(spark, small_dir, scratch):
    staged = _split_source(spark, small_dir, os.path.join(scratch, "staged"), 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, quarantine, ckpt = (os.path.join(scratch, n) for n in ("table", "quarantine", "ckpt"))
    # First run sees two files, one per micro-batch; the restart sees all four.
    for src in staged[:2]:
        _land(src, landing)
    streams.await_all(streams.ingest_stream(streams.raw_transaction_stream(spark, landing, 1), table, quarantine, ckpt))
    for src in staged[2:]:
        _land(src, landing)
    streams.await_all(streams.ingest_stream(streams.raw_transaction_stream(spark, landing, 1), table, quarantine, ckpt))
    streams.await_all(streams.ingest_stream(streams.raw_transaction_stream(spark, landing, 1), table, quarantine, ckpt))
    stored = spark.read.schema(ENRICHED_SCHEMA).parquet(table).select(*ENRICHED_COLUMNS)
    expected = ingest.enrich(load_raw(spark, small_dir))
    assert _same(stored, expected)
    assert _same(spark.read.parquet(quarantine).select(*ingest.QUARANTINE_COLUMNS), ingest.quarantine(load_raw(spark, small_dir)))


def test_stateful_rollups_equal_batch_after_restart(spark, small_dir, scratch):
    staged = _split_source(spark, small_dir, os.path.join(scratch, "staged"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def run():
        enriched = ingest.enrich(streams.raw_transaction_stream(spark, landing, 1))
        streams.await_all([
            streams.daily_revenue_stream(enriched, f"{scratch}/daily", f"{scratch}/daily_ckpt"),
            streams.customer_spend_stream(enriched, f"{scratch}/spend", f"{scratch}/spend_ckpt"),
        ])

    _land(staged[0], landing)
    run()
    # Snapshot the state between runs; later reads combine it with newer batches.
    assert streams.compact_state_log(spark, f"{scratch}/daily", ["region", "day"]) is not None
    streams.compact_state_log(spark, f"{scratch}/spend", ["customer"])
    for src in staged[1:]:
        _land(src, landing)
    run()
    run()
    streams.compact_state_log(spark, f"{scratch}/spend", ["customer"])
    tx = ingest.enrich(load_raw(spark, small_dir))
    daily = tx.where(F.col("event_time").isNotNull()).groupBy("region", F.to_date("event_time").alias("day")).agg(
        *reports.money_aggregates(), F.count(F.lit(1)).alias("transaction_count")
    ).select("region", "day", reports.total_revenue_col(), "transaction_count")
    assert _same(streams.daily_revenue_result(spark, f"{scratch}/daily"), daily)
    spend = tx.groupBy("customer").agg(
        F.count(F.lit(1)).alias("frequency"), *reports.money_aggregates(),
        F.min("event_time").alias("first_purchase"), F.max("event_time").alias("last_purchase"),
    ).select("customer", "frequency", reports.total_revenue_col("monetary"), "first_purchase", "last_purchase")
    assert _same(streams.customer_spend_result(spark, f"{scratch}/spend"), spend)
