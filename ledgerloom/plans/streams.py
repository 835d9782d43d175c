"""Named queries: streaming ingest and continuously maintained rollups.

Each query runs its stream over all input available now (restartable: a rerun with the
same checkpoint processes only new input) and returns the maintained result.  The
``*_SQL`` constants give the batch result the stream must converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import ingest, storage
from ledgerloom.plans.reports import SUM_CENTS
from ledgerloom.plans.transactions import TRANSACTION_INGEST_SQL, with_tx
from ledgerloom.plans.workspace import dataset_root
from ledgerloom.sources import table_path
from ledgerloom.sources.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from ledgerloom.streaming import jobs as streams


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/streams/{name}"


def streaming_ingest_to_parquet(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw records into the region-partitioned enriched table; return it as stored."""
    root = _stream_root(spark, data_dir, "ingest")
    raw = streams.raw_transaction_stream(spark, table_path(data_dir, "txn_raw"), max_files_per_trigger)
    streams.await_all(streams.ingest_stream(raw, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoints"))
    return storage.read_parquet(spark, f"{root}/table", ENRICHED_SCHEMA, ENRICHED_COLUMNS, ["region"])


STREAMING_INGEST_TO_PARQUET_SQL = TRANSACTION_INGEST_SQL


def streaming_daily_revenue(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue and rows per (region, day of sale), maintained while records stream in."""
    root = _stream_root(spark, data_dir, "daily_revenue")
    raw = streams.raw_transaction_stream(spark, table_path(data_dir, "txn_raw"), max_files_per_trigger)
    q = streams.daily_revenue_stream(ingest.enrich(raw), f"{root}/state_log", f"{root}/checkpoint")
    streams.await_all([q])
    streams.compact_state_log(spark, f"{root}/state_log", ["region", "day"])
    return streams.daily_revenue_result(spark, f"{root}/state_log")


STREAMING_DAILY_REVENUE_SQL = with_tx(
    f"""
SELECT region, CAST(event_time AS DATE) AS day, CAST({SUM_CENTS} AS DOUBLE) / 100.0 AS total_revenue,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM tx WHERE event_time IS NOT NULL GROUP BY 1, 2
"""
)


def streaming_customer_spend(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase count, spend and first and last purchase per customer, kept current."""
    root = _stream_root(spark, data_dir, "customer_spend")
    raw = streams.raw_transaction_stream(spark, table_path(data_dir, "txn_raw"), max_files_per_trigger)
    q = streams.customer_spend_stream(ingest.enrich(raw), f"{root}/state_log", f"{root}/checkpoint")
    streams.await_all([q])
    streams.compact_state_log(spark, f"{root}/state_log", ["customer"])
    return streams.customer_spend_result(spark, f"{root}/state_log")


STREAMING_CUSTOMER_SPEND_SQL = with_tx(
    f"""
SELECT customer, CAST(count(*) AS BIGINT) AS frequency, CAST({SUM_CENTS} AS DOUBLE) / 100.0 AS monetary,
       min(event_time) AS first_purchase, max(event_time) AS last_purchase
FROM tx GROUP BY customer
"""
)
