"""Streaming ingest and stateful rollups over raw transactions, exactly once.

* ``ingest_stream`` validates and enriches raw records as they arrive and appends them
  to the enriched table (partitioned by region) through Spark's file sink, whose commit
  log makes every micro-batch visible exactly once; malformed records go to a separate
  quarantine sink.  Each sink has its own checkpoint, so a restart resumes where the
  last committed batch ended.
* ``daily_revenue_stream`` and ``customer_spend_stream`` keep running aggregates in
  Spark's checkpointed state store, without a watermark: a row counts however late it
  arrives.  Each micro-batch emits the keys it changed (update mode); ``foreachBatch``
  writes them to a folder named after the batch id, overwriting it, so replaying a
  batch after a restart rewrites the same rows.  ``latest_state`` reads the current
  value of every key: its row from the newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.money import cents_to_amount, sum_cents
from ledgerloom.operators import ingest, storage
from ledgerloom.sources.schemas import ENRICHED_COLUMNS, RAW_TXN_SCHEMA


def raw_transaction_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transaction files arriving under ``source``, read under the declared schema.

    ``source`` is a folder that receives Parquet files, or a single Parquet file, which
    is then watched as the only matching name in its folder.
    """
    reader = spark.readStream.schema(RAW_TXN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_stream(
    raw: DataFrame, table: str, quarantine: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the two sinks: enriched rows by region, malformed rows apart.

    Read the table with ``storage.read_parquet`` and ``partition_by=["region"]``.
    """
    enriched = storage.with_partition_texts(ingest.enrich(raw).select(*ENRICHED_COLUMNS), ["region"], storage.folder_key)
    tq = _start(
        enriched.writeStream.format("parquet").option("path", table).partitionBy("region").outputMode("append"),
        f"{checkpoint_root}/table",
        available_now,
    )
    qq = _start(
        ingest.quarantine(raw).writeStream.format("parquet").option("path", quarantine).outputMode("append"),
        f"{checkpoint_root}/quarantine",
        available_now,
    )
    return [tq, qq]


def _upsert_log(output: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write_batch


def _stateful(aggregated: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_upsert_log(output))
    return _start(writer, checkpoint, available_now)


def daily_revenue_stream(
    enriched: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep revenue (in cents) and row counts per (region, day of sale) current."""
    timed = enriched.where(F.col("event_time").isNotNull())
    agg = timed.groupBy("region", F.to_date("event_time").alias("day")).agg(
        sum_cents(F.col("revenue")).alias("revenue_cents"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return _stateful(agg, output, checkpoint, available_now)


def customer_spend_stream(
    enriched: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep purchase count, spend and first and last purchase per customer current."""
    agg = enriched.groupBy("customer").agg(
        F.count(F.lit(1)).alias("frequency"),
        sum_cents(F.col("revenue")).alias("revenue_cents"),
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"),
    )
    return _stateful(agg, output, checkpoint, available_now)


def _snapshots(output: str) -> str:
    return f"{output}_snapshots"


def _newest_snapshot(spark: SparkSession, output: str) -> int | None:
    """Batch id covered by the newest completed snapshot of the log, if any."""
    root = spark._jvm.org.apache.hadoop.fs.Path(_snapshots(output))
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    covered = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            covered.append(int(name[len("upto="):]))
    return max(covered) if covered else None


def _current_rows(spark: SparkSession, output: str, keys: Sequence[str], until: int | None = None) -> DataFrame:
    log = spark.read.parquet(output)
    if until is not None:
        log = log.where(F.col("batch_id") <= until)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    covered = _newest_snapshot(spark, output)
    if covered is not None:
        snapshot = spark.read.parquet(f"{_snapshots(output)}/upto={covered}").withColumn("batch_id", F.lit(covered))
        log = log.where(F.col("batch_id") > covered).unionByName(snapshot.select(*log.columns))
    latest = log.groupBy(F.struct(*keys).alias("__ll_k")).agg(
        F.max_by(F.struct(*keys, *values), F.col("batch_id")).alias("__ll_row")
    )
    return latest.select(*[F.col(f"__ll_row.{c}").alias(c) for c in [*keys, *values]])


def latest_state(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """The current row of every key: the one written by the newest micro-batch.

    Reads the newest completed snapshot (see ``compact_state_log``) and only the
    batches written after it, so the cost follows the live state, not the log's age.
    """
    return _current_rows(spark, output, keys)


def compact_state_log(spark: SparkSession, output: str, keys: Sequence[str]) -> int | None:
    """Write the current state of every key as one snapshot covering the newest batch.

    Safe while the stream runs: the snapshot covers the batches up to the newest one
    present when it starts, and readers use it only once its write has completed.
    Returns the batch id it covers, or None for an empty log.
    """
    upto = spark.read.parquet(output).agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _newest_snapshot(spark, output):
        return upto
    _current_rows(spark, output, keys, upto).write.mode("overwrite").parquet(f"{_snapshots(output)}/upto={upto}")
    return upto


def daily_revenue_result(spark: SparkSession, output: str) -> DataFrame:
    """The maintained daily revenue table: region, day, total revenue, row count."""
    s = latest_state(spark, output, ["region", "day"])
    return s.select("region", "day", cents_to_amount(F.col("revenue_cents")).alias("total_revenue"), "transaction_count")


def customer_spend_result(spark: SparkSession, output: str) -> DataFrame:
    """The maintained customer spend table."""
    s = latest_state(spark, output, ["customer"])
    return s.select(
        "customer",
        "frequency",
        cents_to_amount(F.col("revenue_cents")).alias("monetary"),
        "first_purchase",
        "last_purchase",
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until every query has processed the available input and stopped."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
