"""The toolkit's end-to-end jobs: ingest, features, segments, anomalies, publishing.

Each job reads its inputs, runs the operators and stores its datasets under a root
folder.  A rerun publishes new versions (``ledgerloom.operators.versions``), so results read
from earlier ones stay valid.  Stored tables are returned as read back, so callers see
exactly what a consumer of the stored data sees.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import anomalies, features, ingest, rfm, segments, storage, versions
from ledgerloom.operators.feed import accepted_records
from ledgerloom.operators.joins import join_small
from ledgerloom.operators.rfm import RFM_SCORE_COLUMNS
from ledgerloom.sources.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA

FEATURE_COLUMNS = features.FEATURE_COLUMNS
SEGMENT_COLUMNS = RFM_SCORE_COLUMNS + ["fm", "segment"]
ANOMALY_COLUMNS = [
    "id",
    "transaction_id",
    "customer",
    "category",
    "revenue",
    "z",
    "is_anomaly",
    "category_z",
    "is_category_anomaly",
]
FEATURE_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields
    + [T.StructField(c, T.IntegerType(), True) for c in FEATURE_COLUMNS[len(ENRICHED_COLUMNS):]]
)
APPENDED_SCHEMA = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])
APPENDED_BATCH_SCHEMA = T.StructType(APPENDED_SCHEMA.fields + [T.StructField("batch", T.StringType(), True)])


# ---------------------------------------------------------------- transactions

def transactions_path(root: str) -> str:
    return f"{root}/transactions"


def ingest_transactions(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Validate and enrich raw records; store the enriched table and the quarantine.

    Returns the enriched table as stored.
    """
    path = versions.publish(ingest.enrich(raw), f"{transactions_path(root)}/base")
    versions.publish(ingest.quarantine(raw), f"{root}/quarantine")
    return storage.read_parquet(spark, path, ENRICHED_SCHEMA)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(versions.current(spark, f"{root}/quarantine")).select(*ingest.QUARANTINE_COLUMNS)


def append_feed_files(spark: SparkSession, lines: DataFrame, root: str) -> str | None:
    """Append the accepted records of upload files not appended before; each file once.

    Every run writes the new files' records into its own batch folder and then records
    the batch's file names in a ledger; readers only see batches whose ledger entry
    exists.  A run stopped before its ledger entry leaves an invisible batch, and the
    rerun appends those files again in a new batch, so nothing is lost or doubled.
    Returns the batch id, or None when every file was already appended.
    """
    table = transactions_path(root)
    ledger = f"{table}/_appended_files"
    done = _read_if_exists(spark, ledger, "file_name string, batch string")
    files = lines.select("file_name").distinct()
    if done is not None:
        files = files.join(done.select("file_name"), "file_name", "left_anti")
    new_lines = lines.join(files, "file_name", "left_semi")
    if new_lines.limit(1).count() == 0:
        return None
    batch = uuid.uuid4().hex
    records = accepted_records(new_lines)
    enriched = ingest.with_revenue(records).select(
        *[F.lit(None).cast("timestamp").alias(c) if c == "ingest_time" else F.col(c) for c in ENRICHED_COLUMNS],
        F.col("file_name").alias("source_file"),
    )
    storage.write_parquet(enriched, f"{table}/appended/batch={batch}")
    # One file, so that the ledger entry appears as a whole or not at all.
    files.select("file_name").coalesce(1).write.mode("overwrite").parquet(f"{ledger}/batch={batch}")
    return batch


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The stored enriched table: ingested rows plus committed feed appends."""
    table = transactions_path(root)
    base = storage.read_parquet(spark, versions.current(spark, f"{table}/base"), ENRICHED_SCHEMA).withColumn(
        "source_file", F.lit(None).cast("string")
    )
    ledger = _read_if_exists(spark, f"{table}/_appended_files", "file_name string, batch string")
    appended = _read_if_exists(spark, f"{table}/appended", APPENDED_BATCH_SCHEMA)
    if ledger is None or appended is None:
        return base
    committed = ledger.select("batch").distinct()
    visible = join_small(appended, committed, "batch", "left_semi").drop("batch")
    return base.unionByName(visible)


def _read_if_exists(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- one record per transaction

CURRENT_COLUMNS = [
    "transaction_id", "id", "customer", "region", "category", "unit_price", "quantity", "payment_method", "revenue", "event_time", "source_file",
]
_DECIDING = ["ingest_time", "line_no"]

#: Current transactions that one task merges.
ROWS_PER_BUCKET = 250_000


def merge_transactions(spark: SparkSession, tx: DataFrame, root: str) -> None:
    """Merge delivered records into the stored table of current transactions."""
    delivered = tx.withColumns({"source_file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")})
    _merge(spark, delivered, None, root)


def merge_feed_files(spark: SparkSession, lines: DataFrame, root: str) -> bool:
    """Merge the accepted records of upload files into the stored table; False if none is new.

    A file counts once: its name is stored with the version that holds its records.
    """
    files = lines.select("file_name").distinct()
    stored = versions.current_or_none(spark, f"{root}/current_transactions")
    if stored is not None:
        files = files.join(spark.read.parquet(f"{stored}/files"), "file_name", "left_anti")
    if files.isEmpty():
        return False
    records = ingest.with_revenue(accepted_records(lines.join(files, "file_name", "left_semi")))
    uploads = records.withColumnRenamed("file_name", "source_file").withColumn("ingest_time", F.lit(None).cast("timestamp"))
    _merge(spark, uploads, files, root)
    return True


def _table_name(run: str) -> str:
    """The catalog's name for the rows of a version; its entry tells Spark how they are bucketed."""
    return f"current_transactions_{run.rsplit('-', 1)[1]}"


def _deciding_records(spark: SparkSession, records: DataFrame, stored: str | None) -> tuple[DataFrame, int]:
    """Every transaction's deciding record, from ``records`` and the version ``stored``; the number of buckets.

    Stored rows stay in their buckets, and only ``records`` are shuffled to them.  A version that
    this session's catalog doesn't know, or one that has outgrown its buckets, is shuffled once.
    """
    # Records compare by their first fields, so the greatest decides.
    first = ["ingest_time", "id", "source_file", "line_no"]
    rest = [c for c in CURRENT_COLUMNS[1:] if c not in first]
    record = F.struct(F.col("source_file").isNotNull().alias("uploaded"), *first, *rest).alias("record")
    new = records.where("transaction_id is not null").select("transaction_id", record)
    rows, buckets, old = new.count(), 0, None
    if stored is not None:
        old, name = spark.read.parquet(f"{stored}/rows"), _table_name(stored)
        rows += old.count()
        if spark.catalog.tableExists(name):
            old = spark.table(name)
            buckets = int(spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Num Buckets'").first().data_type)
    needed = max(1, -(-rows // ROWS_PER_BUCKET))
    if needed > 4 * buckets:
        buckets = needed
    chosen = new.repartition(buckets, "transaction_id").groupBy("transaction_id").agg(F.max("record").alias("record"))
    if old is not None:
        both = old.select("transaction_id", record.alias("before")).join(chosen, "transaction_id", "full")
        chosen = both.select("transaction_id", F.greatest("before", "record").alias("record"))
    return chosen.select("transaction_id", *[f"record.{c}" for c in [*CURRENT_COLUMNS[1:], *_DECIDING]]), buckets


def _merge(spark: SparkSession, records: DataFrame, files: DataFrame | None, root: str) -> None:
    """Publish a version in which every transaction has its deciding record, stored or new.

    Uploads outrank deliveries.  Among uploads the largest id decides, then the last file name
    and line; among deliveries the latest arrival, then the largest id.  The choice depends on
    the records alone, so their order and repeats don't matter.  The record counts whole.
    """
    table = f"{root}/current_transactions"
    stored, run = versions.current_or_none(spark, table), versions.new_run(table)
    chosen, buckets = _deciding_records(spark, records, stored)
    known = spark.read.parquet(f"{stored}/files") if stored is not None else spark.createDataFrame([], "file_name string")
    chosen.write.format("parquet").bucketBy(buckets, "transaction_id").option("path", f"{run}/rows").saveAsTable(_table_name(run))
    storage.write_parquet(known if files is None else known.unionByName(files), f"{run}/files")
    versions.make_current(spark, run)


def read_current_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The stored table with one record per transaction."""
    return spark.read.parquet(f"{versions.current(spark, f'{root}/current_transactions')}/rows").select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- features

def features_path(root: str, layout: str) -> str:
    return f"{root}/features/{layout}"


FEATURE_LAYOUTS: dict[str, Sequence[str]] = {"region": ["region"], "month": ["month"], "flat": []}


def publish_features(spark: SparkSession, tx: DataFrame, root: str, verify: bool = True) -> DataFrame:
    """Build the feature table and store it by region, by month and unpartitioned.

    The features are computed once into the flat copy; the partitioned copies are
    written from that stored copy, so the mean revenue and calendar parts are not
    recomputed.  With ``verify`` every copy is read back and compared with the table built
    from ``tx`` (row count, column names and types); a mismatch raises.  Returns the
    region-partitioned copy as read back, region values exactly as written.
    """
    built = features.transaction_features(tx)
    flat = storage.read_parquet(spark, versions.publish(built, features_path(root, "flat")), FEATURE_SCHEMA)
    for layout in ("region", "month"):
        versions.publish(flat, features_path(root, layout), FEATURE_LAYOUTS[layout])
    if verify:
        report = feature_roundtrip(spark, root, built)
        failed = [r["layout"] for r in report.collect() if not r["passed"]]
        if failed:
            raise RuntimeError(f"feature copies failed verification: {failed}")
    return read_features(spark, root, "region")


def publish_layout(spark: SparkSession, tx: DataFrame, root: str, layout: str) -> str:
    """Build the feature table and store it in one layout only; the new version's folder."""
    return versions.publish(features.transaction_features(tx), features_path(root, layout), FEATURE_LAYOUTS[layout])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_features(spark: SparkSession, root: str, layout: str = "region") -> DataFrame:
    """A stored copy of the feature table under the declared schema, in column order."""
    return storage.read_parquet(
        spark, versions.current(spark, features_path(root, layout)), FEATURE_SCHEMA, FEATURE_COLUMNS, FEATURE_LAYOUTS[layout]
    )


def feature_roundtrip(spark: SparkSession, root: str, written: DataFrame) -> DataFrame:
    """Compare each stored feature copy with ``written``, the table as built from its source."""
    copies = {layout: (versions.current(spark, features_path(root, layout)), keys) for layout, keys in FEATURE_LAYOUTS.items()}
    return storage.roundtrip_report(spark, written, copies)


# ---------------------------------------------------------------- segments

def customer_segments(tx: DataFrame, rules: Sequence[segments.Rule], as_of=None) -> DataFrame:
    """RFM metrics, scores and segment per customer (the segment table's rows)."""
    scored = rfm.rfm_scores(rfm.rfm_metrics(tx, as_of))
    return segments.segment(scored, rules).select(*SEGMENT_COLUMNS)


def publish_segments(spark: SparkSession, tx: DataFrame, rules: Sequence[segments.Rule], root: str) -> DataFrame:
    """Store the customer segment table and return it as stored."""
    path = versions.publish(customer_segments(tx, rules), f"{root}/segments")
    return spark.read.parquet(path).select(*SEGMENT_COLUMNS)


# ---------------------------------------------------------------- anomalies

def publish_anomalies(spark: SparkSession, tx: DataFrame, root: str) -> DataFrame:
    """Score every row against both baselines; store the flagged rows.

    Returns all scored rows (the stored dataset holds only rows flagged by either).
    """
    scored = anomalies.score_both(tx)
    flagged = scored.where(F.col("is_anomaly") | F.col("is_category_anomaly")).select(*ANOMALY_COLUMNS)
    versions.publish(flagged, f"{root}/anomalies")
    return scored.select(*ANOMALY_COLUMNS)


def read_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(versions.current(spark, f"{root}/anomalies")).select(*ANOMALY_COLUMNS)


# ---------------------------------------------------------------- everything

def publish_all(spark: SparkSession, raw: DataFrame, rules: Sequence[segments.Rule], root: str) -> DataFrame:
    """Run every part end to end and store features, segments and anomalies.

    Returns one row per dataset with the row count read back from storage.
    """
    tx = ingest_transactions(spark, raw, root)
    publish_features(spark, tx, root)
    publish_segments(spark, tx, rules, root)
    publish_anomalies(spark, tx, root)
    counts = [
        ("features", read_features(spark, root, "flat").count()),
        ("segments", spark.read.parquet(versions.current(spark, f"{root}/segments")).count()),
        ("anomalies", read_anomalies(spark, root).count()),
    ]
    return spark.createDataFrame(counts, "dataset string, row_count bigint")
