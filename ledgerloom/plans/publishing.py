"""Named queries: storing, verifying and inspecting the published datasets.

Each query takes ``(spark, data_dir)`` and stores its datasets under the session's work
folder (see ``ledgerloom.plans.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ledgerloom.operators import storage, versions
from ledgerloom.operators.features import transaction_features
from ledgerloom.plans import jobs
from ledgerloom.plans.customers import load_rules
from ledgerloom.plans.transactions import load_raw, load_tx, with_tx
from ledgerloom.plans.workspace import dataset_root, fresh_folder
from ledgerloom.sources.schemas import ENRICHED_SCHEMA

PRUNED_REGIONS = ("North", "Überland")
PRUNED_COLUMNS = ("transaction_id", "customer", "category", "revenue", "month")


def feature_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, store it by region, by month and flat, verify, read back."""
    return jobs.publish_features(spark, load_tx(spark, data_dir), dataset_root(spark, data_dir))


FEATURE_TABLE_PUBLISH_SQL = with_tx(
    """
, m AS (SELECT avg(revenue) AS mean FROM tx)
SELECT tx.*, CAST(hour(event_time) AS INTEGER) AS hour, CAST(day(event_time) AS INTEGER) AS day,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS dayofweek, CAST(month(event_time) AS INTEGER) AS month,
       CAST(CASE WHEN dayofweek(event_time) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN revenue > (SELECT mean FROM m) THEN 1 ELSE 0 END AS INTEGER) AS is_high_value,
       CAST(CASE WHEN quantity > 3 THEN 1 ELSE 0 END AS INTEGER) AS high_quantity
FROM tx
"""
)


def roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored feature copy: counts written and read back, schema match, pass."""
    root = dataset_root(spark, data_dir)
    tx = load_tx(spark, data_dir)
    jobs.publish_features(spark, tx, root, verify=False)
    return jobs.feature_roundtrip(spark, root, transaction_features(tx))


def publish_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run everything end to end; store features, segments and anomalies; report sizes."""
    rules = load_rules(spark, data_dir)
    return jobs.publish_all(spark, load_raw(spark, data_dir), rules, f"{dataset_root(spark, data_dir)}/published")


PUBLISH_OUTPUTS_SQL = with_tx(
    """
SELECT 'features' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM tx
UNION ALL SELECT 'segments', CAST(count(DISTINCT customer) + max(CASE WHEN customer IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM tx
UNION ALL SELECT 'anomalies', CAST(count(*) AS BIGINT) FROM (
  SELECT t.* FROM tx t
  CROSS JOIN (SELECT avg(revenue) AS mu, stddev_samp(revenue) AS sd FROM tx) g
  LEFT JOIN (SELECT category, avg(revenue) AS cmu, stddev_samp(revenue) AS csd FROM tx GROUP BY category) c
    ON t.category IS NOT DISTINCT FROM c.category
  WHERE coalesce(abs((t.revenue - g.mu) / nullif(g.sd, 0)) > 2, false)
     OR coalesce(abs((t.revenue - c.cmu) / nullif(c.csd, 0)) > 2, false))
"""
)


def parquet_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table twice to one path under each save mode; count the result.

    The table is staged once; every mode starts from an empty folder.
    """
    run = fresh_folder(spark, "write-modes")
    storage.write_parquet(load_tx(spark, data_dir), f"{run}/staged")
    tx = storage.read_parquet(spark, f"{run}/staged", ENRICHED_SCHEMA)
    first = tx.count()
    rows = []
    for mode in storage.SAVE_MODES:
        path = f"{run}/{mode}"
        tx.write.mode("error").parquet(path)
        failed = False
        try:
            tx.write.mode(mode).parquet(path)
        except AnalysisException:
            failed = True
        final = spark.read.schema(ENRICHED_SCHEMA).parquet(path).count()
        rows.append((mode, first, final, failed))
    return spark.createDataFrame(rows, "mode string, first_count bigint, final_count bigint, second_write_failed boolean")


PARQUET_WRITE_MODES_SQL = with_tx(
    """
, n AS (SELECT CAST(count(*) AS BIGINT) AS c FROM tx)
SELECT 'overwrite' AS mode, c AS first_count, c AS final_count, false AS second_write_failed FROM n
UNION ALL SELECT 'append', c, 2 * c, false FROM n
UNION ALL SELECT 'ignore', c, c, false FROM n
UNION ALL SELECT 'error', c, c, true FROM n
"""
)


def _region_copy(spark: SparkSession, data_dir: str) -> str:
    return jobs.publish_layout(spark, load_tx(spark, data_dir), dataset_root(spark, data_dir), "region")


def parquet_pruned_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected columns of the 'North' and 'Überland' folders of the region copy."""
    path = _region_copy(spark, data_dir)
    return storage.pruned_read(spark, path, "region", PRUNED_REGIONS, PRUNED_COLUMNS, jobs.FEATURE_SCHEMA)


PARQUET_PRUNED_READ_SQL = with_tx(
    """
SELECT region, transaction_id, customer, category, revenue, CAST(month(event_time) AS INTEGER) AS month
FROM tx WHERE region IN ('North', 'Überland')
"""
)


def parquet_compacted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table by region with at most ceil(n / 1e6) files per folder."""
    path = versions.new_run(f"{dataset_root(spark, data_dir)}/features/region_compacted")
    storage.compacted_write(transaction_features(load_tx(spark, data_dir)), path, ["region"], 1_000_000)
    versions.make_current(spark, path)
    back = spark.read.schema(jobs.FEATURE_SCHEMA).parquet(path)
    return storage.folder_file_counts(back, ["region"])


def partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, data files and bytes per region folder of the stored feature table."""
    path = _region_copy(spark, data_dir)
    back = spark.read.schema(jobs.FEATURE_SCHEMA).parquet(path)
    return storage.partition_layout(back, ["region"])


def _copy(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    root = dataset_root(spark, data_dir)
    jobs.publish_layout(spark, load_tx(spark, data_dir), root, layout)
    return jobs.read_features(spark, root, layout)


def parquet_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table stored in one folder per region, read back."""
    return _copy(spark, data_dir, "region")


def parquet_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table stored in one folder per month of the year, read back."""
    return _copy(spark, data_dir, "month")


def parquet_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table stored unpartitioned, read back."""
    return _copy(spark, data_dir, "flat")


PARQUET_BY_REGION_SQL = FEATURE_TABLE_PUBLISH_SQL
PARQUET_BY_MONTH_SQL = FEATURE_TABLE_PUBLISH_SQL
PARQUET_FLAT_SQL = FEATURE_TABLE_PUBLISH_SQL


def parquet_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region copy read without a declared schema, as a downstream consumer would.

    Types come from the Parquet footers and the region column from the folder names,
    moved to the end; the selected columns are those a consumer of the table needs.
    """
    back = storage.read_parquet(spark, _region_copy(spark, data_dir), partition_by=["region"])
    return back.select(
        "transaction_id", "customer", "region", "category", "revenue", "month", "is_weekend", "is_high_value", "high_quantity"
    )
