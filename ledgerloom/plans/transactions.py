"""Named queries: loading, validating and appending transactions.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet dataset per
input table.  The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the input tables; the tests compare both.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import cents_to_amount, sum_cents
from ledgerloom.operators import feed, ingest, versions
from ledgerloom.plans import jobs
from ledgerloom.plans.workspace import dataset_root, fresh_folder
from ledgerloom.sources import read_feed_lines, read_txn_raw, table_path
from ledgerloom.sources.schemas import ENRICHED_COLUMNS


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_txn_raw(spark, table_path(data_dir, "txn_raw"))


def load_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched transactions (validated rows with revenue and event time)."""
    return ingest.enrich(load_raw(spark, data_dir))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_lines(spark, table_path(data_dir, "txn_feed_lines"))


# A sale time names a real time when it matches the pattern and parses; revenue is the
# price in its shortest decimal form times quantity, rounded half away from zero.
PARSED_RAW_SQL = """
SELECT r.*,
       CASE WHEN regexp_full_match(r."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND substr(r."timestamp", 1, 4) <> '0000'
            THEN try_strptime(r."timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
FROM txn_raw r
"""

ENRICHED_TRANSACTIONS_SQL = f"""
SELECT id, transaction_id, customer, region, category, unit_price, quantity, "timestamp",
       payment_method, ingest_time,
       CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)) * quantity, 2) AS DOUBLE) AS revenue,
       event_time
FROM ({PARSED_RAW_SQL}) p
WHERE "timestamp" IS NULL OR event_time IS NOT NULL
"""


def with_tx(select_sql: str) -> str:
    """Prefix a query over ``tx`` with the enriched-transactions CTE."""
    return f"WITH tx AS ({ENRICHED_TRANSACTIONS_SQL})\n{select_sql}"


def transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw records, store the enriched table and the quarantine; return the table."""
    return jobs.ingest_transactions(spark, load_raw(spark, data_dir), dataset_root(spark, data_dir))


TRANSACTION_INGEST_SQL = with_tx("SELECT * FROM tx")


def quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows rejected for a malformed sale time, as stored apart from the table."""
    root = dataset_root(spark, data_dir)
    jobs.ingest_transactions(spark, load_raw(spark, data_dir), root)
    return jobs.read_quarantine(spark, root)


QUARANTINED_TRANSACTIONS_SQL = f"""
SELECT id, transaction_id, customer, "timestamp", ingest_time, 'bad_timestamp' AS reason
FROM ({PARSED_RAW_SQL}) p
WHERE "timestamp" IS NOT NULL AND event_time IS NULL
"""


def transaction_versions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each transaction id, with its version count."""
    return ingest.latest_versions(load_raw(spark, data_dir))


TRANSACTION_VERSIONS_LATEST_SQL = """
SELECT transaction_id, id, customer, region, category, unit_price, quantity, "timestamp",
       payment_method, ingest_time, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_time DESC, id DESC) AS rn,
         count(DISTINCT id) OVER (PARTITION BY transaction_id) AS versions
  FROM txn_raw WHERE transaction_id IS NOT NULL
) WHERE rn = 1
"""


def feed_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed upload records, typed under the declared schema; rejected lines are stored in quarantine."""
    lines = load_feed(spark, data_dir)
    versions.publish(feed.rejected_lines(lines), f"{dataset_root(spark, data_dir)}/feed/quarantine")
    return feed.accepted_records(lines)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines that fail parsing or validation, stored apart from accepted records."""
    root = dataset_root(spark, data_dir)
    lines = load_feed(spark, data_dir)
    versions.publish(feed.accepted_records(lines), f"{root}/feed/accepted")
    return spark.read.parquet(versions.publish(feed.rejected_lines(lines), f"{root}/feed/rejected")).select("file_name", "line_no", "reason", "line")


def feed_file_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: record lines, accepted and rejected, rejects by reason."""
    return feed.validation_summary(load_feed(spark, data_dir))


# Feed parsing in SQL: one trailing carriage return dropped, header and empty lines
# skipped, fields split on every comma and unwrapped from double quotes.
FEED_PARSED_SQL = r"""
WITH cleaned AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM txn_feed_lines
), recs AS (
  SELECT *, list_transform(string_split(clean, ','),
              lambda f: CASE WHEN regexp_full_match(f, '".*"') AND length(f) >= 2 THEN substr(f, 2, length(f) - 2) ELSE f END) AS raw_fields
  FROM cleaned WHERE line_no <> 1 AND clean <> ''
), fields AS (
  SELECT *, list_transform(raw_fields, lambda f: nullif(f, '')) AS fl, len(raw_fields) AS nf FROM recs
), typed AS (
  SELECT *, fl[1] AS f_id, fl[2] AS f_tid, fl[3] AS f_customer, fl[4] AS f_region, fl[5] AS f_category,
         fl[6] AS f_price, fl[7] AS f_qty, fl[8] AS f_ts, fl[9] AS f_pm,
         CASE WHEN regexp_full_match(fl[1], '[+-]?[0-9]+') THEN TRY_CAST(fl[1] AS BIGINT) END AS t_id,
         CASE WHEN regexp_full_match(fl[6], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fl[6] AS DOUBLE) END AS t_price,
         CASE WHEN regexp_full_match(fl[7], '[+-]?[0-9]+') THEN TRY_CAST(fl[7] AS INTEGER) END AS t_qty,
         CASE WHEN regexp_full_match(fl[8], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND substr(fl[8], 1, 4) <> '0000'
              THEN try_strptime(fl[8], '%Y-%m-%d %H:%M:%S') END AS t_ts
  FROM fields
), judged AS (
  SELECT *, CASE WHEN nf <> 9 THEN 'field_count'
                 WHEN t_id IS NULL THEN 'bad_id'
                 WHEN f_price IS NOT NULL AND t_price IS NULL THEN 'bad_price'
                 WHEN f_qty IS NOT NULL AND t_qty IS NULL THEN 'bad_quantity'
                 WHEN f_ts IS NOT NULL AND t_ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM typed
)
"""

FEED_TYPED_INGEST_SQL = FEED_PARSED_SQL + """
SELECT file_name, line_no, t_id AS id, f_tid AS transaction_id, f_customer AS customer, f_region AS region,
       f_category AS category, t_price AS unit_price, t_qty AS quantity, f_ts AS "timestamp",
       f_pm AS payment_method, t_ts AS event_time
FROM judged WHERE reason IS NULL
"""

FEED_QUARANTINE_SQL = FEED_PARSED_SQL + """
SELECT file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL
"""

FEED_FILE_VALIDATION_SUMMARY_SQL = FEED_PARSED_SQL + """
, files AS (SELECT DISTINCT file_name FROM txn_feed_lines)
SELECT f.file_name,
       CAST(count(j.line_no) AS BIGINT) AS record_lines,
       CAST(count(j.line_no) FILTER (WHERE j.reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(j.line_no) FILTER (WHERE j.reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(j.line_no) FILTER (WHERE j.reason = 'field_count') AS BIGINT) AS field_count,
       CAST(count(j.line_no) FILTER (WHERE j.reason = 'bad_id') AS BIGINT) AS bad_id,
       CAST(count(j.line_no) FILTER (WHERE j.reason = 'bad_price') AS BIGINT) AS bad_price,
       CAST(count(j.line_no) FILTER (WHERE j.reason = 'bad_quantity') AS BIGINT) AS bad_quantity,
       CAST(count(j.line_no) FILTER (WHERE j.reason = 'bad_timestamp') AS BIGINT) AS bad_timestamp
FROM files f LEFT JOIN judged j ON f.file_name = j.file_name
GROUP BY f.file_name
"""


def feed_append_to_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then append every upload file once; return the stored table.

    The append runs twice here on purpose: the second run finds every file in the
    ledger and appends nothing, which is the rerun guarantee the table relies on.
    """
    root = dataset_root(spark, data_dir)
    jobs.ingest_transactions(spark, load_raw(spark, data_dir), root)
    lines = load_feed(spark, data_dir)
    jobs.append_feed_files(spark, lines, root)
    jobs.append_feed_files(spark, lines, root)
    return jobs.read_transactions(spark, root).select(*ENRICHED_COLUMNS, "source_file")


FEED_APPEND_TO_TRANSACTIONS_SQL = (
    "WITH tx AS (" + ENRICHED_TRANSACTIONS_SQL + "), feed AS (" + FEED_TYPED_INGEST_SQL + """)
SELECT id, transaction_id, customer, region, category, unit_price, quantity, "timestamp", payment_method,
       ingest_time, revenue, event_time, CAST(NULL AS VARCHAR) AS source_file FROM tx
UNION ALL
SELECT id, transaction_id, customer, region, category, unit_price, quantity, "timestamp", payment_method,
       CAST(NULL AS TIMESTAMPTZ) AS ingest_time,
       CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)) * quantity, 2) AS DOUBLE) AS revenue,
       event_time, file_name AS source_file
FROM feed
""")


def feed_merge_into_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per transaction: uploads merged into the delivered records.

    Uploads come in two steps, as they do from day to day; merging files again changes nothing.
    """
    root = fresh_folder(spark, "merged")
    lines = load_feed(spark, data_dir)
    jobs.merge_transactions(spark, load_tx(spark, data_dir), root)
    jobs.merge_feed_files(spark, lines.where("crc32(cast(file_name AS binary)) % 2 = 0"), root)
    jobs.merge_feed_files(spark, lines, root)
    jobs.merge_feed_files(spark, lines, root)
    return jobs.read_current_transactions(spark, root)


FEED_MERGE_INTO_TRANSACTIONS_SQL = (
    "WITH tx AS (" + ENRICHED_TRANSACTIONS_SQL + "), feed AS (" + FEED_TYPED_INGEST_SQL + """), records AS (
  SELECT transaction_id, id, customer, region, category, unit_price, quantity, payment_method, revenue, event_time,
         CAST(NULL AS VARCHAR) AS source_file, ingest_time, NULL AS line_no FROM tx
  UNION ALL
  SELECT transaction_id, id, customer, region, category, unit_price, quantity, payment_method,
         CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)) * quantity, 2) AS DOUBLE), event_time,
         file_name, NULL, line_no FROM feed
)
SELECT * EXCLUDE (ingest_time, line_no) FROM records WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file IS NOT NULL DESC, ingest_time DESC NULLS LAST,
                           id DESC, source_file DESC, line_no DESC) = 1
""")


def published_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table published at two year starts and with all records: what each version holds.

    All three are read back after the last was published.
    """
    table, tx = f"{fresh_folder(spark, 'versions')}/transactions", load_tx(spark, data_dir)
    for end in (1704067200, 1735689600, None):  # the starts of 2024 and 2025, UTC
        versions.publish(tx if end is None else tx.where(F.col("ingest_time") < F.timestamp_seconds(F.lit(end))), table)
    current = versions.current(spark, table)
    rows = [
        spark.read.parquet(path).agg(
            F.lit(number).alias("version"), F.lit(path == current).alias("is_current"), F.count(F.lit(1)).alias("row_count"),
            cents_to_amount(sum_cents(F.col("revenue"))).alias("total_revenue"), F.max("ingest_time").alias("last_arrival"),
        )
        for number, path in enumerate(versions.published(spark, table), 1)
    ]
    return functools.reduce(DataFrame.unionByName, rows)


PUBLISHED_TABLE_VERSIONS_SQL = with_tx("""
SELECT version, version = 3 AS is_current, count(id) AS row_count,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue, max(ingest_time) AS last_arrival
FROM (VALUES (1, TIMESTAMPTZ '2024-01-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-01-01 00:00:00+00'), (3, 'infinity'::TIMESTAMPTZ)) v(version, until)
LEFT JOIN tx ON ingest_time < until GROUP BY version
""")


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction records typed by the declared schema, as delivered."""
    return load_raw(spark, data_dir)


TYPED_INGEST_SQL = "SELECT * FROM txn_raw"


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record with its revenue: price times quantity, half-up to cents."""
    return ingest.with_revenue(load_raw(spark, data_dir))


DERIVE_REVENUE_SQL = """
SELECT *, CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)) * quantity, 2) AS DOUBLE) AS revenue
FROM txn_raw
"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record with its parsed sale time; malformed times become null."""
    return ingest.with_event_time(load_raw(spark, data_dir))


PARSE_EVENT_TIME_SQL = PARSED_RAW_SQL
