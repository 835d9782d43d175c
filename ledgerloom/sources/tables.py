"""Read the input tables from a folder of Parquet files under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.schemas import FEED_LINE_SCHEMA, RAW_TXN_SCHEMA, SEGMENT_RULE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_txn_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction records as delivered, typed by the declared schema."""
    return spark.read.schema(RAW_TXN_SCHEMA).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of uploaded CSV files: file_name, line_no, line."""
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(path)


def read_segment_rules(spark: SparkSession, path: str) -> DataFrame:
    """Named segmentation rule sets, one row per rule."""
    return spark.read.schema(SEGMENT_RULE_SCHEMA).parquet(path)
