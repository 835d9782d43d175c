"""Named queries: calendar parts and feature flags of every transaction.

Each query takes ``(spark, data_dir)``; the ``*_SQL`` constants give the same result in
DuckDB SQL over views named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import features
from ledgerloom.plans.transactions import load_tx, with_tx

# Calendar parts in SQL; DuckDB counts Sunday as day 0 of the week.
_PARTS_SQL = """CAST(hour(event_time) AS INTEGER) AS hour, CAST(day(event_time) AS INTEGER) AS day,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS dayofweek, CAST(month(event_time) AS INTEGER) AS month"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with hour, day of month, day of week and month of sale."""
    return features.with_time_parts(load_tx(spark, data_dir))


TIME_FEATURES_SQL = with_tx(f"SELECT *, {_PARTS_SQL} FROM tx")


def flag_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with ``is_weekend``: 1 on Saturday or Sunday, else 0."""
    return features.with_weekend(features.with_time_parts(load_tx(spark, data_dir))).drop("hour", "day", "dayofweek", "month")


FLAG_WEEKEND_SQL = with_tx(
    "SELECT *, CAST(CASE WHEN dayofweek(event_time) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend FROM tx"
)


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with ``is_high_value``: 1 above the mean revenue, else 0."""
    return features.with_high_value(load_tx(spark, data_dir))


FLAG_HIGH_VALUE_SQL = with_tx(
    """
SELECT *, CAST(CASE WHEN revenue > (SELECT avg(revenue) FROM tx) THEN 1 ELSE 0 END AS INTEGER) AS is_high_value FROM tx
"""
)


def flag_high_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with ``high_quantity``: 1 above three units, else 0."""
    return features.with_high_quantity(load_tx(spark, data_dir))


FLAG_HIGH_QUANTITY_SQL = with_tx(
    "SELECT *, CAST(CASE WHEN quantity > 3 THEN 1 ELSE 0 END AS INTEGER) AS high_quantity FROM tx"
)


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table (calendar parts and three flags) without storing it."""
    return features.transaction_features(load_tx(spark, data_dir))


TRANSACTION_FEATURES_SQL = with_tx(
    f"""
SELECT *, {_PARTS_SQL},
       CAST(CASE WHEN dayofweek(event_time) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN revenue > (SELECT avg(revenue) FROM tx) THEN 1 ELSE 0 END AS INTEGER) AS is_high_value,
       CAST(CASE WHEN quantity > 3 THEN 1 ELSE 0 END AS INTEGER) AS high_quantity
FROM tx
"""
)
