"""Per-transaction features: calendar parts and 0/1 flags.

Flags never come from a bare cast: a null input yields 0 through ``otherwise``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.reports import high_quantity_flag
from ledgerloom.sources.schemas import ENRICHED_COLUMNS

FEATURE_COLUMNS = ENRICHED_COLUMNS + [
    "hour",
    "day",
    "dayofweek",
    "month",
    "is_weekend",
    "is_high_value",
    "high_quantity",
]


def with_time_parts(tx: DataFrame, ts: str = "event_time") -> DataFrame:
    """Add integer hour, day of month, day of week (Sunday 1 .. Saturday 7) and month."""
    t = F.col(ts)
    return tx.withColumns(
        {
            "hour": F.hour(t).cast("int"),
            "day": F.dayofmonth(t).cast("int"),
            "dayofweek": F.dayofweek(t).cast("int"),
            "month": F.month(t).cast("int"),
        }
    )


def with_weekend(tx: DataFrame, days: Sequence[int] = (1, 7)) -> DataFrame:
    """Add ``is_weekend``: 1 on Sunday or Saturday, else 0 (also without a sale time)."""
    return tx.withColumn(
        "is_weekend", F.when(F.col("dayofweek").isin(*days), F.lit(1)).otherwise(F.lit(0))
    )


def with_high_value(tx: DataFrame, threshold: float | None = None) -> DataFrame:
    """Add ``is_high_value``: 1 when revenue is strictly above the threshold.

    By default the threshold is the unrounded mean of all non-null revenue, computed as
    a one-row aggregate and attached with a broadcast cross join, so the operator stays
    lazy and no value passes through the driver.
    """
    if threshold is not None:
        above = F.col("revenue") > F.lit(threshold)
        return tx.withColumn("is_high_value", F.when(above, F.lit(1)).otherwise(F.lit(0)))
    mean = tx.agg(F.avg("revenue").alias("__ll_mean"))
    joined = tx.crossJoin(F.broadcast(mean))
    flag = F.when(F.col("revenue") > F.col("__ll_mean"), F.lit(1)).otherwise(F.lit(0))
    return joined.withColumn("is_high_value", flag).drop("__ll_mean")


def with_high_quantity(tx: DataFrame, above: int = 3) -> DataFrame:
    """Add ``high_quantity``: 1 when quantity is strictly above ``above``, else 0."""
    return tx.withColumn("high_quantity", high_quantity_flag(F.col("quantity"), above))


def transaction_features(tx: DataFrame) -> DataFrame:
    """The feature table: enriched columns, calendar parts and the three flags."""
    out = with_high_quantity(with_high_value(with_weekend(with_time_parts(tx))))
    return out.select(*FEATURE_COLUMNS)
