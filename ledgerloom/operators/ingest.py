"""Validation and enrichment of raw transaction records.

A raw record passes when its sale time is null or names a real ``yyyy-MM-dd HH:mm:ss``
time; it gains ``revenue`` (price times quantity in cents, half-up) and ``event_time``.
A record whose sale time is malformed goes to quarantine instead, so ingest and
quarantine split the raw table exactly.  Nothing is trimmed, case-folded, normalised
or de-duplicated: repeated deliveries stay repeated, and later analyses decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import revenue_from_price
from ledgerloom.functions.timeparse import parse_sale_time
from ledgerloom.sources.schemas import ENRICHED_COLUMNS, RAW_COLUMNS

QUARANTINE_COLUMNS = ["id", "transaction_id", "customer", "timestamp", "ingest_time", "reason"]


def _sale_time_ok(df: DataFrame) -> Column:
    return F.col("timestamp").isNull() | F.col("event_time").isNotNull()


def with_event_time(df: DataFrame, column: str = "timestamp", strict: bool = False) -> DataFrame:
    """Add ``event_time``: the parsed sale time, null when absent.

    A malformed sale time gives null, or with ``strict`` fails the query with an error
    naming the offending text.
    """
    parsed = parse_sale_time(F.col(column))
    if strict:
        bad = F.col(column).isNotNull() & parsed.isNull()
        message = F.concat(F.lit("malformed sale time: "), F.col(column))
        parsed = F.when(bad, F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)
    return df.withColumn("event_time", parsed)


def with_revenue(df: DataFrame, price: str = "unit_price", quantity: str = "quantity") -> DataFrame:
    """Add ``revenue``: price times quantity rounded half-up to cents."""
    return df.withColumn("revenue", revenue_from_price(F.col(price), F.col(quantity)))


def enrich(raw: DataFrame) -> DataFrame:
    """Valid raw rows with ``revenue`` and ``event_time``, in the enriched column order."""
    parsed = with_event_time(raw)
    return with_revenue(parsed.where(_sale_time_ok(parsed))).select(*ENRICHED_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose sale time is present but malformed, with reason ``bad_timestamp``."""
    parsed = with_event_time(raw)
    return parsed.where(~_sale_time_ok(parsed)).select(
        "id",
        "transaction_id",
        "customer",
        "timestamp",
        "ingest_time",
        F.lit("bad_timestamp").alias("reason"),
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """Current state of each transaction id: its latest delivered version.

    The latest version has the greatest ``ingest_time`` and, among equal times, the
    greatest ``id``.  ``versions`` counts the distinct ids seen for the transaction.
    One aggregation keyed by transaction id, partially aggregated before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in RAW_COLUMNS if c != "transaction_id"])
    latest = (
        raw.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.max_by(payload, F.struct("ingest_time", "id")).alias("row"),
            F.count_distinct("id").alias("versions"),
        )
    )
    return latest.select(
        "transaction_id",
        *[F.col(f"row.{c}").alias(c) for c in RAW_COLUMNS if c != "transaction_id"],
        "versions",
    )
