"""Build small raw transaction tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import ingest
from ledgerloom.sources.schemas import RAW_TXN_SCHEMA

ARRIVED = dt.datetime(2024, 6, 1, 12, 0, 0)


def raw_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (id, transaction_id, customer, region, category, unit_price, quantity,
    timestamp, payment_method[, ingest_time]) as a raw transaction table."""
    full = [r if len(r) == 10 else (*r, ARRIVED) for r in rows]
    return spark.createDataFrame(full, RAW_TXN_SCHEMA)


def tx_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return ingest.enrich(raw_rows(spark, rows))


# Sales invented for these tests: 10 rows, 5 customers, 3 regions, 3 categories, May to July
# 2023.  The answers in the tests were worked out from them by hand.
SAMPLE_SALES = [
    (1, "A01", "Noor", "Coast", "Garden", 40.00, 3, "2023-05-02 09:00:00", "cash"),
    (2, "A02", "Pim", "Hills", "Books", 12.25, 4, "2023-05-06 10:00:00", "debit_card"),
    (3, "A03", "Noor", "Coast", "Tools", 310.00, 1, "2023-05-20 12:00:00", "credit_card"),
    (4, "A04", "Rui", "Delta", "Garden", 15.50, 2, "2023-06-01 08:30:00", "cash"),
    (5, "A05", "Sol", "Hills", "Tools", 95.00, 2, "2023-06-04 17:00:00", "credit_card"),
    (6, "A06", "Pim", "Hills", "Books", 8.75, 6, "2023-06-15 11:00:00", "cash"),
    (7, "A07", "Tove", "Delta", "Tools", 1200.00, 1, "2023-07-03 13:00:00", "credit_card"),
    (8, "A08", "Noor", "Coast", "Books", 20.00, 2, "2023-07-08 15:00:00", "debit_card"),
    (9, "A09", "Rui", "Delta", "Books", 6.00, 5, "2023-07-10 16:00:00", "cash"),
    (10, "A10", "Sol", "Coast", "Garden", 55.00, 1, "2023-07-11 10:00:00", "debit_card"),
]
