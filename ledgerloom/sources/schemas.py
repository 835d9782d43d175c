"""Declared schemas of the input tables and of the enriched transaction table.

Inputs are always read under these schemas: no inference, so a file whose types drift
fails loudly instead of silently changing the meaning of a column.
"""

from pyspark.sql import types as T

RAW_TXN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("customer", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("ingest_time", T.TimestampType(), True),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_TXN_SCHEMA.fields]

# The nine fields of an uploaded CSV record, in header order.
FEED_RECORD_FIELDS = [
    "id",
    "transaction_id",
    "customer",
    "region",
    "category",
    "unit_price",
    "quantity",
    "timestamp",
    "payment_method",
]

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SEGMENT_RULE_SCHEMA = T.StructType(
    [
        T.StructField("ruleset", T.StringType(), True),
        T.StructField("rule_order", T.IntegerType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("r_min", T.IntegerType(), True),
        T.StructField("r_max", T.IntegerType(), True),
        T.StructField("fm_min", T.DoubleType(), True),
        T.StructField("fm_below", T.DoubleType(), True),
    ]
)

ENRICHED_COLUMNS = RAW_COLUMNS + ["revenue", "event_time"]

ENRICHED_SCHEMA = T.StructType(
    RAW_TXN_SCHEMA.fields
    + [
        T.StructField("revenue", T.DoubleType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
    ]
)
