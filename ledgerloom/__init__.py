"""ledgerloom: retail transaction analytics as composable Spark DataFrame operators.

The package turns a raw point-of-sale feed into validated, enriched transactions and
offers the analyses a sales-analytics team runs on them: rollups, trends, rankings and
running totals, calendar features, recency-frequency-monetary scoring, rule-based
customer segments, revenue anomaly detection and verified Parquet storage.

Every operator is a function from DataFrame to DataFrame built on Spark's built-in
expressions, so Catalyst can prune, push down and plan it.  Nothing collects rows to
the driver except small, bounded tables (split points, rule sets, scalars).
"""

__version__ = "0.1.0"
