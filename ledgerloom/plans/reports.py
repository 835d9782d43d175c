"""Named queries: descriptive and diagnostic revenue reports.

Each query takes ``(spark, data_dir)``; the ``*_SQL`` constants give the same result in
DuckDB SQL over views named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import anomalies, features, reports
from ledgerloom.plans.transactions import load_tx, with_tx

# Exact money in SQL: cents as BIGINT, sums of cents, and means rounded half away
# from zero with integer arithmetic.
CENTS = "CAST(round(revenue * 100) AS BIGINT)"
SUM_CENTS = f"CAST(sum({CENTS}) AS BIGINT)"
COUNT_CENTS = f"count({CENTS})"


def total_sql(sum_cents: str = SUM_CENTS) -> str:
    return f"CAST({sum_cents} AS DOUBLE) / 100.0"


def mean_sql(sum_cents: str = SUM_CENTS, count: str = COUNT_CENTS) -> str:
    return (
        f"CASE WHEN {count} = 0 THEN NULL ELSE CAST(sign({sum_cents}) * ((2 * abs({sum_cents}) + {count}) "
        f"// (2 * {count})) AS DOUBLE) / 100.0 END"
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of enriched transaction rows."""
    return reports.row_count(load_tx(spark, data_dir))


ROW_COUNT_SQL = with_tx("SELECT CAST(count(*) AS BIGINT) AS row_count FROM tx")


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, max of unit price, quantity and revenue."""
    return reports.summary_stats(load_tx(spark, data_dir))


SUMMARY_STATS_SQL = with_tx(
    """
, s AS (
  SELECT count(unit_price) AS c_p, avg(unit_price) AS a_p, stddev_samp(unit_price) AS s_p, min(unit_price) AS mi_p, max(unit_price) AS ma_p,
         count(quantity) AS c_q, avg(quantity) AS a_q, stddev_samp(quantity) AS s_q, min(quantity) AS mi_q, max(quantity) AS ma_q,
         count(revenue) AS c_r, avg(revenue) AS a_r, stddev_samp(revenue) AS s_r, min(revenue) AS mi_r, max(revenue) AS ma_r
  FROM tx)
SELECT 'count' AS summary, CAST(c_p AS DOUBLE) AS unit_price, CAST(c_q AS DOUBLE) AS quantity, CAST(c_r AS DOUBLE) AS revenue FROM s
UNION ALL SELECT 'mean', a_p, a_q, a_r FROM s
UNION ALL SELECT 'stddev', s_p, s_q, s_r FROM s
UNION ALL SELECT 'min', mi_p, CAST(mi_q AS DOUBLE), mi_r FROM s
UNION ALL SELECT 'max', ma_p, CAST(ma_q AS DOUBLE), ma_r FROM s
"""
)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rollup per category, largest total first."""
    return reports.revenue_by(load_tx(spark, data_dir), "category")


def _rollup_sql(dim: str) -> str:
    return with_tx(
        f"""
SELECT {dim}, {total_sql()} AS total_revenue, {mean_sql()} AS avg_revenue,
       CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM tx GROUP BY {dim} ORDER BY total_revenue DESC NULLS LAST
"""
    )


REVENUE_BY_CATEGORY_SQL = _rollup_sql("category")


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rollup per region, largest total first."""
    return reports.revenue_by(load_tx(spark, data_dir), "region")


REVENUE_BY_REGION_SQL = _rollup_sql("region")

# The category rollup as a Spark SQL statement over the ``transactions`` view.
CATEGORY_ROLLUP_SPARK_SQL = """
SELECT category,
       CAST(SUM(CAST(rint(revenue * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS total_revenue,
       CAST(CASE WHEN COUNT(revenue) = 0 THEN NULL
                 ELSE sign(SUM(CAST(rint(revenue * 100) AS BIGINT)))
                      * ((2 * abs(SUM(CAST(rint(revenue * 100) AS BIGINT))) + COUNT(revenue)) DIV (2 * COUNT(revenue)))
            END AS DOUBLE) / 100.0 AS avg_revenue,
       COUNT(*) AS transaction_count,
       SUM(CAST(quantity AS BIGINT)) AS units_sold
FROM transactions
GROUP BY category
ORDER BY total_revenue DESC NULLS LAST
"""


def sql_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category rollup written in SQL over the registered ``transactions`` view."""
    load_tx(spark, data_dir).createOrReplaceTempView("transactions")
    return spark.sql(CATEGORY_ROLLUP_SPARK_SQL)


SQL_ROLLUP_SQL = REVENUE_BY_CATEGORY_SQL


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, total and count of revenue per payment method, highest mean first."""
    return reports.payment_summary(load_tx(spark, data_dir))


PAYMENT_SUMMARY_SQL = with_tx(
    f"""
SELECT payment_method, {mean_sql()} AS avg_revenue, {total_sql()} AS total_revenue,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM tx GROUP BY payment_method ORDER BY avg_revenue DESC NULLS LAST
"""
)


def payment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit card against cash: means, counts, gap and Welch's t."""
    return reports.payment_comparison(load_tx(spark, data_dir))


PAYMENT_COMPARISON_SQL = with_tx(
    """
, s AS (
  SELECT avg(revenue) FILTER (WHERE payment_method = 'credit_card') AS avg_a,
         avg(revenue) FILTER (WHERE payment_method = 'cash') AS avg_b,
         count(revenue) FILTER (WHERE payment_method = 'credit_card') AS count_a,
         count(revenue) FILTER (WHERE payment_method = 'cash') AS count_b,
         var_samp(revenue) FILTER (WHERE payment_method = 'credit_card') AS var_a,
         var_samp(revenue) FILTER (WHERE payment_method = 'cash') AS var_b
  FROM tx)
SELECT avg_a, avg_b, CAST(count_a AS BIGINT) AS count_a, CAST(count_b AS BIGINT) AS count_b, avg_a - avg_b AS avg_gap,
       CASE WHEN count_a >= 2 AND count_b >= 2 AND sqrt(var_a / count_a + var_b / count_b) <> 0
            THEN (avg_a - avg_b) / sqrt(var_a / count_a + var_b / count_b) END AS welch_t
FROM s
"""
)


def quantity_payment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (payment method, bulk purchase flag)."""
    return reports.quantity_payment_crosstab(load_tx(spark, data_dir))


QUANTITY_PAYMENT_CROSSTAB_SQL = with_tx(
    """
SELECT payment_method, CAST(CASE WHEN quantity > 3 THEN 1 ELSE 0 END AS INTEGER) AS high_quantity,
       CAST(count(*) AS BIGINT) AS count
FROM tx GROUP BY ALL
"""
)

MONTH_SQL = "strftime(event_time, '%Y-%m')"


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and rows per month of sale, in time order."""
    return reports.monthly_trend(load_tx(spark, data_dir))


MONTHLY_TREND_SQL = with_tx(
    f"""
SELECT {MONTH_SQL} AS month, {total_sql()} AS total_revenue, CAST(count(*) AS BIGINT) AS transaction_count
FROM tx GROUP BY 1 ORDER BY month NULLS FIRST
"""
)


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per (month, category)."""
    return reports.monthly_category_trend(load_tx(spark, data_dir))


MONTHLY_CATEGORY_TREND_SQL = with_tx(
    f"""
SELECT {MONTH_SQL} AS month, category, {total_sql()} AS total_revenue
FROM tx GROUP BY 1, 2 ORDER BY month NULLS FIRST, total_revenue DESC NULLS LAST
"""
)


def monthly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's fraction of its month's revenue."""
    return reports.monthly_category_share(load_tx(spark, data_dir))


MONTHLY_CATEGORY_SHARE_SQL = with_tx(
    f"""
, g AS (SELECT {MONTH_SQL} AS month, category, {SUM_CENTS} AS s FROM tx GROUP BY 1, 2)
SELECT month, category, CAST(s AS DOUBLE) / 100.0 AS total_revenue,
       CAST(s AS DOUBLE) / CAST(nullif(sum(s) OVER (PARTITION BY month), 0) AS DOUBLE) AS revenue_share
FROM g
"""
)


def time_bucket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and rows per calendar week of sale (weeks start Monday)."""
    return reports.time_bucket_trend(load_tx(spark, data_dir), "week")


TIME_BUCKET_TREND_SQL = with_tx(
    f"""
SELECT CAST(date_trunc('week', event_time) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('week', event_time) + INTERVAL 7 DAY AS TIMESTAMP) AS window_end,
       {total_sql()} AS total_revenue, CAST(count(*) AS BIGINT) AS transaction_count
FROM tx WHERE event_time IS NOT NULL GROUP BY 1, 2 ORDER BY window_start
"""
)


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the region 'North', highest revenue first."""
    return reports.drill_down(load_tx(spark, data_dir), "North")


DRILL_DOWN_SQL = with_tx(
    """
SELECT transaction_id, customer, category, quantity, revenue FROM tx
WHERE region = 'North' ORDER BY revenue DESC NULLS LAST
"""
)


def top_region_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the top-revenue region, highest revenue first."""
    return reports.top_region_drill_down(load_tx(spark, data_dir))


TOP_REGION_DRILL_DOWN_SQL = with_tx(
    f"""
, top AS (SELECT region FROM tx WHERE region IS NOT NULL GROUP BY region
          ORDER BY {SUM_CENTS} DESC NULLS LAST, region LIMIT 1)
SELECT region, transaction_id, customer, category, quantity, revenue FROM tx
WHERE region = (SELECT region FROM top) ORDER BY revenue DESC NULLS LAST
"""
)


def revenue_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with revenue per unit."""
    tx = reports.with_revenue_per_unit(load_tx(spark, data_dir))
    return tx.select("id", "transaction_id", "region", "category", "quantity", "revenue", "revenue_per_unit")


REVENUE_PER_UNIT_SQL = with_tx(
    """
SELECT id, transaction_id, region, category, quantity, revenue,
       CASE WHEN quantity <> 0 THEN revenue / quantity END AS revenue_per_unit
FROM tx
"""
)


def priciest_category_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the category of the row with the highest revenue per unit."""
    return reports.priciest_category_per_region(load_tx(spark, data_dir))


PRICIEST_CATEGORY_PER_REGION_SQL = with_tx(
    """
, r AS (SELECT region, category, revenue / quantity AS rpu FROM tx
        WHERE revenue IS NOT NULL AND quantity IS NOT NULL AND quantity <> 0)
SELECT region, category, rpu AS revenue_per_unit FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY rpu DESC, category ASC NULLS LAST) AS rn FROM r
) WHERE rn = 1
"""
)


def region_month_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by revenue within each month of sale."""
    return reports.region_month_rank(load_tx(spark, data_dir))


REGION_MONTH_RANK_SQL = with_tx(
    f"""
, g AS (SELECT {MONTH_SQL} AS month, region, {SUM_CENTS} AS s FROM tx WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT month, region, CAST(s AS DOUBLE) / 100.0 AS total_revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY s DESC NULLS LAST) AS INTEGER) AS region_rank
FROM g
"""
)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per (day of week, hour) of sale."""
    return reports.weekday_hour_profile(load_tx(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = with_tx(
    f"""
SELECT CAST(dayofweek(event_time) + 1 AS INTEGER) AS dayofweek, CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS transaction_count, {total_sql()} AS total_revenue, {mean_sql()} AS avg_revenue
FROM tx WHERE event_time IS NOT NULL GROUP BY 1, 2
"""
)


def weekend_vs_weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday: rows, total and mean revenue."""
    feats = features.with_weekend(features.with_time_parts(load_tx(spark, data_dir)))
    return reports.flag_summary(feats, "is_weekend")


WEEKEND_VS_WEEKDAY_SUMMARY_SQL = with_tx(
    f"""
SELECT CAST(CASE WHEN dayofweek(event_time) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(count(*) AS BIGINT) AS transaction_count, {total_sql()} AS total_revenue, {mean_sql()} AS avg_revenue
FROM tx GROUP BY 1
"""
)


def high_value_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the share of rows above the overall mean revenue."""
    feats = features.with_high_value(load_tx(spark, data_dir))
    return reports.high_value_share_by_region(feats)


HIGH_VALUE_SHARE_BY_REGION_SQL = with_tx(
    """
, m AS (SELECT avg(revenue) AS mean FROM tx)
SELECT region, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(*) FILTER (WHERE revenue > (SELECT mean FROM m)) AS BIGINT) AS high_value_count,
       CAST(count(*) FILTER (WHERE revenue > (SELECT mean FROM m)) AS DOUBLE) / count(*) AS high_value_share
FROM tx GROUP BY region
"""
)


def region_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite 0..1 score per region from min-max scaled metrics."""
    return reports.region_health_score(load_tx(spark, data_dir))


REGION_HEALTH_SCORE_SQL = with_tx(
    f"""
, g AS (SELECT region, {SUM_CENTS} AS s, {COUNT_CENTS} AS c, count(*) AS n FROM tx GROUP BY region)
, m AS (SELECT region, s, c, n, CAST(s AS DOUBLE) / 100.0 AS m_total,
               CASE WHEN c > 0 THEN (CAST(s AS DOUBLE) / 100.0) / c END AS m_aov, CAST(n AS DOUBLE) AS m_count FROM g)
, b AS (SELECT min(m_total) AS lt, max(m_total) AS ht, min(m_aov) AS la, max(m_aov) AS ha,
               min(m_count) AS lc, max(m_count) AS hc FROM m)
SELECT region, CAST(s AS DOUBLE) / 100.0 AS total_revenue,
       {mean_sql('s', 'c')} AS avg_order_value,
       CAST(n AS BIGINT) AS transaction_count,
       ((CASE WHEN m_total IS NULL OR ht = lt THEN 0.0 ELSE (m_total - lt) / (ht - lt) END)
        + (CASE WHEN m_aov IS NULL OR ha = la THEN 0.0 ELSE (m_aov - la) / (ha - la) END)
        + (CASE WHEN m_count IS NULL OR hc = lc THEN 0.0 ELSE (m_count - lc) / (hc - lc) END)) / 3.0
         AS region_health_score
FROM m, b
"""
)


def revenue_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th revenue percentiles per region."""
    return reports.revenue_percentiles_approx(load_tx(spark, data_dir))


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-revenue transactions."""
    return reports.top_transactions(load_tx(spark, data_dir), 20)


TOP_TRANSACTIONS_SQL = with_tx(
    """
SELECT id, transaction_id, customer, region, category, revenue FROM tx
ORDER BY revenue DESC NULLS LAST, transaction_id ASC NULLS FIRST, id ASC LIMIT 20
"""
)


def region_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region (rows) by category (columns); absent pairs are null."""
    return reports.region_category_pivot(load_tx(spark, data_dir))


def pivot_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer (rows) by category (columns); absent pairs are 0."""
    return reports.pivot(load_tx(spark, data_dir), "customer", "category", fill=0.0)


def global_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: unrounded mean and sample standard deviation of revenue."""
    return anomalies.revenue_stats(load_tx(spark, data_dir))


GLOBAL_REVENUE_STATS_SQL = with_tx("SELECT avg(revenue) AS mean_revenue, stddev_samp(revenue) AS stddev_revenue FROM tx")


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and rows per calendar day of sale, as one-day tumbling buckets."""
    return reports.time_bucket_trend(load_tx(spark, data_dir), "day")


DAILY_TREND_SQL = with_tx(
    f"""
SELECT CAST(date_trunc('day', event_time) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', event_time) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       {total_sql()} AS total_revenue, CAST(count(*) AS BIGINT) AS transaction_count
FROM tx WHERE event_time IS NOT NULL GROUP BY 1, 2 ORDER BY window_start
"""
)
