"""Descriptive and diagnostic reports over enriched transactions.

Every report is one grouped aggregation (partial aggregation before the shuffle, so a
hot key costs nothing extra) followed by at most a small post-processing step on the
aggregated rows.  Money is summed in whole cents (see ``ledgerloom.functions.money``)
and rounded half-up to cents only at the end.  Group keys are taken exactly as stored:
case, spaces and Unicode form distinguish values, and null is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import mean_amount, sum_amount, sum_cents

def money_aggregates(revenue: str = "revenue") -> list[Column]:
    """Exact cent sum and non-null count of revenue, for ``total`` and ``mean`` below."""
    return [sum_cents(F.col(revenue)).alias("__ll_sum_c"), F.count(revenue).alias("__ll_cnt_c")]


def total_revenue_col(name: str = "total_revenue") -> Column:
    return sum_amount(F.col("__ll_sum_c")).alias(name)


def avg_revenue_col(name: str = "avg_revenue") -> Column:
    return mean_amount(F.col("__ll_sum_c"), F.col("__ll_cnt_c")).alias(name)


def row_count(tx: DataFrame) -> DataFrame:
    """One row: the number of transaction rows, repeats and rows with nulls included."""
    return tx.agg(F.count(F.lit(1)).alias("row_count"))


def revenue_by(tx: DataFrame, dim: str, with_units: bool = True) -> DataFrame:
    """Revenue rollup per value of ``dim``: total, mean, rows and units; largest total first."""
    aggs = money_aggregates() + [F.count(F.lit(1)).alias("transaction_count")]
    if with_units:
        aggs.append(F.sum(F.col("quantity").cast("long")).alias("units_sold"))
    g = tx.groupBy(dim).agg(*aggs)
    cols = [F.col(dim), total_revenue_col(), avg_revenue_col(), F.col("transaction_count")]
    if with_units:
        cols.append(F.col("units_sold"))
    return g.select(*cols).orderBy(F.desc_nulls_last("total_revenue"))


def payment_summary(tx: DataFrame) -> DataFrame:
    """Mean, total and count of revenue per payment method, highest mean first."""
    g = tx.groupBy("payment_method").agg(*money_aggregates(), F.count(F.lit(1)).alias("transaction_count"))
    return g.select(
        "payment_method", avg_revenue_col(), total_revenue_col(), "transaction_count"
    ).orderBy(F.desc_nulls_last("avg_revenue"))


def summary_stats(tx: DataFrame, columns: Sequence[str] = ("unit_price", "quantity", "revenue")) -> DataFrame:
    """count, mean, sample stddev, min and max of each column as doubles, nulls skipped.

    One aggregation computes all statistics; ``stack`` turns them into five rows.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).cast("double").alias(f"count__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    one = tx.agg(*aggs)
    stats = ["count", "mean", "stddev", "min", "max"]
    args = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{c}`" for c in columns) for s in stats
    )
    return one.selectExpr(f"stack({len(stats)}, {args}) as (summary, {', '.join(columns)})")


def with_month(tx: DataFrame, name: str = "month") -> DataFrame:
    """Add the calendar month of sale as ``yyyy-MM`` text (null without a sale time)."""
    return tx.withColumn(name, F.date_format("event_time", "yyyy-MM"))


def monthly_trend(tx: DataFrame) -> DataFrame:
    """Revenue and row count per month of sale in time order; empty months are absent."""
    g = with_month(tx).groupBy("month").agg(*money_aggregates(), F.count(F.lit(1)).alias("transaction_count"))
    return g.select("month", total_revenue_col(), "transaction_count").orderBy(F.asc_nulls_first("month"))


def _month_category_sums(tx: DataFrame) -> DataFrame:
    return with_month(tx).groupBy("month", "category").agg(*money_aggregates())


def monthly_category_trend(tx: DataFrame) -> DataFrame:
    """Revenue per (month, category), by month and then largest total."""
    return (
        _month_category_sums(tx)
        .select("month", "category", total_revenue_col())
        .orderBy(F.asc_nulls_first("month"), F.desc_nulls_last("total_revenue"))
    )


def monthly_category_share(tx: DataFrame) -> DataFrame:
    """Each category's exact fraction of its month's revenue.

    The window runs over the aggregated (month, category) table, whose partitions hold
    one row per category, so no task sees more than a month's categories.
    """
    g = _month_category_sums(tx)
    month_sum = F.sum("__ll_sum_c").over(Window.partitionBy("month"))
    share = F.try_divide(F.col("__ll_sum_c").cast("double"), F.nullif(month_sum, F.lit(0)).cast("double"))
    return g.select("month", "category", total_revenue_col(), share.alias("revenue_share")).orderBy(
        F.asc_nulls_first("month"), F.desc_nulls_last("total_revenue")
    )


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the calendar week holding ``ts``, as ``timestamp_ntz``."""
    day = F.to_date(ts)
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return monday.cast("timestamp_ntz")


def time_bucket_trend(tx: DataFrame, grain: str = "week") -> DataFrame:
    """Revenue and row count per tumbling calendar bucket of sale time (weeks start Monday)."""
    timed = tx.where(F.col("event_time").isNotNull())
    if grain == "week":
        start, days = week_start(F.col("event_time")), 7
    elif grain == "day":
        start, days = F.to_date("event_time").cast("timestamp_ntz"), 1
    else:
        raise ValueError(f"unsupported grain {grain!r}")
    g = timed.withColumn("window_start", start).groupBy("window_start").agg(
        *money_aggregates(), F.count(F.lit(1)).alias("transaction_count")
    )
    end = F.date_add(F.to_date("window_start"), days).cast("timestamp_ntz")
    return g.select(
        "window_start", end.alias("window_end"), total_revenue_col(), "transaction_count"
    ).orderBy("window_start")


def payment_comparison(tx: DataFrame, a: str = "credit_card", b: str = "cash") -> DataFrame:
    """Mean revenue of two payment methods and Welch's t statistic for their gap."""
    rev = F.col("revenue")
    is_a, is_b = F.col("payment_method") == F.lit(a), F.col("payment_method") == F.lit(b)
    one = tx.where(is_a | is_b).agg(
        F.avg(F.when(is_a, rev)).alias("avg_a"),
        F.avg(F.when(is_b, rev)).alias("avg_b"),
        F.count(F.when(is_a, rev)).alias("count_a"),
        F.count(F.when(is_b, rev)).alias("count_b"),
        F.var_samp(F.when(is_a, rev)).alias("var_a"),
        F.var_samp(F.when(is_b, rev)).alias("var_b"),
    )
    gap = F.col("avg_a") - F.col("avg_b")
    denom = F.sqrt(F.col("var_a") / F.col("count_a") + F.col("var_b") / F.col("count_b"))
    welch = F.when(
        (F.col("count_a") >= 2) & (F.col("count_b") >= 2) & (denom != 0), gap / denom
    )
    return one.select("avg_a", "avg_b", "count_a", "count_b", gap.alias("avg_gap"), welch.alias("welch_t"))


def high_quantity_flag(quantity: Column, above: int = 3) -> Column:
    """1 when quantity is strictly above ``above``, else 0 (also for null)."""
    return F.when(quantity > F.lit(above), F.lit(1)).otherwise(F.lit(0))


def quantity_payment_crosstab(tx: DataFrame, above: int = 3) -> DataFrame:
    """Row counts of each (payment method, bulk purchase flag) pair that occurs."""
    return (
        tx.withColumn("high_quantity", high_quantity_flag(F.col("quantity"), above))
        .groupBy("payment_method", "high_quantity")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def column_names(values: Sequence[str | None], taken: Sequence[str] = ()) -> list[str]:
    """A column name for each value, unique without regard to case.

    A value names its own column.  If an earlier value or ``taken`` has that name already, in
    any case, a number in parentheses follows.  Null is called ``null``, the empty text ``(empty)``.
    """
    used, names = {name.lower() for name in taken}, []
    for value in values:
        base = "null" if value is None else value or "(empty)"
        name, turn = base, 2
        while name.lower() in used:
            name, turn = f"{base} ({turn})", turn + 1
        used.add(name.lower())
        names.append(name)
    return names


def pivot(
    tx: DataFrame,
    rows: str = "region",
    cols: str = "category",
    values: Sequence[str | None] | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Revenue per value of ``rows`` (one row each) by value of ``cols`` (one column each).

    Absent pairs are null, or ``fill``.  Pass ``values`` to skip the extra job that
    discovers the column values, which come in code-point order with null last.
    ``column_names`` tells what their columns are called.
    """
    if values is None:
        found = [row[0] for row in tx.select(cols).distinct().collect()]
        values = sorted(found, key=lambda value: (value is None, value or ""))
    names = column_names(values, [rows])
    sums = [
        sum_amount(sum_cents(F.when(F.col(cols).eqNullSafe(F.lit(value)), F.col("revenue")))).alias(name)
        for value, name in zip(values, names, strict=True)
    ]
    out = tx.groupBy(rows).agg(*sums) if sums else tx.select(rows).distinct()
    if fill is not None:
        out = out.select(F.col(rows), *(F.coalesce(F.col(f"`{name.replace('`', '``')}`"), F.lit(fill)).alias(name) for name in names))
    return out.orderBy(F.asc_nulls_first(rows))


def region_category_pivot(tx: DataFrame, categories: Sequence[str] | None = None, fill: float | None = None) -> DataFrame:
    """Revenue per region (rows) and category (columns); absent pairs null or ``fill``."""
    return pivot(tx, "region", "category", categories, fill)


def _revenue_first() -> list[Column]:
    """Revenue descending, then transaction id and id: the tie-breakers give the range
    partitioning of the sort distinct keys to split, so a revenue value shared by
    millions of rows does not land in one task."""
    return [F.desc_nulls_last("revenue"), F.asc_nulls_first("transaction_id"), F.asc_nulls_first("id")]


def drill_down(tx: DataFrame, region: str, columns: Sequence[str] = ("transaction_id", "customer", "category", "quantity", "revenue")) -> DataFrame:
    """Rows of one region (matched exactly), highest revenue first."""
    rows = tx.where(F.col("region") == F.lit(region))
    return rows.orderBy(*_revenue_first()).select(*columns)


def top_region(tx: DataFrame) -> DataFrame:
    """One row: the non-null region with the largest revenue sum (ties: smallest name)."""
    sums = tx.where(F.col("region").isNotNull()).groupBy("region").agg(sum_cents(F.col("revenue")).alias("s"))
    return sums.orderBy(F.desc_nulls_last("s"), F.asc("region")).limit(1).select("region")


def top_region_drill_down(tx: DataFrame) -> DataFrame:
    """Rows of the top-revenue region found from the data, highest revenue first.

    The one-row top region is broadcast into a semi join: its size is fixed at one.
    """
    rows = tx.join(F.broadcast(top_region(tx)), "region", "left_semi")
    return rows.orderBy(*_revenue_first()).select("region", "transaction_id", "customer", "category", "quantity", "revenue")


def top_transactions(tx: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-revenue rows; ties by transaction id then id (a top-k, not a sort)."""
    return (
        tx.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("transaction_id"), F.asc("id"))
        .limit(n)
        .select("id", "transaction_id", "customer", "region", "category", "revenue")
    )


def with_revenue_per_unit(tx: DataFrame) -> DataFrame:
    """Add revenue over quantity; null for a null input or zero quantity."""
    return tx.withColumn("revenue_per_unit", F.try_divide(F.col("revenue"), F.col("quantity")))


def priciest_category_per_region(tx: DataFrame) -> DataFrame:
    """Per region, the category of the row with the highest revenue per unit.

    One aggregation: ``min_by`` over (-revenue per unit, null category last, category)
    picks the smallest category among the rows holding the maximum.
    """
    rpu = with_revenue_per_unit(tx).where(F.col("revenue_per_unit").isNotNull())
    pick = F.struct(
        (-F.col("revenue_per_unit")).alias("neg"),
        F.col("category").isNull().alias("null_last"),
        F.col("category").alias("category"),
    )
    return rpu.groupBy("region").agg(
        F.min_by("category", pick).alias("category"),
        F.max("revenue_per_unit").alias("revenue_per_unit"),
    )


def weekday_hour_profile(tx: DataFrame) -> DataFrame:
    """Rows and revenue per (day of week, hour of day) of sale; Sunday is day 1."""
    timed = tx.where(F.col("event_time").isNotNull())
    g = timed.groupBy(
        F.dayofweek("event_time").alias("dayofweek"), F.hour("event_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("transaction_count"), *money_aggregates())
    return g.select("dayofweek", "hour", "transaction_count", total_revenue_col(), avg_revenue_col())


def flag_summary(features: DataFrame, flag: str) -> DataFrame:
    """Rows, total and mean revenue per value of a 0/1 feature flag."""
    g = features.groupBy(flag).agg(F.count(F.lit(1)).alias("transaction_count"), *money_aggregates())
    return g.select(flag, "transaction_count", total_revenue_col(), avg_revenue_col())


def high_value_share_by_region(features: DataFrame) -> DataFrame:
    """Per region, the fraction of rows flagged high value."""
    g = features.groupBy("region").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.col("is_high_value").cast("long")).alias("high_value_count"),
    )
    return g.select(
        "region",
        "transaction_count",
        "high_value_count",
        (F.col("high_value_count") / F.col("transaction_count")).alias("high_value_share"),
    )


def region_month_rank(tx: DataFrame) -> DataFrame:
    """Regions ranked by revenue within each month of sale; equal sums share a rank.

    The rank window runs over the aggregated (month, region) table: a partition holds
    one month's regions, however many transactions they summarise.
    """
    g = with_month(tx.where(F.col("event_time").isNotNull())).groupBy("month", "region").agg(*money_aggregates())
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("__ll_sum_c"))
    return g.select("month", "region", total_revenue_col(), F.rank().over(w).cast("int").alias("region_rank"))


def region_health_score(tx: DataFrame) -> DataFrame:
    """One composite 0..1 score per region from total, mean order value and row count.

    Each metric is min-max scaled across regions (0 when all regions are equal or the
    metric is null); the score is their mean.  The scaling statistics are a one-row
    aggregate of the per-region table, attached with a broadcast cross join.
    """
    g = tx.groupBy("region").agg(*money_aggregates(), F.count(F.lit(1)).alias("transaction_count"))
    metrics = g.select(
        "region",
        F.col("__ll_sum_c").alias("__ll_sum_c"),
        F.col("__ll_cnt_c"),
        (F.col("__ll_sum_c") / F.lit(100.0)).alias("m_total"),
        F.try_divide(F.col("__ll_sum_c") / F.lit(100.0), F.col("__ll_cnt_c")).alias("m_aov"),
        F.col("transaction_count").cast("double").alias("m_count"),
        "transaction_count",
    )
    names = ["m_total", "m_aov", "m_count"]
    bounds = metrics.agg(*[a for m in names for a in (F.min(m).alias(f"{m}_lo"), F.max(m).alias(f"{m}_hi"))])
    j = metrics.crossJoin(F.broadcast(bounds))

    def scaled(m: str) -> Column:
        lo, hi = F.col(f"{m}_lo"), F.col(f"{m}_hi")
        return F.when(F.col(m).isNull() | (hi == lo), F.lit(0.0)).otherwise((F.col(m) - lo) / (hi - lo))

    score = (scaled("m_total") + scaled("m_aov") + scaled("m_count")) / F.lit(3.0)
    return j.select(
        "region",
        total_revenue_col(),
        avg_revenue_col("avg_order_value"),
        "transaction_count",
        score.alias("region_health_score"),
    )


def revenue_percentiles_approx(tx: DataFrame, by: str = "region", accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th revenue percentiles per group, in one pass.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error about
    1 / accuracy) and merges sketches across partitions, so it scales to any size.
    """
    rev = tx.where(F.col("revenue").isNotNull())
    g = rev.groupBy(by).agg(
        F.count("revenue").alias("n"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return g.select(by, "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))
