"""Customer value, retention, affinity between categories, and what moved revenue.

Each analysis first reduces the transactions to one row per customer and month, per set of
categories or per month and group; everything after that runs on those small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import cents_to_amount, half_up_div, sum_cents

_WHOLE = "decimal(38,0)"


def _month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def _month_name(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def customer_lifetime_value(tx: DataFrame) -> DataFrame:
    """Per customer: mean order value times purchases per month from the first to the last purchase.

    Rows without a sale time don't count; a null customer is a customer.  Returns lower the
    mean.  The value is null for a customer without any revenue figure.
    """
    per = tx.where(F.col("event_time").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("purchases"),
        (cents_to_amount(sum_cents(F.col("revenue"))) / F.nullif(F.count("revenue"), F.lit(0))).alias("avg_order_value"),
        (_month_number(F.max("event_time")) - _month_number(F.min("event_time")) + 1).cast("int").alias("active_months"),
    )
    frequency = F.col("purchases") / F.col("active_months")
    return per.withColumn("purchases_per_month", frequency).withColumn("customer_lifetime_value", F.col("avg_order_value") * frequency)


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: who came back, and what they spent."""
    monthly = (
        tx.where(F.col("customer").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("customer", _month_number(F.col("event_time")).alias("month"))
        .agg(sum_cents(F.col("revenue")).alias("spent"))
    )
    first = F.min("month").over(Window.partitionBy("customer"))
    cells = (
        monthly.withColumn("cohort", first)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent"))
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        _month_name(F.col("cohort")).alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"), cents_to_amount(F.col("spent")).alias("total_revenue"),
    )


def category_affinity(tx: DataFrame) -> DataFrame:
    """Per ordered pair of categories: customers of each and of both, support, confidence and lift.

    Customers with the same set of categories are counted together, so pairs are formed once
    per distinct set and not once per customer.
    """
    sets = (
        tx.where(F.col("customer").isNotNull() & F.col("category").isNotNull())
        .groupBy("customer").agg(F.sort_array(F.collect_set("category")).alias("categories"))
        .groupBy("categories").agg(F.count(F.lit(1)).alias("customers"))
    )
    one = sets.select("categories", "customers", F.explode("categories").alias("category"))
    pairs = one.select("category", "customers", F.explode("categories").alias("other_category"))
    both = pairs.groupBy("category", "other_category").agg(F.sum("customers").alias("both_customers"))
    # A category paired with itself holds all its customers.
    alone = F.max(F.when(F.col("category") == F.col("other_category"), F.col("both_customers")))
    counted = both.withColumn("customers", alone.over(Window.partitionBy("category"))).withColumn(
        "other_customers", alone.over(Window.partitionBy("other_category"))
    )
    everyone = sets.agg(F.sum("customers").alias("n"))
    confidence = F.col("both_customers") / F.col("customers")
    return counted.where("category != other_category").crossJoin(F.broadcast(everyone)).select(
        "category", "other_category", "customers", "other_customers", "both_customers",
        (F.col("both_customers") / F.col("n")).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("other_customers") / F.col("n"))).alias("lift"),
    )


def revenue_change_drivers(tx: DataFrame) -> DataFrame:
    """Each region and category's change from the month before, split into volume and price or mix.

    Only months whose preceding month has sales too.  A pair without sales in a month counts
    as zero there.  The volume effect prices the change in units at the month before's revenue
    per unit; without units there, both effects are null.
    """
    month = _month_number(F.col("event_time"))
    sold = (
        tx.where(F.col("event_time").isNotNull() & F.col("revenue").isNotNull())
        .groupBy(month.alias("month"), "region", "category")
        .agg(sum_cents(F.col("revenue")).alias("cents"), F.sum("quantity").alias("units"))
    )
    # Every row stands for its own month and, as the one before, for the next.
    nothing, none_sold = F.lit(0).cast(_WHOLE), F.lit(0).cast("long")

    def stands_for(month: Column, **values: Column) -> Column:
        return F.struct(month.alias("m"), *[value.alias(name) for name, value in values.items()])

    seen = F.explode(F.array(
        stands_for(F.col("month"), now=F.col("cents"), units_now=F.col("units"), before=nothing, units_before=none_sold, own=F.lit(True)),
        stands_for(F.col("month") + 1, now=nothing, units_now=none_sold, before=F.col("cents"), units_before=F.col("units"), own=F.lit(False)),
    ))
    compared = sold.select("region", "category", seen.alias("s")).groupBy("s.m", "region", "category").agg(
        *[F.sum(f"s.{c}").cast(t).alias(c) for c, t in (("now", _WHOLE), ("before", _WHOLE), ("units_now", "long"), ("units_before", "long"))],
        F.bool_or("s.own").alias("own"), F.bool_or(~F.col("s.own")).alias("earlier"),
    )
    of_month = Window.partitionBy("m")
    both = F.bool_or("own").over(of_month) & F.bool_or("earlier").over(of_month)
    volume = half_up_div(F.col("before") * (F.col("units_now") - F.col("units_before")).cast("decimal(19,0)"), F.col("units_before"))
    change = F.col("now") - F.col("before")
    return compared.withColumn("both", both).where("both").select(
        _month_name(F.col("m")).alias("month"), "region", "category",
        cents_to_amount(F.col("now")).alias("revenue"), cents_to_amount(F.col("before")).alias("prev_revenue"),
        F.col("units_now").alias("units"), F.col("units_before").alias("prev_units"),
        cents_to_amount(change).alias("revenue_change"), cents_to_amount(volume).alias("volume_effect"),
        cents_to_amount(change - volume).alias("price_mix_effect"),
    )
