"""How much regions sell: days that stand out, and a forecast of the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import CENTS_DECIMAL, cents_to_amount, sum_cents
from ledgerloom.plans.workspace import stored

_WHOLE = "decimal(18,0)"


def unusual_sales_days(tx: DataFrame, weeks: int = 8, limit: int = 2) -> DataFrame:
    """Each region's transactions on every calendar day against the same weekday in the ``weeks`` before.

    Days without a sale count as 0; a null region is a region; rows without a sale time are left
    out.  A day is unusual when its count lies more than ``limit`` standard deviations off.
    """
    sold = stored(
        tx.where(F.col("event_time").isNotNull()).groupBy("region", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n")),
        "sales-days",
    )
    span = F.broadcast(sold.agg(F.min("day").alias("first"), F.max("day").alias("last")))
    calendar = sold.select("region").distinct().crossJoin(span).select("region", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast("long").alias("n"))
    counted = sold.unionByName(calendar).groupBy("region", "day").agg(F.sum("n").alias("transaction_count"))
    before = Window.partitionBy("region", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    count = F.col("transaction_count").cast(_WHOLE)
    seen = counted.select(
        "*", F.count("day").over(before).alias("days"), F.sum("transaction_count").over(before).alias("total"),
        F.sum(count * count).over(before).cast(CENTS_DECIMAL).alias("squares"),
    )
    # weeks * (weeks - 1) times the variance, and weeks times the distance, are whole numbers.
    total = F.col("total").cast(_WHOLE)
    variation = (F.col("squares") * weeks - total * total).cast(CENTS_DECIMAL)
    distance = (count * weeks - total).cast(_WHOLE)
    full = F.col("days") == weeks
    expected = F.when(full, F.col("total") / weeks)
    spread = F.when(full, F.sqrt(variation.cast("double") / (weeks * (weeks - 1))))
    beyond = distance * distance * (weeks - 1) > variation * (limit * limit * weeks)
    return seen.select(
        "region", "day", "transaction_count", expected.alias("expected_count"), spread.alias("spread"),
        ((F.col("transaction_count") - expected) / F.nullif(spread, F.lit(0.0))).alias("z"),
        F.coalesce(full & (variation > 0) & beyond, F.lit(False)).alias("is_unusual"),
    )


def weekly_forecast(tx: DataFrame, as_of: dt.date, horizon: int = 8, level_weeks: int = 26) -> DataFrame:
    """Revenue of every region and category in each of ``horizon`` weeks from ``as_of`` on: forecast and actual.

    The forecast is the pair's median week of the last ``level_weeks``, which rare large sales
    don't move, times the season's lift: how many more transactions all pairs had in the same
    weeks a year earlier than in the weeks before those.  Only sales before ``as_of`` enter it.
    """
    weeks_on = F.floor(F.datediff(F.to_date("event_time"), F.lit(as_of)) / 7).cast("int")
    weekly = stored(
        tx.where(F.col("event_time").isNotNull())
        .groupBy("region", "category", weeks_on.alias("week"))
        .agg(sum_cents(F.col("revenue")).alias("cents"), F.count(F.lit(1)).alias("n")),
        "weekly-sales",
    )
    recent = F.when(F.col("week") >= -level_weeks, F.coalesce(F.col("cents"), F.lit(0).cast(CENTS_DECIMAL)))
    sold = F.collect_list(recent)
    all_weeks = F.sort_array(F.concat(sold, F.array_repeat(F.lit(0).cast(CENTS_DECIMAL), F.lit(level_weeks) - F.size(sold))))
    middle = [F.element_at(all_weeks, (level_weeks + 1) // 2), F.element_at(all_weeks, level_weeks // 2 + 1)]
    levels = weekly.where("week < 0").groupBy("region", "category").agg(((middle[0].cast("double") + middle[1].cast("double")) / 200).alias("level"))

    def a_year_ago(first: int, last: int):
        return F.sum(F.when(F.col("week").between(first - 52, last - 52), F.col("n"))) / (last - first + 1)

    whole_year = F.min("week") <= -52 - level_weeks
    lift = weekly.where("week < 0").agg(F.when(whole_year, a_year_ago(0, min(horizon, 52) - 1) / a_year_ago(-level_weeks, -1)).alias("lift"))
    planned = levels.crossJoin(F.broadcast(lift)).select(
        "region", "category", (F.col("level") * F.coalesce("lift", F.lit(1.0))).alias("forecast"), F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("week")
    )
    came = weekly.where(F.col("week").between(0, horizon - 1)).select("region", "category", "week", "cents")
    rows = planned.withColumn("cents", F.lit(None).cast(CENTS_DECIMAL)).unionByName(came.withColumn("forecast", F.lit(None).cast("double")))
    return (
        rows.groupBy("region", "category", "week").agg(F.max("forecast").alias("forecast"), F.max("cents").alias("cents"))
        .where("forecast is not null")
        .select(
            "region", "category", F.date_add(F.lit(as_of), F.col("week") * 7).alias("week_start"), F.col("forecast").alias("forecast_revenue"),
            F.coalesce(cents_to_amount(F.col("cents")), F.lit(0.0)).alias("actual_revenue"),
        )
    )
