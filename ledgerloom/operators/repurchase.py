"""Who will buy again: a logistic model of past customers, applied to the current ones.

The model learns from the history itself.  At several earlier dates, each customer's purchases
up to that date are described by a few levels, and the purchases of the following window tell
the outcome.  Customers with equal levels are counted together, so training runs on a table
whose size depends on the number of levels, however many customers there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.workspace import stored

#: Earlier dates to learn from, one window apart.
PAST_WINDOWS = 4

#: Levels of each description: time since the last purchase, purchase days, how overdue the
#: next purchase is against the customer's usual gap, and purchase days in the last half year.
LEVELS = {"recency": 22, "days": 10, "overdue": 22, "recent": 8}


def _level(value: Column, name: str) -> Column:
    """``value`` on a scale of half powers of two, held within the levels of ``name``."""
    return F.greatest(F.lit(0), F.least(F.lit(LEVELS[name] - 1), F.floor(2 * F.log2(value)))).cast("int")


def described_customers(purchase_days: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """Each customer with purchases before a date, at every such date: levels and ``bought_again``.

    ``purchase_days`` has one row per customer and day.  ``bought_again`` tells whether a
    purchase day lies within ``horizon`` days from the date on.
    """
    at = purchase_days.select("customer", "day", F.explode(F.array(*map(F.lit, dates))).alias("as_of"))
    age = F.datediff("as_of", "day")
    before = age > 0
    per = (
        at.where(age > -horizon)
        .groupBy("customer", "as_of")
        .agg(
            F.min(F.when(before, age)).alias("since_last"),
            F.max(F.when(before, age)).alias("since_first"),
            F.count_if(before).alias("n"),
            F.count_if(before & (age <= 182)).alias("n_recent"),
            F.bool_or(~before).alias("bought_again"),
        )
        .where("n > 0")
    )
    usual_gap = (F.col("since_first") - F.col("since_last")) / (F.col("n") - 1)
    overdue = F.when(F.col("n") > 1, _level(32 * F.col("since_last") / (usual_gap + 1), "overdue")).otherwise(0)
    return per.select(
        "customer", "as_of", "bought_again",
        _level(F.col("since_last").cast("double"), "recency").alias("recency"),
        _level(F.col("n").cast("double"), "days").alias("days"),
        overdue.alias("overdue"),
        _level(F.col("n_recent") + F.lit(1.0), "recent").alias("recent"),
    )


def _trained_weights(described: DataFrame) -> tuple[float, dict[str, list[float]]]:
    """Intercept and one weight per level, from customers counted by level and outcome."""
    counted = described.groupBy(*LEVELS, "bought_again").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # Half a customer with either outcome keeps probabilities off 0 and 1, and defined without history.
    made_up = described.sparkSession.range(2).select(*[F.lit(0).alias(c) for c in LEVELS], (F.col("id") == 1).alias("bought_again"), F.lit(0.5).alias("weight"))
    marks = F.array(*[(F.col(name) == level).cast("double") for name, n in LEVELS.items() for level in range(n)])
    # In one order within one task, so that sums don't depend on how the input is split.
    rows = counted.unionByName(made_up).coalesce(1).sortWithinPartitions(*LEVELS, "bought_again", "weight")
    examples = rows.select(array_to_vector(marks).alias("features"), F.col("bought_again").cast("double").alias("label"), "weight")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=200, tol=1e-9).fit(examples)
    weights, at = model.coefficients.toArray().tolist(), 0
    by_level = {}
    for name, n in LEVELS.items():
        by_level[name], at = weights[at : at + n], at + n
    return model.intercept, by_level


def repurchase_probabilities(tx: DataFrame, as_of: dt.date, horizon: int = 90) -> DataFrame:
    """Per customer with a sale before ``as_of``: the chance of another within ``horizon`` days, and whether it came.

    ``purchase_probability`` depends on sales before ``as_of`` alone.  Rows without a customer or
    sale time don't count; a customer is known by the value as stored.
    """
    sold = tx.where(F.col("customer").isNotNull() & F.col("event_time").isNotNull())
    days = stored(sold.select("customer", F.to_date("event_time").alias("day")).distinct(), "purchase-days")
    past = [as_of - dt.timedelta(days=horizon * k) for k in range(1, PAST_WINDOWS + 1)]
    intercept, weights = _trained_weights(described_customers(days.where(F.col("day") < F.lit(as_of)), past, horizon))
    score = F.lit(intercept)
    for name, by_level in weights.items():
        score = score + F.get(F.array(*map(F.lit, by_level)), F.col(name))
    current = described_customers(days, [as_of], horizon)
    return current.select("customer", (1 / (1 + F.exp(-score))).alias("purchase_probability"), F.coalesce("bought_again", F.lit(False)).alias("bought_again"))
