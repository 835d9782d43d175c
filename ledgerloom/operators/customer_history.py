"""Customers over time: their features at every month start, and groups found in the data."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import CENTS_DECIMAL, cents_to_amount, sum_cents
from ledgerloom.plans.workspace import stored

#: Starts tried for the division into clusters; the tightest result is kept.
CLUSTER_STARTS = 5

#: Sales, or days of customers, that one task reduces.
ROWS_PER_TASK = 250_000


def _dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, in more partitions the more rows it has."""
    return df.repartition(max(1, -(-df.count() // ROWS_PER_TASK)), *keys)


def feature_history(tx: DataFrame, days: int = 90) -> DataFrame:
    """Every customer's purchase features at each month start, and whether they bought in the ``days`` after.

    Features come from sales before the month start alone.  Rows without customer or sale
    time don't count.  The outcome is null while its days haven't all passed.

    Sales are reduced to one row per customer, category and day.  A day changes only the month
    starts within ``days`` of it; from there, running totals carry on to the customer's later ones.
    These days are dealt by customer once, and every later step finds them together.
    """
    sales = tx.where(F.col("customer").isNotNull() & F.col("event_time").isNotNull()).select(
        "customer", "category", F.to_date("event_time").alias("day"), "revenue"
    )
    daily = stored(
        _dealt(sales, "customer", "category", "day")
        .groupBy("customer", "category", "day")
        .agg(F.count(F.lit(1)).alias("n"), sum_cents(F.col("revenue")).alias("cents")),
        "customer-days",
    )
    latest = F.broadcast(daily.agg(F.max("day").alias("latest")))
    first_of_category = F.min("day").over(Window.partitionBy("customer", "category")) == F.col("day")
    near = F.expr(f"explode(sequence(add_months(trunc(date_sub(day, {days}), 'MM'), 1), trunc(date_add(day, {days}), 'MM'), interval 1 month))")
    touched = _dealt(daily, "customer").withColumn("new_category", first_of_category & F.col("category").isNotNull()).select("*", near.alias("snapshot"))
    before = F.col("day") < F.col("snapshot")
    new = F.add_months(F.trunc("day", "MM"), 1) == F.col("snapshot")
    changes = touched.groupBy("customer", "snapshot").agg(
        F.max(F.when(new, F.col("day"))).alias("last_day"), F.sum(F.when(new, F.col("n"))).alias("n"), F.sum(F.when(new, F.col("cents"))).alias("cents"),
        F.count_if(new & F.col("new_category")).alias("new_categories"),
        F.sum(F.when(before, F.col("n"))).alias("n_recent"), F.sum(F.when(before, F.col("cents"))).alias("cents_recent"),
        F.bool_or(~before).alias("bought"),
    )
    by_time = Window.partitionBy("customer").orderBy("snapshot")
    until = F.coalesce(F.add_months(F.lead("snapshot").over(by_time), -1), F.trunc("latest", "MM"))
    carried = (
        changes.crossJoin(latest).where("snapshot <= latest")
        .select(
            "customer", "latest", F.col("snapshot").alias("changed"), until.alias("until"), "n_recent", "cents_recent", "bought",
            F.max("last_day").over(by_time).alias("last_day"), F.sum("n").over(by_time).alias("frequency"),
            F.sum("cents").over(by_time).alias("cents"), F.sum("new_categories").over(by_time).alias("categories"),
        )
        .where("frequency > 0")
        .withColumn("snapshot", F.expr("explode(sequence(changed, until, interval 1 month))"))
    )
    own = F.col("snapshot") == F.col("changed")
    return carried.select(
        "snapshot", "customer", F.datediff("snapshot", "last_day").alias("recency_days"), "frequency", cents_to_amount(F.col("cents")).alias("monetary"),
        F.coalesce(F.when(own, F.col("n_recent")), F.lit(0)).cast("long").alias(f"purchases_{days}d"),
        cents_to_amount(F.when(own, F.col("cents_recent"))).alias(f"monetary_{days}d"), "categories",
        F.when(F.date_add("snapshot", days) <= F.col("latest"), own & F.col("bought")).alias(f"bought_within_{days}d"),
    )


def customer_clusters(tx: DataFrame, clusters: int = 4) -> DataFrame:
    """Customers in groups of similar recency, frequency and spending; 1 is the group that spends most.

    Frequency and spending enter as logarithms, and all three on one scale.  Rows without
    customer or sale time don't count; with fewer distinct customers than clusters, some stay empty.
    """
    per = stored(
        tx.where(F.col("customer").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("customer")
        .agg(
            F.to_date(F.max("event_time")).alias("last_day"), F.count(F.lit(1)).alias("frequency"),
            cents_to_amount(F.coalesce(sum_cents(F.col("revenue")), F.lit(0).cast(CENTS_DECIMAL))).alias("monetary"),
        ),
        "customer-values",
    )
    latest = F.broadcast(per.agg(F.max("last_day").alias("latest")))
    described = per.crossJoin(latest).select("customer", F.datediff("latest", "last_day").alias("recency_days"), "frequency", "monetary")
    raw = {"r": F.col("recency_days").cast("double"), "f": F.log1p("frequency"), "m": F.log1p(F.greatest("monetary", F.lit(0.0)))}
    spread = described.agg(*[f(x).alias(k + name) for name, x in raw.items() for k, f in (("mean_", F.mean), ("sd_", F.stddev_pop))]).first()
    if spread.mean_r is None:
        return described.withColumn("cluster", F.lit(None).cast("int"))
    scaled = [(x - spread["mean_" + name]) / spread["sd_" + name] if spread["sd_" + name] > 0 else F.lit(0.0) for name, x in raw.items()]
    points = stored(described.withColumn("point", F.array(*scaled)), "customer-points")
    vectors = points.withColumn("features", array_to_vector("point"))
    models = [KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-5).fit(vectors) for seed in range(CLUSTER_STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    found = stored(best.transform(vectors).select("customer", "recency_days", "frequency", "monetary", "prediction"), "customer-clusters")
    order = found.groupBy("prediction").agg(F.avg("monetary").alias("mean")).orderBy(F.desc("mean"), "prediction").collect()
    number = F.create_map(*[F.lit(x) for place, row in enumerate(order, 1) for x in (row.prediction, place)])
    return found.select("customer", "recency_days", "frequency", "monetary", number[F.col("prediction")].alias("cluster"))
