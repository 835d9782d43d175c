"""Mixing sources to target word counts by entropy balancing.

Every document gets a rate, the number of times the mix should take it.  Among all rates
that give each source its target, entropy balancing picks those closest, in relative
entropy per word, to the documents' prior weights: ``prior * exp(tilt of the source)``,
cut at ``MAX_COPIES``.  The tilts solve a convex dual, one scalar per source, by Newton steps on
word totals per (source, prior), so no step reads more than a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import WORD
from ledgerloom.plans.workspace import stored

#: No document may enter the mix more often than this.
MAX_COPIES = 3

#: Buckets of the rounding order within a source; one bucket is ranked document by document.
_BUCKETS = 4096


def source_targets(sizes: DataFrame, max_factor: int = MAX_COPIES) -> DataFrame:
    """Word targets per source: source, source_size, target.

    ``sizes`` has source and size.  Sources in code-point order, null last, weigh 1, 2, 3,
    repeating, and share all words by weight.  No target exceeds ``max_factor`` times its
    source's size; the excess is shared by weight among the others until none is above.
    A source without words has target 0.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight")
    ceiling = F.lit(max_factor) * F.col("source_size")
    # Sources reach their ceilings in the order of ceiling per weight.  The share per weight
    # is the first one at which the next source stays below its own.
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    here_on = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(here_on)
    return (
        sources.select("source", "source_size", weight, ceiling.alias("ceiling"))
        .withColumn("share", share)
        .withColumn("level", F.max(F.when(F.col("share") * F.col("weight") <= F.col("ceiling"), F.col("share"))).over(everything))
        .select(
            "source", "source_size",
            F.least(F.col("ceiling").cast("double"), F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target"),
        )
    )


def balancing_tilts(sizes: DataFrame, targets: DataFrame, max_rounds: int = 50) -> DataFrame:
    """The factor exp(tilt) of every source: source, factor.

    ``sizes`` has source, size and prior (positive).  Each Newton step solves the dual for
    the documents still below ``MAX_COPIES`` and holds the others there; a document that
    reached it stays, so the steps end after at most as many rounds as there are distinct
    priors.  ``max_rounds`` guards against rounding noise alone.
    """
    totals = stored(
        sizes.groupBy("source", "prior").agg(F.sum("size").alias("words")), "mix-totals"
    ).alias("t")
    wanted = targets.select("source", "target").alias("w")
    same = F.col("t.source").eqNullSafe(F.col("w.source"))
    joined = totals.join(wanted, same).select("t.*", "w.target")
    tilts = None
    for _ in range(max_rounds):
        if tilts is None:
            state = joined.withColumn("factor", F.lit(0.0))
        else:
            state = joined.alias("j").join(
                tilts.alias("k"), F.col("j.source").eqNullSafe(F.col("k.source"))
            ).select("j.*", "k.factor")
        capped = F.col("factor") * F.col("prior") >= MAX_COPIES
        step = state.groupBy("source").agg(
            F.first("target").alias("target"), F.max("factor").alias("before"),
            F.sum(F.when(capped, F.col("words") * MAX_COPIES).otherwise(0)).alias("held"),
            F.sum(F.when(~capped, F.col("words") * F.col("prior")).otherwise(0.0)).alias("free"),
        )
        solved = F.when(F.col("free") > 0, (F.col("target") - F.col("held")) / F.col("free")).otherwise(F.col("before"))
        tilts = stored(step.select("source", "before", F.greatest("before", solved).alias("factor")), "mix-tilts")
        moved = F.col("factor") > F.col("before") * (1 + 1e-12)
        if tilts.where(moved).isEmpty():
            break
    return tilts.select("source", "factor")


def length_prior(text: Column) -> Column:
    """A prior that favours long texts: 1, and half as much again for each tenfold length in characters."""
    return 1 + F.floor(F.log10(F.coalesce(F.char_length(text), F.lit(0)) + F.lit(1.0))) / 2


def _joined_by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` with the columns of ``right`` for its source; null matches null."""
    extra = [F.col(f"r.{name}") for name in right.columns if name != "source"]
    return left.alias("l").join(right.alias("r"), F.col("l.source").eqNullSafe(F.col("r.source"))).select("l.*", *extra)


def plan_copies(docs: DataFrame, prior: Column | None = None) -> DataFrame:
    """How often the mix takes each row of ``docs``, which has row_id, doc_id, text and source.

    Returns row_id, doc_id, source, size, source_size, target and copies.  ``prior`` weighs
    documents against each other (1 for all when left out).  Every document is taken
    floor(rate) times; then documents of a source, in an order drawn from a hash of their
    id and stretched by the fraction left of their rate, are taken once more until the
    source's target is met, and a last exchange of one document brings the total closest.
    Reruns give the same copies.  A text without words has size 0.
    """
    sizes = stored(
        docs.select(
            "row_id", "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (F.lit(1.0) if prior is None else prior.cast("double")).alias("prior"),
            F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(1 << 40)).alias("draw"),
        ),
        "mix-sizes",
    )
    targets = stored(source_targets(sizes), "mix-targets")
    rated = _joined_by_source(_joined_by_source(sizes, targets), balancing_tilts(sizes, targets))
    rate = F.least(F.lit(float(MAX_COPIES)), F.col("prior") * F.col("factor"))
    place = F.col("draw") / F.lit(float(1 << 40)) / F.col("part")
    rated = (
        rated.withColumn("rate", rate)
        .withColumn("whole", F.floor("rate"))
        .withColumn("part", F.col("rate") - F.col("whole"))
        .withColumn("place", F.when(F.col("part") > 1e-9, place))
        .withColumn("bucket", F.least(F.floor(F.col("place") * (_BUCKETS // 2)), F.lit(_BUCKETS)))
    )
    # Words still owed to each source, and the bucket of the order in which they run out.
    buckets = rated.groupBy("source", "bucket").agg(
        F.sum(F.when(F.col("bucket").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
        F.sum(F.col("whole") * F.col("size")).alias("taken"), F.first("target").alias("target"),
    )
    source = Window.partitionBy("source")
    running = source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = (
        buckets.withColumn("owed", F.col("target") - F.sum("taken").over(source))
        .withColumn("reached", F.sum("words").over(running))
        .where(F.col("bucket").isNotNull() & (F.col("reached") > F.col("owed")))
        .groupBy("source")
        .agg(F.min(F.struct("bucket", (F.col("owed") - F.col("reached") + F.col("words")).alias("left"))).alias("edge"))
    )
    placed = rated.alias("l").join(
        edges.alias("r"), F.col("l.source").eqNullSafe(F.col("r.source")), "left"
    ).select("l.*", "r.edge")
    at_edge = F.col("bucket") == F.col("edge.bucket")
    order = Window.partitionBy("source").orderBy("place", "row_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.where(at_edge).withColumn("reached", F.sum("size").over(order))
    more = F.col("reached") - F.col("size") / 2 <= F.col("edge.left")
    outside = F.coalesce(F.col("edge").isNull() | (F.col("bucket") < F.col("edge.bucket")), F.lit(False)) & F.col("bucket").isNotNull()
    kept = ["row_id", "doc_id", "source", "size", "source_size", "target"]
    rounded = stored(
        placed.where(~F.coalesce(at_edge, F.lit(False)))
        .select(*kept, (F.col("whole") + outside.cast("long")).alias("copies"))
        .unionByName(ranked.select(*kept, (F.col("whole") + more.cast("long")).alias("copies"))),
        "mix-rounded",
    )
    return _closest_exchange(rounded)


def _closest_exchange(rounded: DataFrame) -> DataFrame:
    """One more or one fewer copy of one document per source, where that nears the target."""
    gaps = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    step = F.when((F.col("gap") > 0) & (F.col("copies") < MAX_COPIES), 1).when((F.col("gap") < 0) & (F.col("copies") > 0), -1)
    rest = F.abs(F.col("gap") - F.col("step") * F.col("size"))
    choice = (
        _joined_by_source(rounded, gaps)
        .withColumn("step", step)
        .where(F.col("step").isNotNull() & (rest < F.abs("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(rest.alias("rest"), "row_id", "step")).alias("choice"))
    )
    chosen = F.coalesce(F.when(F.col("l.row_id") == F.col("r.choice.row_id"), F.col("r.choice.step")), F.lit(0))
    return (
        rounded.alias("l")
        .join(choice.alias("r"), F.col("l.source").eqNullSafe(F.col("r.source")), "left")
        .select(*[f"l.{c}" for c in rounded.columns if c != "copies"], (F.col("l.copies") + chosen).alias("copies"))
    )


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a row_id, so that equal rows can be told apart."""
    return stored(docs.withColumn("row_id", F.monotonically_increasing_id()), "mix-rows")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: each repeated by its copies, or left out."""
    rows = numbered(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
    copies = plan_copies(rows).where("copies > 0").select("row_id", "copies")
    return (
        rows.select("row_id", "row").join(copies, "row_id")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source, long texts first: doc_id, size, source_size, target, taken."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    plan = plan_copies(docs.withColumn("row_id", F.xxhash64("doc_id", F.xxhash64("text"))), length_prior(F.col("text")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
