"""Bucketed exact ordering equals Spark's built-in windows, for any number of buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import cents
from ledgerloom.operators import ordering as O
from ledgerloom.plans.transactions import load_tx


@pytest.fixture(scope="module")
def tx(spark, odd_dir):
    return load_tx(spark, odd_dir).withColumn("rc", cents(F.col("revenue"))).cache()


ORDER = [O.desc("rc"), O.asc("transaction_id"), O.asc("id")]


def spark_order():
    return [F.desc_nulls_last("rc"), F.asc_nulls_first("transaction_id"), F.asc("id")]


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("n_buckets", [None, 1, 2, 9, 40])
def test_running_totals_match_window(tx, n_buckets):
    got = O.running_totals(tx, ORDER, {"run": F.col("rc"), "pos": F.lit(1)}, ["region"], n_buckets)
    w = Window.partitionBy("region").orderBy(*spark_order()).rowsBetween(Window.unboundedPreceding, 0)
    expected = tx.withColumn("run", F.sum("rc").over(w)).withColumn("pos", F.count(F.lit(1)).over(w))
    cols = ["id", "region", "rc", "run", "pos"]
    assert same_rows(got.select(cols), expected.select(cols))


@pytest.mark.parametrize("n_buckets", [1, 7, 40])
def test_neighbours_match_lag_lead(tx, n_buckets):
    order = [O.asc("event_time"), O.asc("transaction_id"), O.asc("id")]
    got = O.neighbour_values(tx, order, "revenue", "prev", "next", ["customer"], n_buckets)
    w = Window.partitionBy("customer").orderBy(F.asc_nulls_first("event_time"), F.asc_nulls_first("transaction_id"), "id")
    expected = tx.withColumn("prev", F.lag("revenue").over(w)).withColumn("next", F.lead("revenue").over(w))
    cols = ["id", "customer", "revenue", "prev", "next"]
    assert same_rows(got.select(cols), expected.select(cols))


@pytest.mark.parametrize("n_buckets", [1, 5, 33])
def test_tiles_match_ntile_and_sizes_differ_by_one(tx, n_buckets):
    got = O.equal_count_tiles(tx, ORDER, 4, "q", n_buckets)
    expected = tx.withColumn("q", F.ntile(4).over(Window.orderBy(*spark_order())))
    assert same_rows(got.select("id", "rc", "q"), expected.select("id", "rc", "q"))
    sizes = [r["count"] for r in got.groupBy("q").count().collect()]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("rows,n_buckets", [(3, None), (3, 2), (500, None), (500, 7), (0, None)])
def test_tiles_by_their_first_rows_match_ntile(tx, rows, n_buckets):
    some = tx.select("id", "customer", "rc").dropDuplicates(["id"]).orderBy("id").limit(rows).cache()
    order = [O.asc("rc", nulls_first=False), O.asc("customer"), O.asc("id")]
    got = some.select("id", O.tile_by_starts(some, order, 4, some.count(), n_buckets).alias("q"))
    expected = some.select("id", F.ntile(4).over(Window.orderBy(F.asc_nulls_last("rc"), F.asc_nulls_first("customer"), "id")).alias("q"))
    assert same_rows(got, expected)


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("n_buckets", [1, 6])
def test_ranks_match_window(tx, dense, n_buckets):
    got = O.ranks_by_value(tx, "rc", "rk", ["region"], dense, n_buckets)
    fn = F.dense_rank() if dense else F.rank()
    expected = tx.withColumn("rk", fn.over(Window.partitionBy("region").orderBy(F.desc_nulls_last("rc"))))
    assert same_rows(got.select("id", "region", "rc", "rk"), expected.select("id", "region", "rc", "rk"))


def test_tile_formula_gives_remainder_to_first_tiles(spark):
    for total in (1, 2, 3, 4, 5, 7, 10, 13, 29):
        for k in (1, 3, 4, 5, 10):
            df = spark.range(total).select(O.tile_of_position(F.col("id"), total, k).alias("t"))
            tiles = [r.t for r in df.collect()]
            q, r = divmod(total, k)
            expected = [t + 1 for t in range(k) for _ in range(q + (1 if t < r else 0))]
            assert tiles == expected


def test_repartitioned_input_changes_nothing(tx):
    a = O.running_totals(tx, ORDER, {"run": F.col("rc")}, ["region"], 5).select("id", "region", "rc", "run")
    b = O.running_totals(tx.repartition(17), ORDER, {"run": F.col("rc")}, ["region"], 5).select("id", "region", "rc", "run")
    assert same_rows(a, b)


def test_bucket_count_follows_session_setting(spark, tx):
    spark.conf.set(O.ROWS_PER_BUCKET_CONF, "1000")
    try:
        assert O.bucket_count_for(tx, 10_500) == 11
        assert O.bucket_count_for(tx, 10**12) == O.MAX_BUCKETS
    finally:
        spark.conf.unset(O.ROWS_PER_BUCKET_CONF)


def test_awkward_strings_and_times(spark):
    import datetime as dt

    # Made-up keys: quotes, backslashes, control characters, Unicode forms and nulls.
    names = ["O'Brien", "back\\slash", "tab\tname", "Überland", "Überland", None, "'", "\\", "a\\'b", "日本"]
    rows = [(names[i % len(names)], dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), i) for i in range(400)]
    df = spark.createDataFrame(rows, "name string, ts timestamp_ntz, n long")
    order = [O.asc("ts"), O.asc("n")]
    got = O.row_positions(df, order, "pos", ["name"], n_buckets=23)
    w = Window.partitionBy("name").orderBy("ts", "n")
    expected = df.withColumn("pos", F.row_number().over(w).cast("long"))
    assert same_rows(got.select("name", "n", "pos"), expected.select("name", "n", "pos"))


def test_source_is_read_once(spark, tx, scratch):
    """Rows of an input that counts its own readings: one per row, however many buckets."""
    seen = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    counted = tx.select("id", "transaction_id", "region", "rc").coalesce(2)
    spark.conf.set(O.ROWS_PER_BUCKET_CONF, "5000")
    try:
        source = counted.mapInArrow(counting, counted.schema)
        result = O.equal_count_tiles(source, ORDER, 4, "q")
        assert result.count() == tx.count() and seen.value == tx.count()
        O.running_totals(source, ORDER, {"run": F.col("rc")}, ["region"]).count()
        assert seen.value == 2 * tx.count()
    finally:
        spark.conf.unset(O.ROWS_PER_BUCKET_CONF)
