"""Parquet storage guarantees and the uploaded-feed parser."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.operators import features, storage, versions
from ledgerloom.plans import jobs, transactions
from ledgerloom.plans.workspace import stored
from ledgerloom.sources.schemas import FEED_LINE_SCHEMA
from tests.rows import SAMPLE_SALES, raw_rows, tx_rows

# Rows and lines below are made up for the tests.


def test_write_modes(spark, scratch):
    tx = tx_rows(spark, SAMPLE_SALES)
    for mode, expected in [("overwrite", 10), ("append", 20), ("ignore", 10)]:
        path = os.path.join(scratch, mode)
        storage.write_parquet(tx, path, mode="error")
        storage.write_parquet(tx, path, mode=mode)
        assert spark.read.parquet(path).count() == expected
    path = os.path.join(scratch, "error")
    storage.write_parquet(tx, path, mode="error")
    with pytest.raises(AnalysisException):
        storage.write_parquet(tx, path, mode="error")
    assert spark.read.parquet(path).count() == 10


def test_partition_values_survive_round_trip(spark, scratch):
    values = ["North", " East", "Central\t", None, "007", "north", "NORTH ", "Überland", "Überland"]
    rows = [(i, f"T{i}", "C", v, "Food", 1.0, 1, "2024-01-01 10:00:00", "cash") for i, v in enumerate(values)]
    feats = jobs.publish_features(spark, tx_rows(spark, rows), scratch)

    def ordered(vs):
        return sorted(vs, key=lambda v: (v is None, v or ""))

    assert ordered([r.region for r in feats.collect()]) == ordered(values)
    report = jobs.feature_roundtrip(spark, scratch, features.transaction_features(tx_rows(spark, rows))).collect()
    assert {r.layout: r.passed for r in report} == {"region": True, "month": True, "flat": True}


def test_pruned_read_touches_only_matching_folders(spark, scratch):
    rows = [(i, f"T{i}", "C", r, "Food", 1.0, 1, "2024-01-01 10:00:00", "cash") for i, r in enumerate(["North", "South", "North ", "Überland"])]
    jobs.publish_features(spark, tx_rows(spark, rows), scratch, verify=False)
    df = storage.pruned_read(spark, versions.current(spark, jobs.features_path(scratch, "region")), "region", ["North", "Überland"], ["transaction_id", "month"], jobs.FEATURE_SCHEMA)
    assert sorted(r.transaction_id for r in df.collect()) == ["T0", "T3"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "region" in partition_filters and "IN (North,Überland)" in partition_filters
    assert "ReadSchema: struct<transaction_id:string,month:int>" in plan


def test_compacted_write_shuffles_whole_rows_once(spark, scratch, monkeypatch):
    # Made-up rows; they come in several stored files, and chunks start inside of them.
    kept = []
    monkeypatch.setattr(storage, "stored", lambda df, purpose: kept.append(purpose) or stored(df, purpose))
    rows = spark.range(0, 1000, 1, 3).selectExpr("id", "if(id % 10 < 7, 'hot', if(id % 10 = 7, null, 'cold')) as region", "id % 2 as same")
    storage.compacted_write(rows, f"{scratch}/table", ["region"], max_rows_per_file=100)
    back = spark.read.parquet(f"{scratch}/table")
    files = back.groupBy("region", F.input_file_name()).count().collect()
    assert sorted((r.region or "", r["count"]) for r in files) == [("", 100), ("cold", 100), ("cold", 100), *[("hot", 100)] * 7]
    assert back.select(rows.columns).exceptAll(rows).isEmpty() and kept.count("uncompacted-rows") == 1


def test_compacted_write_bounds_files(spark, scratch):
    tx = tx_rows(spark, [(i, f"T{i}", "C", ["A", "B", "C"][i % 3] if i % 7 else "A", "Food", 1.0, 1, "2024-01-01 10:00:00", "cash") for i in range(200)])
    path = os.path.join(scratch, "compact")
    storage.compacted_write(tx, path, ["region"], max_rows_per_file=25)
    back = spark.read.parquet(path)
    assert back.count() == 200
    layout = storage.folder_file_counts(back, ["region"]).collect()
    for r in layout:
        assert r.file_count <= math.ceil(r.row_count / 25) + 1
    per_file = back.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    assert per_file <= 25


def test_partition_layout_counts_rows_per_folder(spark, scratch):
    tx = tx_rows(spark, SAMPLE_SALES)
    storage.write_parquet(tx, scratch + "/by_region", ["region"])
    layout = {r.region: (r.row_count, r.file_count) for r in storage.partition_layout(spark.read.parquet(scratch + "/by_region"), ["region"]).collect()}
    assert {k: v[0] for k, v in layout.items()} == {"Coast": 4, "Delta": 3, "Hills": 3}
    assert all(v[1] >= 1 for v in layout.values())


def _lines(spark, rows):
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


HEADER = "id,transaction_id,customer,region,category,unit_price,quantity,timestamp,payment_method"


def test_feed_append_is_exactly_once_across_reruns_and_crashes(spark, scratch):
    jobs.ingest_transactions(spark, raw_rows(spark, SAMPLE_SALES), scratch)
    a = "uploads/store-001/2024-01-01/batch-0000001.csv"
    b = "uploads/store-002/2024-01-01/batch-0000002.csv"
    first = _lines(spark, [(a, 1, HEADER), (a, 2, "100,T100,CU1,North,Food,1.00,1,2024-01-01 10:00:00,cash")])
    assert jobs.append_feed_files(spark, first, scratch) is not None
    assert jobs.append_feed_files(spark, first, scratch) is None
    # A run that stopped after writing its batch but before recording it stays invisible.
    both = first.unionByName(_lines(spark, [(b, 1, HEADER), (b, 2, "200,T200,CU2,South,Food,2.00,2,2024-01-02 10:00:00,cash")]))
    orphan = jobs.accepted_records(_lines(spark, [(b, 2, "200,T200,CU2,South,Food,2.00,2,2024-01-02 10:00:00,cash")]))
    orphan.withColumn("source_file", F.lit(b)).write.parquet(f"{jobs.transactions_path(scratch)}/appended/batch=crashed")
    assert jobs.read_transactions(spark, scratch).count() == 11
    jobs.append_feed_files(spark, both, scratch)
    table = jobs.read_transactions(spark, scratch)
    assert table.count() == 12
    assert sorted(r.source_file for r in table.where("source_file is not null").collect()) == [a, b]
    assert table.where("id = 200").first().revenue == 4.0


def test_round_trip_check_sees_missing_rows_in_every_copy(spark, scratch):
    tx = tx_rows(spark, SAMPLE_SALES)
    for layout in jobs.FEATURE_LAYOUTS:
        jobs.publish_features(spark, tx, scratch)
        some = jobs.read_features(spark, scratch, layout).limit(4).collect()
        short = spark.createDataFrame(some, jobs.read_features(spark, scratch, layout).schema)
        versions.publish(short, jobs.features_path(scratch, layout), jobs.FEATURE_LAYOUTS[layout])
        report = jobs.feature_roundtrip(spark, scratch, features.transaction_features(tx)).collect()
        assert {r.layout: r.passed for r in report} == {name: name != layout for name in jobs.FEATURE_LAYOUTS}
    jobs.publish_features(spark, tx, scratch)
    assert jobs.read_features(spark, scratch, "flat").count() == 10


def test_null_like_texts_survive_partition_folders(spark, scratch):
    texts = ["", None, "~", "~~", "North", "~North", "__HIVE_DEFAULT_PARTITION__", "~__HIVE_DEFAULT_PARTITION__"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, region string")
    storage.write_parquet(df, f"{scratch}/plain", ["region"])
    storage.compacted_write(df, f"{scratch}/compacted", ["region"], 10)
    for name in ("plain", "compacted"):
        back = storage.read_parquet(spark, f"{scratch}/{name}", df.schema, ["n", "region"], ["region"])
        assert sorted(map(tuple, back.collect())) == list(enumerate(texts))
    assert [r.n for r in storage.pruned_read(spark, f"{scratch}/plain", "region", [""], ["n"], df.schema).collect()] == [0]
    layout = storage.partition_layout(spark.read.schema(df.schema).parquet(f"{scratch}/plain"), ["region"])
    assert {r.region for r in layout.collect()} == set(texts)


def test_compaction_spreads_rows_that_agree_in_their_first_columns(spark, scratch):
    df = spark.range(1000).selectExpr("'x' as a", "'x' as b", "'x' as c", "id", "'North' as region")
    storage.compacted_write(df, f"{scratch}/rows", ["region"], 300)
    files = spark.read.parquet(f"{scratch}/rows").groupBy("_metadata.file_path").count().collect()
    assert len(files) <= 4 and sum(r["count"] for r in files) == 1000 and max(r["count"] for r in files) <= 300


def test_results_stay_readable_after_a_rerun(spark, small_dir):
    first = transactions.transaction_ingest(spark, small_dir)
    ids = sorted(r.id for r in first.select("id").collect())
    transactions.quarantined_transactions(spark, small_dir)
    assert sorted(r.id for r in first.select("id").collect()) == ids


def test_only_complete_versions_are_read_and_earlier_ones_return(spark, scratch):
    table = f"{scratch}/numbers"
    assert versions.current_or_none(spark, table) is None
    one = versions.publish(spark.range(1), table)
    reader = spark.read.parquet(versions.current(spark, table))
    two = versions.publish(spark.range(2), table)
    spark.range(3).write.parquet(versions.new_run(table))  # a run that stopped before it was made current
    assert (versions.current(spark, table), versions.published(spark, table)) == (two, [one, two])
    assert reader.count() == 1
    versions.make_current(spark, one)
    assert (versions.current(spark, table), versions.published(spark, table)) == (one, [one, two])


def test_merging_again_or_in_another_order_changes_nothing(spark, scratch):
    a, b = (f"uploads/store-00{n}/2024-01-01/batch-000000{n}.csv" for n in (1, 2))
    known = SAMPLE_SALES[0][1]
    files = {
        a: _lines(spark, [(a, 1, HEADER), (a, 2, f"900,{known},CU1,North,Food,1.00,,2024-01-01 10:00:00,cash"), (a, 3, "901,,CU1,North,Food,1.00,1,,cash")]),
        b: _lines(spark, [(b, 1, HEADER), (b, 2, f"900,{known},CU2,North,Food,2.00,1,2024-01-01 10:00:00,cash"), (b, 3, "7,NEW,CU3,,,,,,")]),
    }
    results = []
    for place, order in enumerate([(a, b), (b, a, b)]):
        root = f"{scratch}/{place}"
        jobs.merge_transactions(spark, tx_rows(spark, SAMPLE_SALES), root)
        merged = [jobs.merge_feed_files(spark, files[name], root) for name in order]
        assert merged == [True, True, False][: len(order)]
        jobs.merge_transactions(spark, tx_rows(spark, SAMPLE_SALES), root)
        results.append({r.transaction_id: r for r in jobs.read_current_transactions(spark, root).collect()})
    assert results[0] == results[1] and len(results[0]) == 11
    assert (results[0][known].customer, results[0][known].source_file, results[0]["NEW"].revenue) == ("CU2", b, None)


def test_merging_shuffles_new_records_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_BUCKET", 4)
    sales = tx_rows(spark, SAMPLE_SALES)
    jobs.merge_transactions(spark, sales, scratch)
    stored = versions.current(spark, f"{scratch}/current_transactions")
    delivered = sales.limit(2).withColumns({"source_file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")})
    chosen, buckets = jobs._deciding_records(spark, delivered.localCheckpoint(), stored)
    assert (buckets, chosen.count()) == (3, len(SAMPLE_SALES))
    assert chosen._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
