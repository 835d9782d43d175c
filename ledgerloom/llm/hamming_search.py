"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments and indexed by each.  If two codes differ in d bits, some segment
of theirs differs in at most d / segments bits.  The search therefore looks up each query's
segments with no bit changed, then one, then two, and stops once the k-th verified distance is
so small that whatever wasn't looked up must be farther away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.workspace import stored


CODE_BITS = 64

#: Codes that one index entry is meant to hold, and at most holds; fuller ones have several entries.
_ENTRY_CODES, _MAX_ENTRY_CODES = 256, 4096


def sign_code(vector: Column) -> Column:
    """64 bits from the signs of a vector's components.

    Bit i is set when the components i, i + 64, i + 128, ... have a positive sum.  A null or
    empty vector, or one with a null component, has no code.
    """
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(CODE_BITS - 1)),
        lambda bit: F.when(
            F.aggregate(F.filter(vector, lambda _, i: i % CODE_BITS == bit), F.lit(0.0), lambda total, x: total + x) > 0,
            F.call_function("shiftleft", F.lit(1).cast("long"), bit),
        ).otherwise(F.lit(0).cast("long")),
    )
    whole = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull())
    return F.when(whole, F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit)))


def _segments(codes: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, so wide that an entry holds about ``_ENTRY_CODES`` codes."""
    width = min(max(8, round(math.log2(max(codes, 2) / _ENTRY_CODES))), CODE_BITS // 2)
    count = CODE_BITS // width
    edges = [round(k * CODE_BITS / count) for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:], strict=False)]


def _segment_values(code: Column, segments: list[tuple[int, int]]) -> Column:
    return F.array(*(F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << width) - 1)) for low, width in segments))


def nearest_codes(items: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items nearest to each query in Hamming distance: query_id, id, distance, rank.

    ``items`` and ``queries`` have id and code (64 bits as a long).  Equal distances are
    ordered by id.  Rows without id or code take no part; rows that repeat count once.  All
    items are indexed and the result is exact.  Fewer than ``k`` items are all returned.
    Every table here grows with the items or queries, so joins sort and merge both sides
    instead of gathering one of them on the driver.
    """
    items = items.select("id", "code").where("id is not null and code is not null").distinct()
    # Of equal codes only the k smallest ids can be among the nearest.
    by_code = Window.partitionBy("code").orderBy("id")
    useful = stored(items.withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= k).drop("place"), "search-codes")
    total = useful.count()
    segments = _segments(total)
    keyed = useful.select("id", "code", F.posexplode(_segment_values(F.col("code"), segments)).alias("segment", "value"))
    sizes = keyed.groupBy("segment", "value").agg(F.ceil(F.count("*") / _MAX_ENTRY_CODES).alias("entries"))
    entry = F.pmod(F.xxhash64("id"), F.col("entries"))
    index = stored(
        keyed.join(sizes.hint("merge"), ["segment", "value"]).groupBy("segment", "value", entry.alias("entry"))
        .agg(F.collect_list("id").alias("ids"), F.collect_list("code").alias("codes")),
        "search-index",
    )
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).where("query_id is not null and query is not null").distinct()
    asked = stored(asked, "search-queries")
    waiting = asked.select("query").distinct()
    found, finished = None, []

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, ids, distances = [], [], []
            rows = zip(batch.column("query").to_numpy(), batch.column("ids"), batch.column("codes"), strict=True)
            for query, entry_ids, entry_codes in rows:
                entry_ids, entry_codes = entry_ids.values.to_numpy(), entry_codes.values.to_numpy()
                apart = np.bitwise_count((entry_codes ^ query).view(np.uint64)).astype(np.int32)
                best = np.lexsort((entry_ids, apart))[:k]
                queries.append(np.full(len(best), query))
                ids.append(entry_ids[best])
                distances.append(apart[best])
            if queries:
                columns = [pa.array(np.concatenate(part)) for part in (queries, ids, distances)]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "distance"])

    for radius in range(max(width for _, width in segments) + 1):
        changes = [
            F.lit([sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)] or [-1]).cast("array<bigint>")
            for _, width in segments
        ]
        probes = (
            waiting.select("query", F.posexplode(F.arrays_zip(_segment_values(F.col("query"), segments).alias("value"), F.array(*changes).alias("changes"))).alias("segment", "probe"))
            .select("query", "segment", F.col("probe.value").alias("own"), F.explode("probe.changes").alias("change"))
            .where("change >= 0")
            .select("query", "segment", F.col("own").bitwiseXOR(F.col("change")).alias("value"))
        )
        new = probes.join(index.hint("merge"), ["segment", "value"]).select("query", "ids", "codes").mapInArrow(verified, "query bigint, id bigint, distance int")
        # A row without id keeps a query that has met fewer than k items.
        pool = new.unionByName(waiting.select("query", F.lit(None).cast("bigint").alias("id"), F.lit(CODE_BITS + 1).alias("distance")))
        pool = pool if found is None else pool.unionByName(found)
        own = Window.partitionBy("query")
        best = pool.distinct().withColumn("rank", F.row_number().over(own.orderBy("distance", "id"))).where(F.col("rank") <= k)
        # What no probe has met differs by more than the radius in every segment.
        sure = len(segments) * (radius + 1)
        farthest = F.max(F.when(F.col("id").isNotNull(), F.col("distance"))).over(own)
        done = (F.count("id").over(own) >= min(k, total)) & F.coalesce(farthest < sure, F.lit(False))
        best = stored(best.withColumn("done", done), "search-found")
        finished.append(best.where("done and id is not null").drop("done"))
        waiting = best.where("not done").select("query").distinct()
        found = best.where("not done and id is not null").select("query", "id", "distance")
        if waiting.isEmpty():
            break
    results = finished[0]
    for more in finished[1:]:
        results = results.unionByName(more)
    return asked.join(results.hint("merge"), "query").select("query_id", "id", "distance", "rank")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours, by sign codes, of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes = stored(vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")), "sign-codes")
    return nearest_codes(codes, codes.where("id % 50 = 0"), k=10).withColumnRenamed("query_id", "vec_id").withColumnRenamed("id", "neighbour_id")
