"""Document lengths from flat token streams that have no index.

A token file is nothing but ids; documents end at a separator id.  Blocks of the file are
searched for separators independently.  A document may span many blocks, so a prefix scan over
the blocks' summaries tells each where the document that it starts in began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.workspace import stored


#: Ids in a block of a token file, and blocks whose summaries are scanned together.
BLOCK_IDS = 1 << 18
_GROUP = 1024


def read_token_files(spark: SparkSession, path: str, id_bytes: int = 2) -> DataFrame:
    """Blocks of all flat token files below ``path``: file, block, ids (bytes).

    A file is read as a whole before it is cut, so it must be smaller than 2 GB.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = BLOCK_IDS * id_bytes
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data = content.as_buffer()
                for block, start in enumerate(range(0, data.size, step)):
                    part = data.slice(start, min(step, data.size - start)).to_pybytes()
                    yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([block], pa.int64()), pa.array([part])], names=["file", "block", "ids"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(cut, "file string, block bigint, ids binary")


def count_tokens(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """The length of every document: file, document, start, n_tokens.

    ``blocks`` has file, block (ascending in the file, gaps allowed) and ids, little-endian
    unsigned integers of ``id_bytes`` bytes; null and empty blocks hold none.  ``document``
    counts from 0 in each file, ``start`` is the place of its first id, and ``n_tokens``
    leaves out the separator.  Ids after a file's last separator are a document too.  Blocks
    of one number in one file are not allowed to differ; repeated rows count once.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends = [], []
            for content in batch.column("ids"):
                ids = np.frombuffer(content.as_buffer(), f"<u{id_bytes}") if content.is_valid else np.empty(0)
                lengths.append(len(ids))
                ends.append(np.flatnonzero(ids == separator))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(lengths, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                names=["file", "block", "length", "ends"],
            )

    found = stored(blocks.select("file", "block", "ids").mapInArrow(scanned, "file string, block bigint, length bigint, ends array<bigint>"), "separators")
    found = found.dropDuplicates(["file", "block"]).withColumn("file", F.coalesce("file", F.lit(""))).withColumn("group", F.expr(f"block div {_GROUP}"))
    before = Window.partitionBy("file", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = Window.partitionBy("file").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(total: str, window) -> F.Column:
        return F.coalesce(F.sum(total).over(window), F.lit(0))

    # Within a group: ids and separators before each block, and where the last separator was.
    local = (
        found.withColumn("offset", so_far("length", before))
        .withColumn("document", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("last", F.col("offset") + F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1))
        .withColumn("open", F.max("last").over(before))
    )
    groups = (
        local.groupBy("file", "group")
        .agg(F.sum("length").alias("length"), F.sum(F.size("ends")).alias("separators"), F.max("last").alias("last"))
        .withColumn("group_offset", so_far("length", groups_before))
        .withColumn("group_document", so_far("separators", groups_before))
        .withColumn("last", F.col("last") + F.col("group_offset"))
        .withColumn("group_open", F.max("last").over(groups_before))
    )
    placed = local.join(groups.select("file", "group", "group_offset", "group_document", "group_open"), ["file", "group"]).select(
        "file", "ends", (F.col("offset") + F.col("group_offset")).alias("offset"), (F.col("document") + F.col("group_document")).alias("document"),
        (F.coalesce(F.col("open") + F.col("group_offset"), "group_open", F.lit(-1)) + 1).alias("open"),
    )
    ended = placed.select("file", "offset", "document", "open", "ends", F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("document") + F.col("i")).alias("document"),
        F.when(F.col("i") == 0, F.col("open")).otherwise(F.col("offset") + F.expr("get(ends, i - 1)") + 1).alias("start"),
        (F.col("offset") + F.col("end")).alias("end"),
    )
    rest = groups.groupBy("file").agg(
        F.sum("separators").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.sum("length").alias("end")
    ).where("end > start")
    return ended.unionByName(rest).select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
