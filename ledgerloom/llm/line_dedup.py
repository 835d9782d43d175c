"""Dropping lines that repeat across documents, by ordered line hashes and keep bitmaps.

Lines are reduced to 128-bit hashes, placed by range and sorted by document and position.  One
pass over that order numbers the documents of each line and finds its first occurrence.  A line
is divided into parts by document, so that one that fills a third of the corpus is spread over
many tasks.  What comes back is one small bitmap per affected document, never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import SPACES, ascii_lower
from ledgerloom.plans.workspace import stored

_DOCUMENT = ["doc_id", "text_hash"]
_LINE = ["hash_a", "hash_b"]

#: Parts that the occurrences of a line are divided into.
PARTS = 256


def _documents(docs: DataFrame) -> DataFrame:
    """Id and text (null as empty) of every row; a row's identity is its id and its text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))


def keep_bitmaps(docs: DataFrame, min_documents: int = 2, min_length: int = 1, keep_first: bool = True) -> DataFrame:
    """Bitmaps of the lines to keep: doc_id, text_hash, bitmap.

    A line's key is the line without surrounding white space and with A-Z in lower case.
    A key of at least ``min_length`` characters that occurs in at least ``min_documents``
    documents loses its lines everywhere or, with ``keep_first``, everywhere but at its
    first occurrence by document id and position.

    ``bitmap`` lists (word, bits) for each run of 64 lines that loses any: bit i of word w
    is set when line 64 * w + i stays.  Runs without a loss, and documents without one, are
    left out.  Rows equal in id and text count as one document; a null id is an id.
    """
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    lines = (
        _documents(docs)
        .select(*_DOCUMENT, F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
        .select(*_DOCUMENT, "position", key.alias("key"))
        .where(F.char_length("key") >= max(min_length, 1))
        .select(F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"), *_DOCUMENT, "position")
    )
    in_order = Window.partitionBy(*_LINE, "part").orderBy(*_DOCUMENT, "position")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    document = F.struct(*_DOCUMENT)
    last = F.lead("position").over(in_order).isNull()
    placed = stored(
        stored(lines.withColumn("part", F.pmod(F.xxhash64(*_DOCUMENT), F.lit(PARTS)).cast("int")), "line-hashes")
        .repartitionByRange(*_LINE, "part")
        .withColumn("new_document", (~document.eqNullSafe(F.lag(document).over(in_order))).cast("int"))
        .select(
            *_LINE, "part", *_DOCUMENT, "position",
            F.when(last, F.sum("new_document").over(so_far)).alias("documents"),
            F.when(last, F.first(F.struct(*_DOCUMENT, "position")).over(so_far)).alias("first"),
        ),
        "line-order",
    )
    # The last row of each part tells its documents and first occurrence; a line has at most PARTS of them.
    whole_line = Window.partitionBy(*_LINE)
    repeated = (
        placed.where("documents is not null")
        .select(*_LINE, "part", F.sum("documents").over(whole_line).alias("documents"), F.min("first").over(whole_line).alias("first"))
        .where(F.col("documents") >= min_documents)
    )
    losses = placed.drop("documents", "first").join(repeated, [*_LINE, "part"])
    if keep_first:
        losses = losses.where(~F.struct(*_DOCUMENT, "position").eqNullSafe(F.col("first")))
    lost_bits = F.bit_or(F.expr("shiftleft(1L, position % 64)"))
    return (
        losses.groupBy(*_DOCUMENT, F.expr("position div 64").cast("int").alias("word"))
        .agg(F.bitwise_not(lost_bits).alias("bits"))
        .groupBy(*_DOCUMENT)
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("bitmap"))
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its lines cut by ``bitmaps``: doc_id, text, n_lines, n_dropped.

    Lines part at newlines; a null or empty text is one empty line.  Kept lines are joined
    by newlines again.  Other columns of ``docs`` are not read.
    """
    lost = F.expr(
        "flatten(transform(bitmap, w -> transform(filter(sequence(0, 63), b -> bit_get(w.bits, b) = 0),"
        " b -> w.word * 64 + b)))"
    )
    # The one-element array binds the split lines once instead of splitting again per line.
    kept = F.expr(
        "transform(array(split(text, '\\n', -1)), lines -> array_join(transform("
        "array_except(sequence(0, size(lines) - 1), lost), i -> lines[i]), '\\n'))[0]"
    )
    left, right = _documents(docs).alias("d"), bitmaps.alias("b")
    same = F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("d.text_hash") == F.col("b.text_hash"))
    return (
        left.join(right, same, "left")
        .select("d.doc_id", "d.text", lost.alias("lost"))
        .select(
            "doc_id",
            F.when(F.col("lost").isNull(), F.col("text")).otherwise(kept).alias("text"),
            (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
            F.when(F.col("lost").isNull(), 0).otherwise(F.size("lost")).cast("long").alias("n_dropped"),
        )
    )


def frequent_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share.

    Returns doc_id, n_lines, n_dropped and the SHA-256 of the remaining text.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = drop_lines(docs, keep_bitmaps(docs, min_documents=10, min_length=1, keep_first=False))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
