"""Parquet storage: partitioned writes, compaction, layout reports and verified read-back.

Writers rebalance rows before a partitioned write so that a hot partition value is
spread over several tasks instead of one, while ``compacted_write`` bounds the number
of files per folder exactly.  Readers take an optional schema.

Spark stores null, the empty text and its own marker for null in the same folder.  Writers
here therefore put a ``~`` before such texts (``folder_key``), and readers that know the
partition columns take it off again, so that text values come back exactly as written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.workspace import stored

SAVE_MODES = ("overwrite", "append", "ignore", "error")

#: What the names of folders for null-like texts end in, after any number of ``~``.
_NULL_LIKE = "(__HIVE_DEFAULT_PARTITION__)?"


def folder_key(text: Column) -> Column:
    """The folder name for a text value: ``~`` goes before texts that Spark would read as null."""
    return F.when(text.rlike(rf"\A~*{_NULL_LIKE}\z"), F.concat(F.lit("~"), text)).otherwise(text)


def folder_value(key: Column) -> Column:
    """The text value that ``folder_key`` turned into ``key``."""
    return F.when(key.rlike(rf"\A~+{_NULL_LIKE}\z"), F.substr(key, F.lit(2))).otherwise(key)


def with_partition_texts(df: DataFrame, partition_by: Sequence[str], convert: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``folder_key`` or ``folder_value`` applied to its text partition columns."""
    texts = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: convert(F.col(c)) for c in texts}) if texts else df


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    max_rows_per_file: int | None = None,
) -> None:
    """Write ``df`` as Parquet, optionally in ``key=value`` folders.

    Partitioned writes go through a ``rebalance`` hint on the partition columns:
    adaptive execution splits oversized partitions, so a value holding a third of the
    rows is written by many tasks, and coalesces small ones to avoid tiny files.
    """
    data = with_partition_texts(df, partition_by, folder_key)
    data = data.hint("rebalance", *partition_by) if partition_by else data
    writer = data.write.mode(mode)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def compacted_write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_rows_per_file: int = 1_000_000,
    mode: str = "overwrite",
) -> None:
    """Write partitioned Parquet with at most ``ceil(n / max_rows_per_file)`` files per folder.

    The rows are stored once and then counted per partition value and stored file.  From the
    counts follows which chunk of at most ``max_rows_per_file`` rows each row belongs to, so a
    folder with n rows receives ceil(n / max) chunks, each one file.  Every chunk goes to one
    writer task, the only time that whole rows are shuffled.  Rows stay near those that they
    came with.
    """
    keys, most = list(partition_by), int(max_rows_per_file)
    rows = stored(with_partition_texts(df, keys, folder_key), "uncompacted-rows")
    piece = F.struct(*keys, F.col("_metadata.file_path").alias("file")).alias("__ll_piece")
    counts = rows.select(piece).groupBy("__ll_piece").agg(F.count(F.lit(1)).alias("__ll_n"))
    own = Window.partitionBy(*[F.col(f"__ll_piece.{k}") for k in keys]).orderBy("__ll_piece.file")
    pieces = stored(counts.withColumn("__ll_before", F.sum("__ll_n").over(own) - F.col("__ll_n")), "compacted-pieces")
    ends = F.col("__ll_before") + F.col("__ll_n")
    first, last = (F.call_function("div", position, F.lit(most)) for position in (F.col("__ll_before"), ends - 1))
    n_chunks = pieces.agg(F.sum(last - first + F.when(F.col("__ll_before") % most == 0, 1).otherwise(0))).first()[0] or 1
    # Chunks that start inside a piece: the numbers of their first rows in the stored file.
    cut = pieces.where(last > first).select("__ll_piece", "__ll_before")
    by_row = Window.partitionBy("__ll_piece").orderBy("__ll_row")
    starts = (
        rows.select(piece, F.col("_metadata.row_index").alias("__ll_row")).join(cut, "__ll_piece")
        .withColumn("__ll_pos", F.col("__ll_before") + F.row_number().over(by_row) - 1)
        .where((F.col("__ll_pos") % most == 0) & (F.col("__ll_pos") > F.col("__ll_before")))
        .groupBy("__ll_piece").agg(F.collect_list("__ll_row").alias("__ll_starts"))
    )
    chunks = stored(pieces.join(starts, "__ll_piece", "left").select("__ll_piece", first.alias("__ll_first"), "__ll_starts"), "compacted-chunks")
    passed = F.size(F.filter(F.coalesce("__ll_starts", F.array().cast("array<bigint>")), lambda start: start <= F.col("__ll_row")))
    placed = rows.select("*", piece, F.col("_metadata.row_index").alias("__ll_row")).join(chunks, "__ll_piece")
    spread = placed.select(*rows.columns, (F.col("__ll_first") + passed).alias("__ll_chunk")).repartition(n_chunks, *keys, "__ll_chunk")
    spread.drop("__ll_chunk").write.mode(mode).option("maxRecordsPerFile", most).partitionBy(*keys).parquet(path)


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read Parquet, optionally under a declared schema and in a chosen column order.

    ``partition_by`` names the columns it was partitioned by, to restore their texts.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = with_partition_texts(reader.parquet(path), partition_by, folder_value)
    return df.select(*columns) if columns is not None else df


def pruned_read(
    spark: SparkSession,
    path: str,
    partition_column: str,
    values: Sequence[str],
    columns: Sequence[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows whose partition value equals one of ``values``, with only ``columns``.

    The filter is on the partition column alone, so Spark lists and opens only the
    matching ``key=value`` folders (``PartitionFilters`` in the plan), and the
    projection reaches the Parquet scan (``ReadSchema``).
    """
    df = read_parquet(spark, path, schema)
    wanted = df.where(F.col(partition_column).isin(*[folder_key(F.lit(v)) for v in values]))
    return with_partition_texts(wanted, [partition_column], folder_value).select(partition_column, *columns)


def partition_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Per partition folder of a stored dataset: rows, data files and bytes.

    Reads only the hidden ``_metadata`` file columns and the partition columns: one
    aggregation per file, then one per folder.
    """
    keys = list(partition_by)
    per_file = df.select(
        *keys, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).groupBy(*keys, "file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size"))
    per_folder = per_file.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("file_size").alias("bytes"),
    )
    return with_partition_texts(per_folder, keys, folder_value)


def folder_file_counts(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Per partition folder: rows and data files (``partition_layout`` without bytes)."""
    return partition_layout(df, partition_by).drop("bytes")


def schemas_match(written: T.StructType, read_back: T.StructType, partition_by: Sequence[str] = ()) -> bool:
    """Same column names (order ignored) and types; partition columns by name only."""
    w = {f.name: f.dataType for f in written.fields}
    r = {f.name: f.dataType for f in read_back.fields}
    if set(w) != set(r):
        return False
    return all(name in partition_by or w[name] == r[name] for name in w)


def roundtrip_report(
    spark: SparkSession,
    written: DataFrame,
    copies: dict[str, tuple[str, Sequence[str]]],
    original_count: int | None = None,
) -> DataFrame:
    """One row per stored copy: written and read-back counts, schema match, pass.

    ``copies`` maps a layout name to (path, partition columns).  Copies are read back
    without a declared schema, as a consumer would.
    """
    n = written.count() if original_count is None else original_count
    rows = []
    for layout, (path, keys) in copies.items():
        back = spark.read.parquet(path)
        count = back.count()
        match = schemas_match(written.schema, back.schema, keys)
        rows.append((layout, n, count, match, bool(match and count == n)))
    schema = "layout string, original_count bigint, readback_count bigint, schema_match boolean, passed boolean"
    return spark.createDataFrame(rows, schema)
