"""Stored tables that keep every version readable.

A table is a folder.  Each write goes to a new run folder inside it, and only when that is
complete does an empty marker file, ``_current/<number>.<run>``, name it as current; the
highest number counts.  Readers of an earlier version are therefore never disturbed, a write
that stops halfway is never seen, and an earlier version becomes current again with one more
marker.  Nothing is deleted here; old run folders can be removed once no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import storage

_MARKERS = "_current"


def _path(spark: SparkSession, *parts: str):
    """A path of the store that ``parts`` lie in, with its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path("/".join(parts))
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _markers(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    folder, fs = _path(spark, table, _MARKERS)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted((int(number), run) for number, run in (name.split(".", 1) for name in names))


def new_run(table: str) -> str:
    """A folder for the next version's files; nobody reads it before ``make_current``."""
    return f"{table}/run-{uuid.uuid4().hex}"


def make_current(spark: SparkSession, run: str) -> None:
    """Let readers of the table get the complete version in folder ``run``, a new or an earlier one."""
    table, name = run.rsplit("/", 1)
    number = max((n for n, _ in _markers(spark, table)), default=0) + 1
    marker, fs = _path(spark, table, _MARKERS, f"{number:09d}.{name}")
    fs.create(marker, False).close()


def publish(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of ``table`` and make it current; its folder."""
    run = new_run(table)
    storage.write_parquet(df, run, partition_by, mode="error")
    make_current(df.sparkSession, run)
    return run


def published(spark: SparkSession, table: str) -> list[str]:
    """The folders of all versions, in the order in which they were first current."""
    return list(dict.fromkeys(f"{table}/{run}" for _, run in _markers(spark, table)))


def current_or_none(spark: SparkSession, table: str) -> str | None:
    """The folder of the current version, or None before the first."""
    markers = _markers(spark, table)
    return f"{table}/{markers[-1][1]}" if markers else None


def current(spark: SparkSession, table: str) -> str:
    """The folder of the current version; an error if nothing was published."""
    run = current_or_none(spark, table)
    if run is None:
        raise FileNotFoundError(f"no version of {table} has been published")
    return run
