"""Cutting long lineages with reliable checkpoints in the cluster's shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, registered with the context.

    ``spark.checkpoint.dir`` names it on a cluster.  A local session without the
    setting gets a private temporary folder; a cluster session without it gets None.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        return None
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="ledgerloom-")
    sc.setCheckpointDir(_LOCAL_DIRS[key])
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the copy.

    Reused intermediate tables are then computed once, and a lost executor costs a
    re-read instead of a recomputation of the whole lineage.  Without a checkpoint
    folder the frame is returned unchanged (still correct, recomputed on reuse).
    """
    if ensure_checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)
