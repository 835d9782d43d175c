"""Where jobs store their datasets: under the cluster's shared checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach; jobs
store their tables below it.  A local session without the setting gets a fresh private
folder, registered as its checkpoint folder, so tests need no configuration.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.checkpointing import ensure_checkpoint_dir


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored datasets and checkpoints of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        ensure_checkpoint_dir(spark)
        return configured.rstrip("/")
    folder = ensure_checkpoint_dir(spark)
    if folder is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return folder.rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Stable folder for the datasets derived from ``data_dir``; reruns add versions."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/datasets/{digest}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of ``purpose``."""
    return f"{work_root(spark)}/runs/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    A lost executor then costs a re-read, later steps see exactly the rows that were
    written, and Spark knows the table's size in bytes.
    """
    path = f"{fresh_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
