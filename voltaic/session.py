"""Session-level helpers: reading a folder of tables and choosing shared output folders."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `name` from a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Checkpoints, stream sinks and intermediate tables go there, never to a machine-local
    temporary folder, so that a lost executor or a restarted driver can still find them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return os.path.join(shared_dir(spark), "voltaic", job, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared checkpoint folder (cutting its lineage), computing it once.

    The plan is cached first so that writing the checkpoint reads the cached rows instead
    of running the plan a second time; a lost executor later re-reads the checkpoint files.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
