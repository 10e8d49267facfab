"""Shared scratch space for jobs.

Jobs that write side datasets, streaming checkpoints or lineage cuts need a folder that every
executor can reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``; this
module reads it from the session and never invents a machine-local path on a cluster. Only in
local mode, when nothing is configured, does it create a fresh temporary folder and register it
as the session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, the shared folder for intermediate data."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casemetrics-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared directory."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan that reads it.

    Used by iterative algorithms so that each round starts from stored data instead of
    replaying every earlier round when an executor is lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
