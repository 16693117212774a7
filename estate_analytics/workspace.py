"""Shared storage locations and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in the session.

    Intermediate tables and streaming progress go below it, so they survive the
    loss of an executor and are visible to every node.  In local mode, where
    every executor shares the machine, an unset folder is replaced by a new
    temporary one; on a cluster an unset folder is an error.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    found = context.getCheckpointDir() if context is not None else None
    found = found or spark.conf.get("spark.checkpoint.dir", None)
    if not found and context is not None and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        found = context.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running this job"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/estate-runs/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows``.

    Beyond the bound the frame is returned unmarked, so Spark falls back to a
    shuffle join (with adaptive skew splitting) instead of shipping an
    unbounded table to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_by_path(files: DataFrame) -> DataFrame:
    """Deal whole files over ``spark.sql.shuffle.partitions`` tasks by their ``path``.

    One Parquet row group is one task however many files it holds.  Opening or
    parsing a file costs far more than moving its bytes once.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet table in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing, say, every archive's decompression) and, unlike an unpersisted
    ``checkpoint()``, computes the plan only once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
