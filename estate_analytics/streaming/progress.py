"""Per-batch logs that make foreachBatch writes idempotent.

Each micro-batch writes its log entries under ``batch_id=<N>`` with overwrite,
so a batch replayed after a restart replaces its own entries instead of adding
to them.  Readers of the log look only at batches before the current one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch_log(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_log(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Entries of all batches (before ``before`` when given); empty when none yet."""
    try:
        log = spark.read.schema(f"{schema}, batch_id bigint").parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    return log
