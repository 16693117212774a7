"""Quarantine of rows whose sale date is missing or cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.dates import roc_to_date
from estate_analytics.operators.prepare import drop_label_rows


def roc_date_problems(rows: DataFrame) -> DataFrame:
    """Data rows whose ``roc_date`` is NULL (``missing``) or does not convert (``invalid``).

    Label rows and rows without a district are not data rows and are skipped.
    The rows stay in the source table; this lists them for a quarantine.
    """
    data = drop_label_rows(rows)
    problems = data.filter(roc_to_date("roc_date").isNull())
    reason = F.when(F.col("roc_date").isNull(), F.lit("missing")).otherwise(F.lit("invalid"))
    return problems.select("source_file", "line_no", "roc_date", reason.alias("reason"))


def write_quarantine(problems: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the listed rows to a Parquet quarantine table and return it read back.

    With ``strict`` the run fails after writing when any row is listed.
    """
    problems.write.mode("overwrite").parquet(path)
    spark = SparkSession.getActiveSession() or problems.sparkSession
    written = spark.read.parquet(path)
    if strict and not written.isEmpty():
        raise ValueError(f"sale dates failed validation; see the quarantine table at {path}")
    return written
