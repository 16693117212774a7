"""Landed files read from storage: city CSV files and season ZIP archives.

Both readers produce the same rows as the landed tables, so every job runs on
files straight from a landing folder.  A CSV file is read whole (one row per
file) and parsed by header name; Spark's own multi-file CSV scan would bind
columns by position and silently swap them where headers drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of ``path``, ``modification_time`` and ``content`` (the whole UTF-8 text), one per file.

    A file is one task; many files spread over the cluster.
    """
    files = spark.read.text(paths, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("value").alias("content"),
    )


def read_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of ``path``, ``modification_time``, ``length`` and ``content`` (bytes), one per archive.

    ``spark.sql.sources.binaryFile.maxLength`` bounds the size of one archive.
    """
    files = spark.read.format("binaryFile").load(paths)
    return files.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
