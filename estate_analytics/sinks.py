"""Writers of JSON Lines outputs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.workspace import materialize

# Output folder of each part of a split report.
PART_OUTPUTS = {1: "result-part1", 2: "result-part2"}


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one JSON text per line as UTF-8, replacing earlier output."""
    df.select(column).write.mode("overwrite").text(path)


def _holds_lines(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and has any line."""
    try:
        return not spark.read.text(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_parts(documents: DataFrame, root: str, outputs: dict[int, str] = PART_OUTPUTS) -> dict[int, str]:
    """Write each part's documents as JSON Lines to its own folder below ``root``.

    A part with no document writes no output; where an earlier run left some, it
    is replaced by an empty one.  The documents are one row per
    city (or city and year); they are written once to the shared folder so
    that finding the parts present and the writes do not recompute the
    report.  Returns the folders written, by part.
    """
    documents = materialize(documents, "report-documents")
    present = {r["part"] for r in documents.select("part").distinct().collect()}
    written = {}
    for part, name in outputs.items():
        target = f"{root.rstrip('/')}/{name}"
        if part not in present:
            if _holds_lines(documents.sparkSession, target):
                write_json_lines(documents.filter("false"), "document", target)
        else:
            write_json_lines(documents.filter(F.col("part") == part), "document", target)
            written[part] = target
    return written


def read_parts(spark: SparkSession, written: dict[int, str]) -> DataFrame:
    """The written documents back as (part, document) rows."""
    frames = [
        spark.read.text(path).select(F.lit(part).alias("part"), F.col("value").alias("document"))
        for part, path in sorted(written.items())
    ]
    if not frames:
        return spark.createDataFrame([], "part int, document string")
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
