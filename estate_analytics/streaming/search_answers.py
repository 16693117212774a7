"""Continuous answers to logged searches over the fixed sale records.

Requests stream in (some late, some logged twice).  A streaming
de-duplication on ``request_id`` and a count per distinct search run in the
state store; each micro-batch sees the searches whose counts changed.  The
first time a search appears, its matches are looked up once in a positions
table partitioned by district (so the lookup reads only the districts asked
for) and written to the matches log; every change of a count is written to
the counts log.  Answers are the matches joined to the latest counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estate_analytics.functions.numerals import floor_label
from estate_analytics.operators.search import (
    POSITION,
    SEARCH_KEYS,
    counted_positions,
    match_searches,
    searchable_positions,
)
from estate_analytics.streaming.progress import read_log, write_batch_log

KEY_SCHEMA = "area_name string, building_type string, floors bigint"
COUNT_SCHEMA = f"{KEY_SCHEMA}, requests bigint"
MATCH_SCHEMA = f"{KEY_SCHEMA}, source_file string, line_no bigint, copies bigint"
POSITION_SCHEMA = (
    "source_file string, line_no bigint, total_floors string, building_state string, copies bigint, district string"
)


# The per-batch de-duplication runs in Python workers and needs only pandas;
# shipping it by value means workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _drop_local_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop_duplicates()


def layout(root: str) -> dict[str, str]:
    return {
        "positions": f"{root}/positions",
        "ready": f"{root}/counted",
        "counts": f"{root}/counts",
        "matches": f"{root}/matches",
        "checkpoint": f"{root}/checkpoint",
    }


def write_positions(rows: DataFrame, root: str) -> None:
    """Write the searchable positions once, partitioned by district.

    A row in the table ``counted`` follows when they are complete, so what a
    stopped write leaves behind is never taken for the whole table.
    """
    positions = counted_positions(searchable_positions(rows))
    positions = positions.select(*POSITION, "total_floors", "building_state", "copies", "district")
    (
        positions.hint("rebalance", "district")
        .write.mode("overwrite")
        .partitionBy("district")
        .parquet(layout(root)["positions"])
    )
    write_batch_log(rows.sparkSession.range(1), layout(root)["ready"], 0)


def _process(spark: SparkSession, paths: dict[str, str]):
    positions = spark.read.schema(POSITION_SCHEMA).parquet(paths["positions"])

    def process(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(*SEARCH_KEYS, "requests").persist()
        try:
            seen = read_log(spark, paths["counts"], COUNT_SCHEMA, before=batch_id).select(*SEARCH_KEYS)
            new = (
                updated.select(*SEARCH_KEYS)
                .join(seen, SEARCH_KEYS, "left_anti")
                .withColumn("label", floor_label("floors"))
                .filter(F.col("label").isNotNull())
            )
            write_batch_log(match_searches(new, positions), paths["matches"], batch_id)
            write_batch_log(updated, paths["counts"], batch_id)
        finally:
            updated.unpersist()

    return process


def start_search_answers(
    requests: DataFrame, rows: DataFrame, root: str, available_now: bool = False
) -> StreamingQuery:
    """Start answering a stream of search requests against ``rows`` below ``root``.

    Restarting with the same root resumes from the last committed batch.  The
    positions table is written on the first start only, or again if that was stopped.
    """
    spark = rows.sparkSession
    paths = layout(root)
    if read_log(spark, paths["ready"], "id long").isEmpty():
        write_positions(rows, root)
    # Streaming de-duplication has no map-side partial step, so copies of a
    # request (possibly a large share of the log) are collapsed within each
    # Arrow batch first; only the remainder is shuffled to the state store.
    local = requests.select(*SEARCH_KEYS, "request_id").mapInPandas(
        _drop_local_copies, f"{KEY_SCHEMA}, request_id bigint"
    )
    counts = (
        local.dropDuplicates(["request_id"])
        .groupBy(*SEARCH_KEYS)
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_process(spark, paths))
        .option("checkpointLocation", paths["checkpoint"])
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    """Current answers: one row per search and matched position, latest request count."""
    paths = layout(root)
    matches = read_log(spark, paths["matches"], MATCH_SCHEMA).drop("batch_id")
    counts = (
        read_log(spark, paths["counts"], COUNT_SCHEMA)
        .groupBy(*SEARCH_KEYS)
        .agg(F.max("requests").alias("requests"))
    )
    return matches.join(counts, SEARCH_KEYS).select(*SEARCH_KEYS, *POSITION, "copies", "requests")


def request_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int = 1
) -> DataFrame:
    """A stream of logged search requests from Parquet files landing in ``folder``."""
    schema = (
        "request_id bigint, requested_at timestamp_ntz, area_name string, "
        "building_type string, floors bigint"
    )
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )
