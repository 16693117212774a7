"""Continuous ingest of season archives into the season and city store.

Archives arrive as a file stream of landed rows, in any order.  Each
micro-batch checks its archives, picks per (season, city_code) the newest
complete member of the batch, and compares it with the release already in
the store (a small log of winners).  Only strictly newer releases rewrite
their partitions, so a late older file or the same bytes landed again change
nothing, and the store always equals a batch ingest of everything landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estate_analytics.schema import STORE_COLUMNS, store_schema
from estate_analytics.sources import archives, store
from estate_analytics.streaming.progress import write_batch_log
from estate_analytics.workspace import materialize


def layout(root: str) -> dict[str, str]:
    """Folders below ``root``: the store, unreadable archives, progress."""
    return {
        "store": f"{root}/store",
        "unreadable": f"{root}/unreadable",
        "checkpoint": f"{root}/checkpoint",
    }


def _process(paths: dict[str, str]):
    def process(batch: DataFrame, batch_id: int) -> None:
        inventory = materialize(archives.archive_inventory(batch), "stream-inventory")
        write_batch_log(archives.unreadable_archives(inventory), paths["unreadable"], batch_id)
        newer = store.newer_releases(archives.latest_members(inventory), paths["store"])
        newer = materialize(newer, "stream-releases")
        if not newer.isEmpty():
            rows = archives.store_rows_of_members(batch, newer)
            store.write_store(rows, paths["store"], releases=newer)

    return process


def start_archive_ingest(landed: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    """Start the ingest of a stream of landed archive rows into the store below ``root``.

    Progress lives in ``<root>/checkpoint``; restarting with the same root
    resumes where the last committed batch ended.
    """
    paths = layout(root)
    writer = landed.writeStream.foreachBatch(_process(paths)).option("checkpointLocation", paths["checkpoint"])
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The store written by the stream, in store column order.

    Before any readable archive has landed the store is an empty table.
    """
    folder = layout(root)["store"]
    if store.current_releases(spark, folder) is None:
        return spark.createDataFrame([], store_schema()).select(*STORE_COLUMNS)
    return store.read_store(spark, folder, store_schema()).select(*STORE_COLUMNS)


def landed_archive_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int = 1
) -> DataFrame:
    """A stream of archive rows from Parquet files landing in ``folder``."""
    schema = "path string, modification_time timestamp_ntz, length bigint, content binary"
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def zip_file_stream(
    spark: SparkSession, folder: str, glob: str = "*.zip", files_per_batch: int = 10
) -> DataFrame:
    """A stream of archive rows from ZIP files landing in ``folder`` (and below).

    Rows carry ``path``, ``modification_time``, ``length`` and ``content`` as
    the batch readers do, so the same ingest runs on them.  Landed archives
    may keep old modification times (a late copy of an old release), so the
    file source's default one-week age limit, which would skip them, is lifted.
    """
    landed = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .load(folder)
    )
    return landed.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
