"""The season and city store: Parquet partitioned by season and city code.

Stores built from releases (archives or downloaded files) write the rows of each
run to a place of their own, ``season=/city_code=/release=``, and then publish
them by adding entries to a hidden ``_releases`` log beside the data.  Reads keep
only each partition's latest published release.  So a stop between any two writes
leaves the old release readable, and a newer release without data rows still
replaces the older one.  Replaced and unpublished releases stay in their folders,
which are never read, until whoever runs the store removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from estate_analytics.workspace import broadcast_if_small

PARTITIONS = ("season", "city_code")
RELEASES = "_releases"
# Holds one row once a store without releases has been written whole.
COMPLETE = "_complete"
RELEASE_SCHEMA = (
    "path string, season string, city_code string, modification_time timestamp_ntz, release string"
)
# At most one release per (season, city_code) partition.
MAX_BROADCAST_RELEASES = 1_000_000


def write_store(
    rows: DataFrame,
    root: str,
    partitions: tuple[str, ...] = PARTITIONS,
    releases: DataFrame | None = None,
) -> None:
    """Write ``rows`` below ``root`` partitioned by season and city code.

    A rerun replaces only the partitions it brings.  Without ``releases`` those
    are the partitions present in ``rows`` (dynamic partition overwrite); Spark
    stages the files and swaps each partition in at commit.  The rebalance lets
    adaptive execution split a hot partition over several writers and merge
    small ones, instead of one task per partition.

    ``releases`` (``path``, season, city_code and, if known,
    ``modification_time``: the release each partition now holds) are published
    once all rows are written.
    """
    spread = rows.hint("rebalance", *partitions)
    if releases is None:
        writer = spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partitions).parquet(root)
        rows.sparkSession.range(1).coalesce(1).write.mode("overwrite").parquet(f"{root}/{COMPLETE}")
        return
    # Later runs have greater names, so the greatest published name is the current one.
    release = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    spread.withColumn("release", F.lit(release)).write.mode("append").partitionBy(*partitions, "release").parquet(root)
    publish(releases, root, release)


def publish(releases: DataFrame, root: str, release: str) -> None:
    """Make the rows written under ``release`` the current ones of their partitions."""
    modified = F.col("modification_time") if "modification_time" in releases.columns else F.lit(None)
    entries = releases.select(
        "path",
        *PARTITIONS,
        modified.cast("timestamp_ntz").alias("modification_time"),
        F.lit(release).alias("release"),
    )
    entries.coalesce(1).write.mode("append").parquet(f"{root}/{RELEASES}")


def current_releases(spark: SparkSession, root: str) -> DataFrame | None:
    """The published release of each partition, or None for a store without releases."""
    try:
        log = spark.read.schema(RELEASE_SCHEMA).parquet(f"{root}/{RELEASES}")
    except AnalysisException:
        return None
    latest = F.max_by(F.struct("path", "modification_time", "release"), "release")
    return log.groupBy(*PARTITIONS).agg(latest.alias("_latest")).select(*PARTITIONS, "_latest.*")


def newer_releases(releases: DataFrame, root: str) -> DataFrame:
    """Those of ``releases`` that are newer than what the store holds.

    Releases are ordered by ``modification_time``, then ``path``.
    """
    held = current_releases(releases.sparkSession, root)
    if held is None:
        return releases
    order = ("modification_time", "path")
    held = held.select(*[F.col(key).alias(f"_{key}") for key in PARTITIONS], F.struct(*order).alias("_held"))
    same = [releases[key].eqNullSafe(held[f"_{key}"]) for key in PARTITIONS]
    stamp = F.col("modification_time").cast("timestamp_ntz").alias("modification_time")
    newer = F.col("_held").isNull() | (F.struct(stamp, "path") > F.col("_held"))
    return releases.join(held, same, "left").filter(newer).select(*releases.columns)


def exists(spark: SparkSession, root: str) -> bool:
    """Whether a finished write without releases has left a store at ``root``."""
    try:
        return not spark.read.schema("id bigint").parquet(f"{root}/{COMPLETE}").isEmpty()
    except AnalysisException:
        return False


def read_store(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The whole store with its partition columns typed as in ``schema``.

    Where releases are kept, only rows of each partition's current release.
    """
    releases = current_releases(spark, root)
    if releases is None:
        return spark.read.schema(schema).parquet(root)
    with_release = StructType([*schema.fields, StructField("release", StringType())])
    return keep_releases(spark.read.schema(with_release).parquet(root), releases).drop("release")


def keep_releases(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """Rows that belong to one of ``releases``; NULL keys match NULL."""
    keys = (*PARTITIONS, "path", "release")
    current = broadcast_if_small(releases.select(*keys), MAX_BROADCAST_RELEASES)
    return rows.join(current, [rows[key].eqNullSafe(current[key]) for key in keys], "left_semi")


def read_slice(
    spark: SparkSession,
    root: str,
    schema: StructType,
    seasons: list[str],
    city_codes: list[str],
) -> DataFrame:
    """Rows of the chosen seasons and city codes; other partitions are not read."""
    table = read_store(spark, root, schema)
    return table.filter(F.col("season").isin(seasons) & F.col("city_code").isin(city_codes))


def store_schema(rows: DataFrame, partitions: tuple[str, ...] = PARTITIONS) -> StructType:
    """Schema of the store written from ``rows``: partition columns last."""
    fields = [f for f in rows.schema.fields if f.name not in partitions]
    fields += [rows.schema[p] for p in partitions]
    return StructType(fields)
