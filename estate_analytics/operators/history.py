"""Every version of every sale record with the time it was valid.

The history of a season and city is kept as rows with ``valid_from`` and
``valid_to``, beside one marker row per release it was built from.  From these
the records of each past release can be told, so a release that arrives later,
even one older than others, is added by the same steps that built the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.schema import RECORD_COLUMNS
from estate_analytics.sources import store
from estate_analytics.workspace import broadcast_if_small, materialize

PLACE = ["season", "city_code"]
VALID = ["valid_from", "valid_to"]
HISTORY_COLUMNS = [*PLACE, *RECORD_COLUMNS, *VALID]
RELEASE = ["season", "city_code", "modification_time", "path"]
# A marker row has the path of its release in release_path; record rows have NULL there.
STORED_SCHEMA = (
    "path string, "
    + ", ".join(f"{name} string" for name in RECORD_COLUMNS)
    + ", valid_from timestamp_ntz, valid_to timestamp_ntz, release_path string, season string, city_code string"
)
# Releases up to this many are broadcast to their records.
MAX_BROADCAST_RELEASES = 100_000


def counting_releases(releases: DataFrame) -> DataFrame:
    """One release per season, city and time: the one with the greatest path."""
    keys = [*PLACE, "modification_time"]
    return releases.groupBy(*keys).agg(F.max("path").alias("path")).select(*RELEASE)


def record_versions(releases: DataFrame, records: DataFrame) -> DataFrame:
    """One row per distinct record and unbroken run of successive releases that hold it.

    ``releases`` has season, city_code, modification_time and path, at most one
    per time; ``records`` has the record columns and the season, city_code and
    path of a release.  ``valid_to`` is the time of the first release after the
    run, NULL when there is none.
    """
    order = Window.partitionBy(*PLACE).orderBy("modification_time")
    numbered = releases.select(
        *[F.col(key).alias(f"_{key}") for key in (*PLACE, "path")],
        F.col("modification_time").alias("_from"),
        F.row_number().over(order).alias("_number"),
        F.lead("modification_time").over(order).alias("_until"),
    )
    numbered = broadcast_if_small(numbered, MAX_BROADCAST_RELEASES)
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in (*PLACE, "path")]
    record = [*PLACE, *RECORD_COLUMNS]
    held = records.join(numbered, same).select(*record, "_number", "_from", "_until").distinct()
    # Within a run, release numbers and row numbers grow alike.
    place = F.row_number().over(Window.partitionBy(*record).orderBy("_number"))
    runs = held.withColumn("_run", F.col("_number") - place).groupBy(*record, "_run")
    return runs.agg(F.min("_from").alias("valid_from"), F.max_by("_until", "_number").alias("valid_to")).select(
        *HISTORY_COLUMNS
    )


def read_stored(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored history with its marker rows, or None where none has been written."""
    if store.current_releases(spark, root) is None:
        return None
    empty = spark.createDataFrame([], STORED_SCHEMA)
    return store.read_store(spark, root, empty.schema)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of all records in the history at ``root``."""
    return read_stored(spark, root).filter(F.col("release_path").isNull()).select(*HISTORY_COLUMNS)


def known_releases(stored: DataFrame) -> DataFrame:
    """The releases that a stored history was built from."""
    markers = stored.filter(F.col("release_path").isNotNull())
    return markers.select(*PLACE, F.col("valid_from").alias("modification_time"), F.col("release_path").alias("path"))


def records_by_release(stored: DataFrame) -> DataFrame:
    """The distinct records of every release that a stored history was built from."""
    releases = known_releases(stored).select(
        *[F.col(key).alias(f"_{key}") for key in PLACE], "modification_time", F.col("path").alias("_path")
    )
    releases = broadcast_if_small(releases, MAX_BROADCAST_RELEASES)
    at = F.col("modification_time")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in PLACE]
    versions = stored.filter(F.col("release_path").isNull())
    joined = versions.join(releases, [*same, valid])
    return joined.select(*PLACE, F.col("_path").alias("path"), *RECORD_COLUMNS)


def add_releases(spark: SparkSession, root: str, releases: DataFrame, records: DataFrame) -> None:
    """Add releases with their records to the history at ``root``, or begin one there.

    Only the seasons and cities of the new releases are written again, and they
    become readable at once when all is written; a stop before that leaves the
    history as it was.  Adding a release twice changes nothing.
    """
    new = releases.select(*RELEASE)
    records = records.select(*PLACE, "path", *RECORD_COLUMNS)
    stored = read_stored(spark, root)
    if stored is not None:
        touched = F.broadcast(new.select(*[F.col(key).alias(f"_{key}") for key in PLACE]).distinct())
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in PLACE]
        stored = stored.join(touched, same, "left_semi")
        new = new.unionByName(known_releases(stored)).distinct()
        records = records.unionByName(records_by_release(stored))
    counting = materialize(counting_releases(new), "history-releases")
    versions = record_versions(counting, records)
    markers = counting.select(
        *PLACE, F.col("modification_time").alias("valid_from"), F.col("path").alias("release_path")
    )
    # The store keeps each season and city under the path of its latest release.
    latest = counting.groupBy(*PLACE).agg(
        F.max_by("path", "modification_time").alias("path"), F.max("modification_time").alias("modification_time")
    )
    latest = materialize(latest, "history-places")
    rows = versions.unionByName(markers, allowMissingColumns=True)
    paths = latest.select(*[F.col(key).alias(f"_{key}") for key in PLACE], "path")
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in PLACE]
    rows = rows.join(broadcast_if_small(paths, MAX_BROADCAST_RELEASES), same).drop(*[f"_{key}" for key in PLACE])
    store.write_store(rows, root, releases=latest)
