"""What each release of a season and city changed against the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.schema import RECORD_COLUMNS
from estate_analytics.workspace import broadcast_if_small, materialize

RELEASE = ["season", "city_code", "path"]
PAIR = ["season", "city_code", "old_path", "new_path"]
# Releases up to this many are broadcast to their records.
MAX_BROADCAST_RELEASES = 100_000


def successive_releases(releases: DataFrame) -> DataFrame:
    """For each release the comparisons it takes part in, as the later and as the earlier one.

    ``releases`` has season, city_code, path and modification_time.  Releases of
    a season and city follow each other by time, then path; the first one is
    compared with none before it.
    """
    order = Window.partitionBy("season", "city_code").orderBy("modification_time", "path")
    around = releases.select(*RELEASE, F.lag("path").over(order).alias("_old"), F.lead("path").over(order).alias("_new"))
    sides = F.array(
        F.struct(F.col("_old").alias("old_path"), F.col("path").alias("new_path"), F.lit(True).alias("is_new")),
        F.struct(F.col("path").alias("old_path"), F.col("_new").alias("new_path"), F.lit(False).alias("is_new")),
    )
    pairs = around.select(*RELEASE, F.explode(sides).alias("_side")).select(*RELEASE, "_side.*")
    return pairs.filter(F.col("old_path").isNotNull() & F.col("new_path").isNotNull())


def release_changes(releases: DataFrame, records: DataFrame) -> DataFrame:
    """Serial numbers whose sets of distinct records differ between successive releases.

    ``change`` is added, removed or changed; ``changed_columns`` names the
    columns whose sets of distinct values differ, for changed ones only.  NULL
    is one serial number.  Each record first shrinks to whether the earlier and
    the later release have it, and likewise each value, so no set of records is
    ever held in one place, however many share a serial number.
    """
    pairs = broadcast_if_small(successive_releases(releases), MAX_BROADCAST_RELEASES)
    pairs = pairs.select(*[F.col(key).alias(f"_{key}") for key in RELEASE], "old_path", "new_path", "is_new")
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in RELEASE]
    joined = records.join(pairs, same).select(*PAIR, "is_new", *RECORD_COLUMNS)
    in_new, in_old = F.max("is_new").alias("in_new"), F.max(~F.col("is_new")).alias("in_old")
    distinct = materialize(joined.groupBy(*PAIR, *RECORD_COLUMNS).agg(in_new, in_old), "compared-records")
    # Most records stay as they were; only serial numbers with a difference are taken apart.
    touched = distinct.filter("in_new != in_old").select(*[F.col(c).alias(f"_{c}") for c in (*PAIR, "serial_no")])
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*PAIR, "serial_no")]
    distinct = distinct.join(touched.distinct(), alike, "left_semi")
    # One entry per column value, and one without a column for the record itself.
    record = F.to_json(F.struct(*RECORD_COLUMNS))
    entries = [F.struct(F.lit(None).cast("int").alias("column"), record.alias("value"))]
    entries += [F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(RECORD_COLUMNS)]
    values = (
        distinct.select(*PAIR, "serial_no", "in_new", "in_old", F.explode(F.array(*entries)).alias("_entry"))
        .groupBy(*PAIR, "serial_no", "_entry.column", "_entry.value")
        .agg(F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old"))
    )
    differs = F.col("in_new") != F.col("in_old")
    serials = values.groupBy(*PAIR, "serial_no").agg(
        F.max("in_new").alias("in_new"),
        F.max("in_old").alias("in_old"),
        F.max(F.col("column").isNull() & differs).alias("differs"),
        F.array_sort(F.collect_set(F.when(differs, F.col("column")))).alias("columns"),
    )
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    names = F.array(*[F.lit(c) for c in RECORD_COLUMNS])
    return serials.filter("differs").select(
        *PAIR,
        "serial_no",
        change.alias("change"),
        F.when(change == "changed", F.transform("columns", lambda i: F.get(names, i))).alias("changed_columns"),
    )
