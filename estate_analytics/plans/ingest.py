"""Landing jobs: season keys, archive and CSV file scans, and the season store.

Jobs that fill a store take its folder as ``root``: a later run into the same
folder replaces only the season and city partitions it brings.  Without one they
write to a new folder below the shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.paths import archive_season
from estate_analytics.operators import changes, events, history, prepare
from estate_analytics.schema import HEADER_COLUMNS, LAND_ROW_COLUMNS, STORE_COLUMNS, store_schema
from estate_analytics.sinks import read_parts, write_parts
from estate_analytics.sources import archives, csv_files, store
from estate_analytics.sources.tables import read_table
from estate_analytics.workspace import materialize, new_run_dir

SEASON_STORE_COLUMNS = [*LAND_ROW_COLUMNS, "season", "city_code"]


def season_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season named by each landed archive's file name (ROC or Gregorian year)."""
    landed = read_table(spark, tables_dir, "season_archives").select("path")
    return landed.select("path", archive_season("path").alias("season"))


SEASON_KEYS_SQL = (
    "SELECT path, CASE WHEN regexp_full_match(n, '[0-9]{2,}') THEN "
    "CAST(CASE WHEN CAST(left(n, length(n) - 1) AS INTEGER) > 1000 "
    "THEN CAST(left(n, length(n) - 1) AS INTEGER) - 1911 ELSE CAST(left(n, length(n) - 1) AS INTEGER) END "
    "AS VARCHAR) || 'S' || right(n, 1) END AS season "
    "FROM (SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.zip$', '') AS n FROM season_archives)"
)


def _store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "land_rows")
    return prepare.with_season(rows).select(*SEASON_STORE_COLUMNS)


def season_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Parsed rows written to the store by season and city code, read back whole."""
    rows = _store_rows(spark, tables_dir)
    root = root or new_run_dir(spark, "season-store")
    store.write_store(rows, root)
    return store.read_store(spark, root, store.store_schema(rows)).select(*SEASON_STORE_COLUMNS)


SEASON_STORE_SQL = (
    f"SELECT {', '.join(LAND_ROW_COLUMNS)}, nullif(split_part(source_file, '/', 3), '') AS season, "
    "nullif(substr(regexp_extract(source_file, '[^/]*$'), 1, 1), '') AS city_code FROM land_rows"
)


def season_slice(
    spark: SparkSession,
    tables_dir: str,
    seasons: tuple[str, ...] = ("108S2", "99S4"),
    city_codes: tuple[str, ...] = ("A", "F"),
    root: str | None = None,
) -> DataFrame:
    """Seasons 108S2 and 99S4 of cities A and F read back from the store.

    A store that :func:`season_store` left at ``root`` is only read, and of it
    only the chosen partitions; otherwise the store is written first.
    """
    rows = _store_rows(spark, tables_dir)
    root = root or new_run_dir(spark, "season-store")
    if not store.exists(spark, root):
        store.write_store(rows, root)
    chosen = store.read_slice(spark, root, store.store_schema(rows), list(seasons), list(city_codes))
    return chosen.select(*SEASON_STORE_COLUMNS)


SEASON_SLICE_SQL = (
    f"SELECT * FROM ({SEASON_STORE_SQL}) WHERE season IN ('108S2', '99S4') AND city_code IN ('A', 'F')"
)


def csv_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the downloaded city files, bound by header name."""
    return csv_files.csv_file_records(read_table(spark, tables_dir, "csv_files"))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each downloaded file's header and whether it is the expected layout."""
    return csv_files.header_check(read_table(spark, tables_dir, "csv_files"))


def _store_csv_files(files: DataFrame, releases: DataFrame, root: str) -> None:
    chosen = materialize(releases, "csv-releases")
    store.write_store(csv_files.ingest_csv_files(files, chosen), root, releases=chosen)


def _store_archives(landed: DataFrame, root: str) -> None:
    """Load the newest releases of the landed archives and list the unreadable ones."""
    inventory = materialize(archives.archive_inventory(landed), "archive-inventory")
    archives.unreadable_archives(inventory).write.mode("overwrite").parquet(f"{root}-unreadable")
    winners = materialize(archives.latest_members(inventory), "archive-winners")
    store.write_store(archives.ingest_archives(landed, winners=winners), root, releases=winners)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return store.read_store(spark, root, store_schema()).select(*STORE_COLUMNS)


def city_csv_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Downloaded city files loaded into the store, the newest file per season and city."""
    files = read_table(spark, tables_dir, "csv_files")
    root = root or new_run_dir(spark, "csv-store")
    _store_csv_files(files, csv_files.latest_files(files), root)
    return _stored(spark, root)


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the city sale members of every complete landed archive.

    The archives are opened once, into a table of member texts; those that
    cannot be opened, and members that are not UTF-8, are written to an error
    list by path and member.
    """
    texts = materialize(archives.member_texts(read_table(spark, tables_dir, "season_archives")), "member-texts")
    problems = texts.where("error is not null").select("path", "member", "error")
    problems.write.parquet(new_run_dir(spark, "unreadable-archives"))
    return archives.member_records(texts)


def season_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed archives loaded into the store: per season and city the newest release."""
    root = root or new_run_dir(spark, "archive-store")
    _store_archives(read_table(spark, tables_dir, "season_archives"), root)
    return _stored(spark, root)


def landed_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One store of archives and downloaded files: per season and city the newest of both."""
    root = root or new_run_dir(spark, "landed-store")
    _store_archives(read_table(spark, tables_dir, "season_archives"), root)
    files = read_table(spark, tables_dir, "csv_files")
    _store_csv_files(files, store.newer_releases(csv_files.latest_files(files), root), root)
    return _stored(spark, root)


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record, from archives and from downloaded files, in one layout.

    Archive members keep their published headers, which are renamed; columns
    that only archives have (season, member) are NULL for downloaded files.
    """
    members = archives.archive_members(read_table(spark, tables_dir, "season_archives"))
    published = members.select(
        "path", "season", "member", "record_no", *[F.col("fields")[name].alias(name) for name in HEADER_COLUMNS]
    )
    return prepare.union_tables([prepare.rename_columns(published), csv_file_scan(spark, tables_dir)])


def release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale records added, removed or changed by each monthly release of a season and city."""
    landed = read_table(spark, tables_dir, "monthly_archives")
    inventory = materialize(archives.archive_inventory(landed), "monthly-inventory")
    members = archives.city_members(inventory).distinct()
    return changes.release_changes(members, archives.store_rows_of_members(landed, members))


def record_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version of every record of the monthly releases, with the time it was valid.

    A later run with the same ``root`` opens only the members that its history lacks.
    """
    landed = read_table(spark, tables_dir, "monthly_archives")
    inventory = materialize(archives.archive_inventory(landed), "monthly-inventory")
    members = archives.city_members(inventory).distinct()
    root = root or new_run_dir(spark, "record-history")
    stored = history.read_stored(spark, root)
    if stored is not None:
        known = history.known_releases(stored)
        same = [members[key].eqNullSafe(known[key]) for key in history.RELEASE]
        members = members.join(known, same, "left_anti")
    members = materialize(members, "new-members")
    if stored is None or not members.isEmpty():
        history.add_releases(spark, root, members, archives.store_rows_of_members(landed, members))
    return history.read_history(spark, root)


def archive_timeline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city timeline report computed from the store built out of landed archives."""
    sales = events.high_rise_stored_rows(season_ingest(spark, tables_dir))
    documents = events.timeline_documents(sales)
    written = write_parts(documents, new_run_dir(spark, "archive-timeline"))
    back = read_parts(spark, written)
    return back.select(
        F.get_json_object("document", "$.city").alias("city"), "part", "document"
    )


def unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed archives that are not complete ZIPs, by path, with the reason."""
    landed = read_table(spark, tables_dir, "season_archives")
    return archives.unreadable_archives(archives.archive_inventory(landed))


def season_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed archive supplies each season and city: the newest complete release.

    One row per (season, city_code) with the archive ``path``, its ``member``
    and ``modification_time``; ties go to the greatest path.
    """
    landed = read_table(spark, tables_dir, "season_archives")
    winners = archives.latest_members(archives.archive_inventory(landed))
    return winners.select("season", "city_code", "path", "member", "modification_time")
