"""Season ZIP archives landed as binary rows, opened on executors.

Spark's file sources cannot open ZIP archives, so this is the one place the
package runs Python on executors: ``mapInPandas`` opens each archive from its
bytes, checks every member (an archive counts only when its directory and all
members read without error) and hands the wanted members on as text.  CSV
parsing of that text then happens in JVM expressions, as for downloaded files.
Archives are dealt over tasks by path first; a single archive is one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.csv_text import csv_fields, csv_header, csv_records, header_map
from estate_analytics.functions.paths import archive_season, city_name
from estate_analytics.operators.prepare import drop_label_rows
from estate_analytics.schema import SALE_MEMBER_GLOB, STORE_COLUMNS
from estate_analytics.sources.csv_files import parse_csv_text
from estate_analytics.workspace import broadcast_if_small, spread_by_path

# Members of season archives that hold city sale records; group 1 is the city code.
CITY_MEMBER = r"^([A-Z])_lvr_land_A\.csv$"
# Winning archives of up to this many (season, city) pairs are broadcast.
MAX_BROADCAST_MEMBERS = 100_000

MEMBER_SCHEMA = "path string, member string, text string"


# The functions that run in Python workers need only the standard library and
# pandas; shipping them by value means workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _check_archive(content: bytes) -> tuple[dict[str, str | None], str | None]:
    """Members of a complete archive, or the reason it cannot be read.

    A CSV member that is not UTF-8 comes with the reason, any other with None.
    """
    import codecs
    import io
    import zipfile

    found: dict[str, str | None] = {}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for info in archive.infolist():
                found[info.filename] = None
                text = codecs.getincrementaldecoder("utf-8")() if info.filename.endswith(".csv") else None
                with archive.open(info) as member:
                    while part := member.read(1 << 20):
                        text = text and _decoded(text, part, False, found, info.filename)
                if text:
                    _decoded(text, b"", True, found, info.filename)
        return found, None
    except Exception as exc:
        return {}, f"{type(exc).__name__}: {exc}"


def _decoded(text, part: bytes, final: bool, found: dict[str, str | None], name: str):
    """The decoder once it has read ``part``; None, with the reason noted, where it could not."""
    try:
        text.decode(part, final)
    except UnicodeDecodeError as exc:
        found[name] = f"not UTF-8: {exc.reason}"
        return None
    return text


def _inventory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, modified, content in zip(batch["path"], batch["modification_time"], batch["content"]):
            names, error = _check_archive(content)
            if error is not None:
                rows.append((path, modified, None, error))
            rows.extend((path, modified, name, problem) for name, problem in names.items())
        yield pd.DataFrame(rows, columns=["path", "modification_time", "member", "error"])


def _complete_members(member_glob: str):
    """Texts of the members matching ``member_glob`` of every complete archive, or its error."""
    import fnmatch

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io
        import zipfile

        def row(path, member, text, error):
            return pd.DataFrame({"path": [path], "member": [member], "text": [text], "error": [error]})

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                names, error = _check_archive(content)
                if error is not None:
                    yield row(path, None, None, error)
                    continue
                wanted = [n for n in names if fnmatch.fnmatchcase(n, member_glob)]
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for name in wanted:
                        try:
                            yield row(path, name, archive.read(name).decode("utf-8-sig"), None)
                        except UnicodeDecodeError as exc:
                            yield row(path, name, None, f"not UTF-8: {exc.reason}")

    return expand


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import io
    import zipfile

    for batch in batches:
        for path, content, wanted in zip(batch["path"], batch["content"], batch["wanted"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for name in wanted:
                    # Members with other encodings never win, see archive_inventory.
                    text = archive.read(name).decode("utf-8-sig")
                    yield pd.DataFrame({"path": [path], "member": [name], "text": [text]})


def archive_inventory(archives: DataFrame) -> DataFrame:
    """One row per member of each complete archive, or one error row per unreadable one.

    A CSV member that is not UTF-8 has an ``error`` of its own, so no release is taken from it.
    Reading every member in full verifies its checksum; only names leave the
    Python worker, so the output is small.
    """
    stamp = archives.schema["modification_time"].dataType.simpleString()
    schema = f"path string, modification_time {stamp}, member string, error string"
    landed = spread_by_path(archives.select("path", "modification_time", "content"))
    return landed.mapInPandas(_inventory, schema)


def unreadable_archives(inventory: DataFrame) -> DataFrame:
    """Paths of archives that are not complete ZIPs, with the reason."""
    return inventory.filter(F.col("error").isNotNull() & F.col("member").isNull()).select("path", "error")


def undecodable_members(inventory: DataFrame) -> DataFrame:
    """CSV members of complete archives that are not UTF-8: path, member and the reason."""
    broken = F.col("error").isNotNull() & F.col("member").isNotNull()
    return inventory.filter(broken).select("path", "member", "error")


def extract_members(archives: DataFrame, wanted: DataFrame) -> DataFrame:
    """Text of the wanted members: ``wanted`` has ``path`` and an array ``members``.

    ``wanted`` names the winning archives, at most one per (season, city), so
    it stays small however many archives land; it is joined to the archives by
    path as a broadcast (after a count proves the bound), so only the winning
    archives move, once, to be opened in parallel.
    """
    chosen = broadcast_if_small(wanted, MAX_BROADCAST_MEMBERS)
    joined = archives.select("path", "content").join(chosen, "path")
    spread = spread_by_path(joined.select("path", "content", F.col("members").alias("wanted")))
    return spread.mapInPandas(_extract, MEMBER_SCHEMA)


def member_texts(archives: DataFrame, member_glob: str = SALE_MEMBER_GLOB) -> DataFrame:
    """Texts of the matching members of every complete archive.

    ``path``, ``member``, ``text`` and ``error``; an archive that cannot be read
    gives one row with its error and no member, and a member that is not UTF-8
    one with its error and no text.
    """
    landed = spread_by_path(archives.select("path", "content"))
    return landed.mapInPandas(_complete_members(member_glob), f"{MEMBER_SCHEMA}, error string")


def archive_members(archives: DataFrame, member_glob: str = SALE_MEMBER_GLOB) -> DataFrame:
    """Records of the matching members of every complete archive, as :func:`member_records`."""
    return member_records(member_texts(archives, member_glob))


def member_records(texts: DataFrame) -> DataFrame:
    """Records of member texts (from :func:`member_texts`).

    One row per record after the header: ``path``, ``season`` (from the archive
    name), ``member``, ``record_no`` (header is 1) and ``fields``, a map from
    header name to value.  An archive landed twice gives rows under each path.
    """
    staged = texts.filter(F.col("error").isNull()).select("path", "member", csv_records("text").alias("_records"))
    staged = staged.select(
        "path", "member", "_records", csv_header(F.element_at("_records", 1)).alias("_header")
    )
    exploded = staged.select(
        "path",
        "member",
        "_header",
        F.posexplode(F.slice("_records", 2, F.greatest(F.size("_records"), F.lit(1)))).alias("_pos", "_record"),
    )
    with_fields = exploded.select(
        "path", "member", "_header", "_pos", csv_fields("_record").alias("_fields")
    )
    return with_fields.select(
        "path",
        archive_season("path").alias("season"),
        "member",
        (F.col("_pos") + 2).cast("bigint").alias("record_no"),
        header_map(F.col("_header"), F.col("_fields")).alias("fields"),
    )


def city_members(inventory: DataFrame) -> DataFrame:
    """The city sale members of all complete archives with their season and city code."""
    return inventory.filter(F.col("error").isNull() & F.col("member").rlike(CITY_MEMBER)).select(
        "path",
        "modification_time",
        "member",
        archive_season("path").alias("season"),
        F.regexp_extract("member", CITY_MEMBER, 1).alias("city_code"),
    )


def latest_members(inventory: DataFrame) -> DataFrame:
    """Per (season, city_code) the winning member: newest archive, ties to the greatest path."""
    order = F.struct("modification_time", "path")
    return city_members(inventory).groupBy("season", "city_code").agg(
        F.max_by("path", order).alias("path"),
        F.max_by("member", order).alias("member"),
        F.max_by("modification_time", order).alias("modification_time"),
    )


def store_rows_of_members(archives: DataFrame, winners: DataFrame) -> DataFrame:
    """Store rows from the winning members (``winners`` has path and member)."""
    wanted = winners.groupBy("path").agg(F.collect_list("member").alias("members"))
    texts = extract_members(archives, wanted).withColumns(
        {
            "season": archive_season("path"),
            "city_code": F.regexp_extract("member", CITY_MEMBER, 1),
        }
    )
    rows = parse_csv_text(texts, "text", ("season", "city_code", "path"))
    rows = drop_label_rows(rows).withColumn("city", city_name("city_code"))
    return rows.select(*STORE_COLUMNS)


def ingest_archives(
    archives: DataFrame, inventory: DataFrame | None = None, winners: DataFrame | None = None
) -> DataFrame:
    """Store rows from landed archives: per season and city the newest release.

    Only complete archives count.  The winners are chosen from the small
    inventory (or given, as from :func:`latest_members`); only their members
    are decompressed a second time, for text.  Pass the same winners to
    ``store.write_store(..., releases=winners)``.
    """
    if winners is None:
        inventory = archive_inventory(archives) if inventory is None else inventory
        winners = latest_members(inventory)
    return store_rows_of_members(archives, winners)
