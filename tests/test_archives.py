"""Season archives: members, unreadable files and the newest-release ingest."""

from __future__ import annotations

import datetime
import io
import zipfile
from collections import Counter

import duckdb
import pytest

from estate_analytics.plans import ingest
from estate_analytics.schema import EXPECTED_HEADER, RECORD_COLUMNS, SALE_MEMBER_GLOB, STORE_COLUMNS
from estate_analytics.sources import archives
from tests import brute_force
from tests.conftest import tables

HEADER = ",".join(EXPECTED_HEADER)


def landed(scale):
    return duckdb.sql(
        f"SELECT path, modification_time, content FROM '{tables(scale)}/season_archives.parquet'"
    ).fetchall()


def expected_members(rows):
    out = Counter()
    for path, _, content in rows:
        texts = brute_force.archive_texts(content, SALE_MEMBER_GLOB)
        for member, text in (texts or {}).items():
            records = brute_force.csv_rows(text)
            header = records[0]
            for number, record in enumerate(records[1:], start=2):
                fields = {}
                for i, name in enumerate(header):
                    if name not in fields:
                        cell = record[i] if i < len(record) else None
                        fields[name] = cell if cell != "" else None
                out[(path, brute_force.archive_season(path), member, number, tuple(sorted(fields.items())))] += 1
    return out


def expected_store(rows):
    newest = {}
    for path, modified, content in rows:
        texts = brute_force.archive_texts(content, "?_lvr_land_A.csv")
        for member, text in (texts or {}).items():
            if not member[0].isupper():
                continue
            key = (brute_force.archive_season(path), member[0])
            if key not in newest or (modified, path) > newest[key][:2]:
                newest[key] = (modified, path, text)
    out = Counter()
    for (season, code), (_, path, text) in newest.items():
        for number, values in brute_force.bound_records(text):
            if brute_force.is_data(values):
                out[(season, code, brute_force.city_of(code), path, number, *[values[c] for c in RECORD_COLUMNS])] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_members_match_zipfile_and_csv(spark, scale):
    got = Counter(
        (r.path, r.season, r.member, r.record_no, tuple(sorted(r.fields.items())))
        for r in ingest.archive_members(spark, tables(scale)).collect()
    )
    assert got == expected_members(landed(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_ingest_keeps_newest_release(spark, scale):
    result = ingest.season_ingest(spark, tables(scale))
    assert result.columns == STORE_COLUMNS
    assert Counter(tuple(r) for r in result.collect()) == expected_store(landed(scale))


def zip_bytes(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("utf-8"))
    return buffer.getvalue()


def archive_table(spark, files):
    rows = [(p, datetime.datetime(2020, 1, 1, 0, 0, i), len(c), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_unreadable_archives_are_listed_and_skipped(spark):
    # Made-up archives: one good, one cut short, one HTML error page.
    good = zip_bytes({"A_lvr_land_A.csv": HEADER + "\n大安區,,,1080520,十三層,住宅大樓,住家用,,,,,S1\n",
                      "A_lvr_land_B.csv": HEADER + "\n", "manifest.csv": "name\n"})
    files = [
        ("landing/1/1082.zip", good),
        ("landing/2/994.zip", good[: len(good) // 2]),
        ("landing/3/1063.zip", b"<!DOCTYPE html><html>error</html>"),
    ]
    table = archive_table(spark, files)
    inventory = archives.archive_inventory(table)
    assert sorted(r.path for r in archives.unreadable_archives(inventory).collect()) == [
        "landing/2/994.zip", "landing/3/1063.zip",
    ]
    members = archives.archive_members(table).collect()
    assert {(r.path, r.member, r.record_no) for r in members} == {("landing/1/1082.zip", "A_lvr_land_A.csv", 2)}
    stored = archives.ingest_archives(table).collect()
    assert [(r.season, r.city_code, r.city, r.record_no, r.district) for r in stored] == [
        ("108S2", "A", "台北市", 2, "大安區")
    ]


def test_members_in_other_encodings_are_listed_and_never_win(spark):
    # Made-up archives: the newer one holds a member in Big5, after a long part that any encoding reads.
    record = "\n大安區,,,1080520,十三層,住宅大樓,住家用,,,,,S{}\n"
    older = zip_bytes({f"{x}_lvr_land_A.csv": HEADER + record.format(1) for x in "AF"})
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("A_lvr_land_A.csv", b"x" * (1 << 21) + (HEADER + record.format(2)).encode("big5"))
        archive.writestr("F_lvr_land_A.csv", (HEADER + record.format(2)).encode())
    table = archive_table(spark, [("landing/1/1082.zip", older), ("landing/2/1082.zip", buffer.getvalue())])
    inventory = archives.archive_inventory(table)
    assert archives.unreadable_archives(inventory).isEmpty()
    found = archives.undecodable_members(inventory).collect()
    assert [(x.path, x.member) for x in found] == [("landing/2/1082.zip", "A_lvr_land_A.csv")]
    assert found[0].error.startswith("not UTF-8")
    stored = archives.ingest_archives(table).collect()
    assert {(x.city_code, x.serial_no) for x in stored} == {("A", "S1"), ("F", "S2")}
    rows = archives.archive_members(table).select("path", "member").collect()
    assert Counter(map(tuple, rows)) == Counter(
        [("landing/1/1082.zip", "A_lvr_land_A.csv"), *[(f"landing/{i}/1082.zip", "F_lvr_land_A.csv") for i in (1, 2)]]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_unreadable_archives_job(spark, scale):
    got = sorted(r.path for r in ingest.unreadable_archives(spark, tables(scale)).collect())
    expected = sorted(p for p, _, c in landed(scale) if brute_force.archive_texts(c, "*") is None)
    assert got == expected and got


def test_archive_timeline_matches_python_build(spark):
    stored = expected_store(landed("sf0.01"))
    columns = ["season", "city_code", "city", "path", "record_no", *RECORD_COLUMNS]
    sales = [dict(zip(columns, row)) for row, n in stored.items() for _ in range(n)]
    sales = [s for s in sales if s["city_code"] in "ABEFH"]
    expected = brute_force.timeline_documents(sales)
    got = {r.city: r.document for r in ingest.archive_timeline_report(spark, tables("sf0.01")).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_season_releases_match_brute_force(spark, scale):
    newest = {}
    for path, modified, content in landed(scale):
        texts = brute_force.archive_texts(content, "?_lvr_land_A.csv")
        for member in (texts or {}):
            if member[0].isupper():
                key = (brute_force.archive_season(path), member[0])
                if key not in newest or (modified, path) > newest[key][:2]:
                    newest[key] = (modified, path, member)
    expected = {(s, c, p, m, t) for (s, c), (t, p, m) in newest.items()}
    got = {tuple(r) for r in ingest.season_releases(spark, tables(scale)).collect()}
    assert got == expected
