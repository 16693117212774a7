"""Releases in the store: publishing without a gap, reruns, search and changes between them."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from estate_analytics.operators import changes
from estate_analytics.plans import ingest, search
from estate_analytics.schema import CITY_NAMES, HEADER_COLUMNS, RECORD_COLUMNS, SALE_MEMBER_GLOB
from estate_analytics.sources import store
from tests import brute_force
from tests.conftest import tables


def table(scale, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{tables(scale)}/{name}.parquet'").fetchall()


def archived(scale, name="season_archives"):
    """(season, city code) -> [(time, path, text)] of every complete archive's city members."""
    found = defaultdict(list)
    for path, modified, content in table(scale, name, "path, modification_time, content"):
        for member, text in (brute_force.archive_texts(content, "?_lvr_land_A.csv") or {}).items():
            if "A" <= member[0] <= "Z":
                found[brute_force.archive_season(path), member[0]].append((modified, path, text))
    return found


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def like(text, pattern):
    import re

    parts = [".*" if c == "%" else "." if c == "_" else re.escape(c) for c in f"%{pattern}%"]
    return re.fullmatch("".join(parts), text, re.S) is not None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_search_matches_plain_search(spark, scale):
    landed = archived(scale)
    for path, modified, text in table(scale, "csv_files", "path, modification_time, content"):
        landed[path.split("/")[2], path.rsplit("/", 1)[1][0]].append((modified, path, text))
    searches = set(table(scale, "search_requests", "area_name, building_type, floors"))
    by_place = defaultdict(list)
    for area, kind, floors in searches:
        if None not in (area, kind, brute_force.label_of(floors)):
            by_place[area, brute_force.label_of(floors)].append((area, kind, floors))
    expected = Counter()
    for (season, code), releases in landed.items():
        _, path, text = max(releases, key=lambda r: r[:2])
        for number, values in brute_force.bound_records(text):
            if code not in CITY_NAMES or not brute_force.is_data(values) or values["building_state"] is None:
                continue
            for asked in by_place.get((values["district"], values["total_floors"]), []):
                if like(values["building_state"], asked[1]):
                    record = [values[c] for c in RECORD_COLUMNS]
                    expected[(*asked, season, code, CITY_NAMES[code], path, number, *record)] += 1
    assert rows_of(search.store_search(spark, tables(scale))) == expected
    assert expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_changes_match_plain_comparison(spark, scale):
    expected = {}
    for (season, code), releases in archived(scale, "monthly_archives").items():
        sides = []
        for modified, path, text in sorted(set(releases)):
            records = defaultdict(set)
            for _, values in brute_force.bound_records(text):
                if brute_force.is_data(values):
                    records[values["serial_no"]].add(tuple(values[c] for c in RECORD_COLUMNS))
            sides.append((path, records))
        for (old_path, old), (new_path, new) in zip(sides, sides[1:]):
            for serial in old.keys() | new.keys():
                before, after = old.get(serial, set()), new.get(serial, set())
                if before == after:
                    continue
                change = "added" if not before else "removed" if not after else "changed"
                columns = [c for i, c in enumerate(RECORD_COLUMNS) if {r[i] for r in before} != {r[i] for r in after}]
                key = (season, code, old_path, new_path, serial)
                expected[key] = (change, columns if change == "changed" else None)
    got = ingest.release_changes(spark, tables(scale)).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == expected
    assert len(got) == len(expected) > 0


def test_landed_records_hold_both_sources_in_one_layout(spark):
    expected = Counter()
    for path, content in table("odd", "season_archives", "path, content"):
        for member, text in (brute_force.archive_texts(content, SALE_MEMBER_GLOB) or {}).items():
            for number, values in brute_force.bound_records(text):
                expected[(path, brute_force.archive_season(path), member, number, *values.values())] += 1
    for path, text in table("odd", "csv_files", "path, content"):
        for number, values in brute_force.bound_records(text):
            expected[(path, None, None, number, *values.values())] += 1
    got = ingest.landed_records(spark, tables("odd"))
    assert got.columns == ["path", "season", "member", "record_no", *HEADER_COLUMNS.values()]
    assert rows_of(got) == expected


def test_stop_before_publishing_leaves_the_old_release(spark, scratch, monkeypatch):
    columns = "path string, record_no bigint, season string, city_code string"
    old = spark.createDataFrame([("old", 1, "108S2", "A"), ("old", 1, "108S2", "F")], columns)
    new = spark.createDataFrame([("new", 2, "108S2", "A")], columns)
    root = os.path.join(scratch, "store")
    store.write_store(old, root, releases=old)

    def stop(*_):
        raise RuntimeError("made-up stop between two writes")

    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", stop)
        with pytest.raises(RuntimeError, match="made-up stop"):
            store.write_store(new, root, releases=new)
    schema = store.store_schema(old)
    assert rows_of(store.read_store(spark, root, schema)) == rows_of(old)
    store.write_store(new, root, releases=new)
    assert rows_of(store.read_store(spark, root, schema)) == rows_of(new.union(old.filter("city_code = 'F'")))


def test_jobs_continue_in_their_root(spark, scratch):
    first = rows_of(ingest.season_ingest(spark, tables("sf0.01"), f"{scratch}/store"))
    assert rows_of(ingest.season_ingest(spark, tables("sf0.01"), f"{scratch}/store")) == first
    both = rows_of(ingest.city_csv_ingest(spark, tables("sf0.01"), f"{scratch}/store"))
    files = rows_of(ingest.city_csv_ingest(spark, tables("sf0.01")))
    replaced = {(r[0], r[1]) for r in files}
    assert both == files + Counter({r: n for r, n in first.items() if (r[0], r[1]) not in replaced})


def test_slice_of_an_existing_store_writes_nothing(spark, scratch):
    root = f"{scratch}/store"
    rows = ingest.season_store(spark, tables("sf0.01"), root)
    season = rows.filter("season IS NOT NULL").first().season
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)
    sliced = ingest.season_slice(spark, tables("sf0.01"), (season,), ("A", "F"), root)
    assert rows_of(sliced) == rows_of(rows.filter(f"season = '{season}' AND city_code IN ('A', 'F')"))
    assert files == sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)


def test_unchanged_serials_are_not_taken_apart(spark):
    """Made-up records of two releases: a stays, b and the one without a serial change, c is new."""
    def record(path, serial, note):
        given = {"serial_no": serial, "note": note}
        return ("108S1", "A", path, *[given.get(c, "x") for c in RECORD_COLUMNS])

    old = [record("p1", serial, "1") for serial in ("a", "b", None)]
    new = [record("p2", *pair) for pair in (("a", "1"), ("b", "2"), (None, "2"), ("c", "1"))]
    names = ", ".join(f"{c} string" for c in ("season", "city_code", "path", *RECORD_COLUMNS))
    releases = [("108S1", "A", "p1", 1), ("108S1", "A", "p2", 2)]
    releases = spark.createDataFrame(releases, "season string, city_code string, path string, modification_time long")
    found = changes.release_changes(releases, spark.createDataFrame(old + new, names))
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
    got = {r.serial_no: (r.change, r.changed_columns) for r in found.collect()}
    assert got == {"b": ("changed", ["note"]), None: ("changed", ["note"]), "c": ("added", None)}
