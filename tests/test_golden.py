"""Small hand-made city files with known reports, searches and outputs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from estate_analytics.operators import events, filters, prepare, search
from estate_analytics.schema import LABEL_DISTRICT, LAND_ROW_COLUMNS
from estate_analytics.sinks import read_parts, write_parts

# Made-up sale rows: (file letter, id, district, date, floors, type, use).
SALES = [
    ("A", 1, "大安區", "1080520", "十三層", "住宅大樓", "住家用"),
    ("A", 2, "大安區", "1080520", "二十層", "住宅大樓", "住家用"),
    ("A", 3, "信義區", "1080520", "十五層", "住宅大樓(有電梯)", "住家用"),
    ("A", 4, "大安區", "990101", "十四層", "住宅大樓", "住家用"),
    ("A", 5, "大安區", "1080521", "十二層", "住宅大樓", "住家用"),
    ("A", 6, "大安區", "1080522", "十三層", "辦公大樓", "住家用"),
    ("B", 7, "西屯區", "1090229", "二十四層", "住宅大樓", "住家用"),
    ("B", 8, "大安區", "1080601", "十三層", "住宅大樓", "商業用"),
    ("B", 9, "西屯區", "1080602", None, "住宅大樓", "住家用"),
    ("E", 10, "左營區", "1080415", "不詳", "住宅大樓", "住家用"),
    ("E", 11, None, "1080416", "十五層", "住宅大樓", "住家用"),
    ("F", 12, "板橋區", "1080229", "十五層", "住宅大樓", "住家用"),
    ("F", 13, "板橋區", "0990101", "十五層", "住宅大樓", "住家用"),
    ("H", 14, "中壢區", "1080510", "五層", "公寓", "住家用"),
    ("Z", 15, "大安區", "1080520", "十三層", "住宅大樓", "住家用"),
]

GOLDEN = [
    '{"city":"台中市","time_slots":[{"date":"2020-02-29","events":[{"District":"西屯區","building_state":"住宅大樓"}]}]}',
    '{"city":"台北市","time_slots":[{"date":"2019-05-20","events":[{"District":"信義區","building_state":"住宅大樓(有電梯)"},'
    '{"District":"大安區","building_state":"住宅大樓"}]},{"date":"2010-01-01","events":[{"District":"大安區","building_state":"住宅大樓"}]}]}',
    '{"city":"新北市","time_slots":[{"date":"2010-01-01","events":[{"District":"板橋區","building_state":"住宅大樓"}]},'
    '{"date":null,"events":[{"District":"板橋區","building_state":"住宅大樓"}]}]}',
    '{"city":"高雄市","time_slots":[{"date":"2019-04-15","events":[{"District":"左營區","building_state":"住宅大樓"}]}]}',
]


def fixture_rows(spark):
    data = []
    for letter in "ABEFHZ":
        source = f"lvr/00000000/108S2/{letter}_lvr_land_A.csv"
        data.append((source, 2, LABEL_DISTRICT, None, None, "deal date", "floors", "type", "use", *[None] * 5))
    for letter, ident, district, date, floors, kind, use in SALES:
        source = f"lvr/00000000/108S2/{letter}_lvr_land_A.csv"
        data.append((source, ident + 2, district, None, None, date, floors, kind, use, *[None] * 5))
    ddl = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in LAND_ROW_COLUMNS)
    return spark.createDataFrame(data, ddl)


def test_timeline_documents(spark):
    rows = fixture_rows(spark)
    assert prepare.drop_label_rows(rows).count() == 14
    assert events.high_rise_events(rows).count() == 7
    docs = events.timeline_documents(events.high_rise_rows(rows)).orderBy("city").collect()
    assert [d.document for d in docs] == GOLDEN
    assert {d.city: d.part for d in docs} == {"台中市": 2, "台北市": 1, "新北市": 1, "高雄市": 1}


def test_year_documents_flatten_to_city_documents(spark):
    rows = fixture_rows(spark)
    years = events.year_timeline_documents(events.high_rise_rows(rows)).collect()
    slots = {}
    for r in years:
        doc = json.loads(r.document)
        assert doc["year"] == r.year and doc["city"] == r.city
        slots.setdefault(r.city, []).extend(doc["time_slots"])
    for line in GOLDEN:
        doc = json.loads(line)
        key = lambda s: (s["date"] is None, s["date"] or "")
        assert sorted(slots[doc["city"]], key=key) == sorted(doc["time_slots"], key=key)


def test_searches(spark):
    rows = fixture_rows(spark)
    cases = [
        ("大安區", "住宅大樓", 13, [1, 8]),
        ("大安區", "大樓", 13, [1, 6, 8]),
        ("大安區", "住_大樓", 20, [2]),
        ("中壢區", "公寓", 5, [14]),
        ("中壢區", "公寓", 6, []),
        ("大安區", "住宅大樓", 100000001, []),
    ]
    for district, kind, floors, ids in cases:
        found = search.search_transactions(rows, district, kind, floors)
        assert found.columns == rows.columns
        assert sorted(r.line_no - 2 for r in found.collect()) == ids, (district, kind, floors)


def test_parts_are_written_separately(spark, scratch):
    rows = fixture_rows(spark)
    docs = events.timeline_documents(events.high_rise_rows(rows))
    written = write_parts(docs, scratch)
    assert set(os.listdir(scratch)) == {"result-part1", "result-part2"}
    back = {r.document: r.part for r in read_parts(spark, written).collect()}
    assert back == {d.document: d.part for d in docs.collect()}
    taipei_only = docs.filter(F.col("city") == "台北市")
    other = os.path.join(scratch, "taipei")
    assert set(write_parts(taipei_only, other)) == {1}
    assert os.listdir(other) == ["result-part1"]


def test_city_filter_and_split(spark):
    rows = fixture_rows(spark)
    kept = filters.filter_cities(rows, ["台北市", "高雄市"])
    assert {r.city for r in kept.collect()} == {"台北市", "高雄市"}
    others = filters.filter_cities(rows, ["台北市", "高雄市"], negate=True)
    assert {r.city for r in others.collect()} == {"台中市", "新北市", "桃園市"}
    assert filters.filter_cities(rows, []).count() == 0
    assert filters.filter_cities(rows, [], negate=True).count() == rows.count() - 2
    parts = {r.city: r.part for r in filters.city_parts(rows).collect()}
    assert parts == {"台北市": 1, "新北市": 1, "高雄市": 1, "台中市": 2, "桃園市": 2}


def test_command_line_runs_a_job(spark, scratch):
    from estate_analytics.__main__ import JOBS, main
    from tests.conftest import tables

    assert "city_timeline_report" in JOBS and len(JOBS) == 48
    out = os.path.join(scratch, "events")
    main(["high_rise_events", tables("sf0.001"), "--output", out, "--shuffle-partitions", "8"])
    assert spark.read.parquet(out).count() == events.high_rise_events(
        spark.read.parquet(os.path.join(tables("sf0.001"), "land_rows.parquet"))
    ).count()
