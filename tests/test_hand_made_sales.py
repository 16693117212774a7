"""Searches, re-reports and price trends on a few made-up records with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from estate_analytics.operators import events, filters, sales, search
from estate_analytics.schema import LAND_ROW_COLUMNS

OLD, NEW, OTHER = (f"lvr/0000000{i}/108S{i}/{letter}_lvr_land_A.csv" for i, letter in ((1, "A"), (2, "A"), (3, "C")))
TOWER = "住宅大樓(11層以上有電梯)"


def record(file, line, district, serial=None, date="1080520", floors="十三層", kind=TOWER, price="100", unit="10"):
    cells = dict(source_file=file, line_no=line, district=district, serial_no=serial, roc_date=date)
    cells |= dict(total_floors=floors, building_state=kind, total_price=price, unit_price=unit, main_use="住家用")
    return tuple(cells.get(x) for x in LAND_ROW_COLUMNS)


@pytest.fixture(scope="module")
def rows(spark):
    made_up = [
        record(OLD, 3, "甲區", "S1", price="100", unit="10"),
        record(OLD, 3, "甲區", "S1", price="100", unit="10"),
        record(NEW, 3, "甲區", "S1", price="90", unit="20.5"),
        record(NEW, 4, "甲區", "S2", unit="0", date="1080601"),
        record(NEW, 5, "甲區", None, unit="30", floors="五層", kind="公寓"),
        record(NEW, 6, "甲區 ", None, unit="1e3", date="1080230"),
        record(OTHER, 3, "甲區", "S1", unit="7"),
        record(NEW, 2, "The villages and towns urban district", "serial number"),
        record(NEW, 7, None, "S9"),
    ]
    types = ", ".join(f"{x} {'bigint' if x == 'line_no' else 'string'}" for x in LAND_ROW_COLUMNS)
    return spark.createDataFrame(made_up, types)


@pytest.fixture(scope="module")
def landed(spark):
    # The newer file by name landed first.
    times = [(OLD, datetime.datetime(2020, 1, 2)), (NEW, datetime.datetime(2020, 1, 1))]
    return spark.createDataFrame(times, "source_file string, modification_time timestamp_ntz")


@pytest.fixture(scope="module")
def requests(spark):
    at = datetime.datetime(2024, 1, 1)
    asked = [
        (1, at, "甲區", "住宅_樓", 13),
        (1, at, "甲區", "住宅_樓", 13),
        (2, at, "甲區", "住宅_樓", 13),
        (3, at, "乙區", "住宅", 13),
        (4, at, "甲區", "透天厝", 13),
        (5, at, "甲區", "公寓", 13),
        (6, at, "甲區", "%", 10**9),
    ]
    return spark.createDataFrame(
        asked, "request_id bigint, requested_at timestamp_ntz, area_name string, building_type string, floors bigint"
    )


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_latest_report_of_each_sale(rows, landed):
    got = found(sales.latest_reports(rows, landed), "city_code", "source_file", "line_no", "total_price", "reports", "first_price")
    assert got == [
        ("A", OLD, 3, "100", 2, "90"),
        ("A", NEW, 4, "100", 1, "100"),
        ("A", NEW, 5, "100", 1, "100"),
        ("A", NEW, 6, "100", 1, "100"),
        ("C", OTHER, 3, "100", 1, "100"),
    ]


def test_price_trend_by_quarter(rows, landed):
    trend = sales.price_trend(sales.latest_reports(rows, landed))
    columns = ("city_code", "district", "quarter", "sales", "priced_sales", "median_unit_price")
    # 10 and 30 have prices; a price of 0 is none, and 30 February no date.
    assert found(trend, *columns) == [("A", "甲區", "108S2", 3, 2, 20.0), ("C", "甲區", "108S2", 1, 1, 7.0)]


def test_answers_with_copies_and_request_counts(rows, requests):
    got = found(search.answer_searches(requests, rows), "building_type", "source_file", "line_no", "copies", "requests")
    assert got == [("住宅_樓", OLD, 3, 2, 2), ("住宅_樓", NEW, 3, 1, 2), ("住宅_樓", NEW, 4, 1, 2)]


def test_reasons_of_unanswered_searches(rows, requests):
    got = found(search.unanswered_searches(requests, rows), "area_name", "building_type", "reason", "requests")
    assert got == sorted(
        [("乙區", "住宅", "district", 1), ("甲區", "透天厝", "building_type", 1), ("甲區", "公寓", "floors", 1), ("甲區", "%", "floors", 1)],
        key=str,
    )


def test_equal_values_and_distinct_events(rows):
    equal = filters.filter_equals(rows, {"district": "甲區", "total_floors": "十三層"})
    assert found(equal, "source_file", "line_no") == [(OLD, 3), (OLD, 3), (NEW, 3), (NEW, 4), (OTHER, 3)]
    day = datetime.date(2019, 5, 20)
    got = found(events.distinct_events(rows), "city", "date", "district", "building_state")
    expected = [("台北市", day, "甲區", TOWER), ("台北市", datetime.date(2019, 6, 1), "甲區", TOWER)]
    assert got == sorted([*expected, ("台北市", day, "甲區", "公寓"), ("台北市", None, "甲區 ", TOWER)], key=str)
