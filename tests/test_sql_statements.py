"""Each job against the SQL statement of its result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from estate_analytics.plans import ingest, reports, rows, sales, search, streams
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import tables

CASES = {
    "tag_city": (rows.tag_city, rows.TAG_CITY_SQL),
    "drop_label_rows": (rows.drop_label_rows, rows.DROP_LABEL_ROWS_SQL),
    "filter_equals": (rows.filter_equals, rows.FILTER_EQUALS_SQL),
    "building_type_match": (rows.building_type_match, rows.BUILDING_TYPE_MATCH_SQL),
    "exclude_low_rise": (rows.exclude_low_rise, rows.EXCLUDE_LOW_RISE_SQL),
    "filter_cities": (rows.filter_cities, rows.FILTER_CITIES_SQL),
    "split_by_city": (rows.split_by_city, rows.SPLIT_BY_CITY_SQL),
    "normalize_roc_dates": (rows.normalize_roc_dates, rows.NORMALIZE_ROC_DATES_SQL),
    "roc_date_check": (rows.roc_date_check, rows.ROC_DATE_CHECK_SQL),
    "distinct_events": (reports.distinct_events, reports.DISTINCT_EVENTS_SQL),
    "high_rise_events": (reports.high_rise_events, reports.HIGH_RISE_EVENTS_SQL),
    "events_by_day": (reports.events_by_day, reports.EVENTS_BY_DAY_SQL),
    "slots_by_city": (reports.slots_by_city, reports.SLOTS_BY_CITY_SQL),
    "sort_city_date": (reports.sort_city_date, reports.SORT_CITY_DATE_SQL),
    "city_timeline_report": (reports.city_timeline_report, reports.CITY_TIMELINE_REPORT_SQL),
    "season_timeline_report": (reports.season_timeline_report, reports.SEASON_TIMELINE_REPORT_SQL),
    "city_year_timeline": (reports.city_year_timeline, reports.CITY_YEAR_TIMELINE_SQL),
    "chinese_numerals": (search.chinese_numerals, search.CHINESE_NUMERALS_SQL),
    "floor_labels": (search.floor_labels, search.FLOOR_LABELS_SQL),
    "transaction_search": (search.transaction_search, search.TRANSACTION_SEARCH_SQL),
    "search_request_batch": (search.search_request_batch, search.SEARCH_REQUEST_BATCH_SQL),
    "search_request_stream": (streams.search_request_stream, search.SEARCH_REQUEST_BATCH_SQL),
    "season_store": (ingest.season_store, ingest.SEASON_STORE_SQL),
    "season_slice": (ingest.season_slice, ingest.SEASON_SLICE_SQL),
    "unanswered_searches": (search.unanswered_searches, search.UNANSWERED_SEARCHES_SQL),
    "re_reported_sales": (sales.re_reported_sales, sales.RE_REPORTED_SALES_SQL),
    "district_price_trend": (sales.district_price_trend, sales.DISTRICT_PRICE_TREND_SQL),
    "season_keys": (ingest.season_keys, ingest.SEASON_KEYS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, name, scale):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables(scale)), sql, tables(scale))


def test_season_reports_have_rows_at_a_scale_with_the_season(spark):
    """108S2 occurs in the larger tables; there the season report is not empty."""
    count = assert_same_rows(
        reports.season_timeline_report(spark, tables("sf0.1")), reports.SEASON_TIMELINE_REPORT_SQL, tables("sf0.1")
    )
    assert count > 0
    assert assert_same_rows(ingest.season_slice(spark, tables("sf0.1")), ingest.SEASON_SLICE_SQL, tables("sf0.1")) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sort_city_date_order(spark, scale):
    """The returned order is city ascending, then date descending with NULL last."""
    _, got = spark_rows(reports.sort_city_date(spark, tables(scale)))
    _, expected = duckdb_rows(reports.SORT_CITY_DATE_SQL, tables(scale))
    assert [(r[0], r[1]) for r in got] == [(r[0], r[1]) for r in expected]
