"""Residential high-rise events and the per-city timeline reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators import events, prepare, spelling
from estate_analytics.plans.sql_fragments import (
    CITY_CASE,
    EVENTS_LIST,
    HIGH_RISE_EVENTS,
    NOT_LABEL,
    PART,
    ROC_DATE,
)
from estate_analytics.sinks import read_parts, write_parts
from estate_analytics.sources.tables import read_table
from estate_analytics.workspace import new_run_dir


def _land_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "land_rows")


def distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct city, date, district and building type of all known-city data rows."""
    return events.distinct_events(_land_rows(spark, tables_dir))


DISTINCT_EVENTS_SQL = (
    f"SELECT DISTINCT {CITY_CASE} AS city, {ROC_DATE} AS date, district, building_state "
    f"FROM land_rows WHERE {CITY_CASE} IS NOT NULL AND {NOT_LABEL}"
)


def high_rise_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct residential high-rise sale events of the five known cities."""
    return events.high_rise_events(_land_rows(spark, tables_dir))


HIGH_RISE_EVENTS_SQL = HIGH_RISE_EVENTS


def sort_city_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-rise events ordered by city, then newest date first."""
    return events.sort_city_date(events.high_rise_events(_land_rows(spark, tables_dir)))


SORT_CITY_DATE_SQL = f"{HIGH_RISE_EVENTS} ORDER BY city, date DESC NULLS LAST"


def events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct high-rise events of each city and date, as sorted structs."""
    return events.events_by_day(events.high_rise_rows(_land_rows(spark, tables_dir)))


EVENTS_BY_DAY_SQL = f"SELECT city, date, {EVENTS_LIST} AS events FROM ({HIGH_RISE_EVENTS}) GROUP BY city, date"


def slots_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's daily event lists nested into one timeline, newest date first."""
    days = events.events_by_day(events.high_rise_rows(_land_rows(spark, tables_dir)))
    return events.slots_by_city(days)


SLOTS_BY_CITY_SQL = (
    "SELECT city, list({'date': date, 'events': events} ORDER BY date DESC NULLS LAST) AS time_slots "
    f"FROM ({EVENTS_BY_DAY_SQL}) GROUP BY city"
)


def _written_report(spark: SparkSession, documents: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Write the documents by part and return them read back from the output."""
    written = write_parts(documents, new_run_dir(spark, name))
    back = read_parts(spark, written)
    extracted = [
        F.get_json_object("document", f"$.{k}").cast("int" if k == "year" else "string").alias(k)
        for k in keys
    ]
    return back.select(*extracted, "part", "document")


def city_timeline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON timeline document per city, written as part 1 and part 2 outputs."""
    sales = events.high_rise_rows(_land_rows(spark, tables_dir))
    return _written_report(spark, events.timeline_documents(sales), "city-timeline", ["city"])


CITY_TIMELINE_REPORT_SQL = (
    f"SELECT city, {PART} AS part, "
    "to_json({'city': city, 'time_slots': time_slots})::VARCHAR AS document "
    f"FROM ({SLOTS_BY_CITY_SQL})"
)


def season_timeline_report(spark: SparkSession, tables_dir: str, season: str = "108S2") -> DataFrame:
    """The city timeline report over the files of one season release only."""
    sales = events.high_rise_rows(prepare.in_season(_land_rows(spark, tables_dir), season))
    return _written_report(spark, events.timeline_documents(sales), "season-timeline", ["city"])


SEASON_TIMELINE_REPORT_SQL = CITY_TIMELINE_REPORT_SQL.replace(
    "FROM land_rows WHERE", "FROM land_rows WHERE split_part(source_file, '/', 3) = '108S2' AND"
)


def city_year_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON timeline document per city and calendar year, written by part."""
    sales = events.high_rise_rows(_land_rows(spark, tables_dir))
    documents = events.year_timeline_documents(sales)
    return _written_report(spark, documents, "city-year-timeline", ["city", "year"])


CITY_YEAR_TIMELINE_SQL = (
    f"SELECT city, year, {PART} AS part, "
    "to_json({'city': city, 'year': year, 'time_slots': time_slots})::VARCHAR AS document FROM ("
    "SELECT city, year, list({'date': date, 'events': events} ORDER BY date DESC NULLS LAST) AS time_slots "
    f"FROM (SELECT city, CAST(year(date) AS INTEGER) AS year, date, {EVENTS_LIST} AS events "
    f"FROM ({HIGH_RISE_EVENTS}) GROUP BY city, year(date), date) GROUP BY city, year)"
)


def report_spelling_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the timeline report misjudges because of how they are written."""
    return spelling.report_spelling_check(_land_rows(spark, tables_dir))
