"""Residential high-rise sale events and their nested per-city timelines.

An event is a distinct (city, date, district, building type): separate sales
of one day collapse into one.  Timelines nest the events of a day, then the
days of a city (newest first, the NULL date last) and render one JSON document
per city or per city and year.  Nesting uses ``collect_set`` so the distinct
and the first grouping share one shuffle with map-side combining; array order
is set by sorting inside the arrays, never by a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import roc_to_date
from estate_analytics.functions.json import json_object
from estate_analytics.functions.patterns import like_contains
from estate_analytics.operators.filters import split_part_of
from estate_analytics.operators.prepare import drop_label_rows, known_cities
from estate_analytics.schema import (
    CITY_NAMES,
    DEFAULT_SPLIT_SEED,
    HIGH_RISE_TYPE,
    LOW_RISE_LABELS,
    RESIDENTIAL_USE,
)

EVENT_COLUMNS = ["city", "date", "district", "building_state"]


def dated_city_rows(
    rows: DataFrame, path_col: str = "source_file", names: dict[str, str] = CITY_NAMES
) -> DataFrame:
    """Known-city rows without label rows, with ``city`` and the converted ``date``."""
    return drop_label_rows(known_cities(rows, path_col, names)).withColumn("date", roc_to_date("roc_date"))


def high_rise_predicate(
    use: str = RESIDENTIAL_USE,
    building_type: str = HIGH_RISE_TYPE,
    low_rise: list[str] = LOW_RISE_LABELS,
) -> Column:
    """Residential high-rise sale: use equals ``use``, the type contains
    ``building_type`` and the floor label is neither NULL nor low-rise.

    All tests are on the stored text, without trimming or folding.
    """
    return (
        (F.col("main_use") == use)
        & like_contains("building_state", building_type)
        & F.col("total_floors").isNotNull()
        & ~F.col("total_floors").isin(low_rise)
    )


def high_rise_rows(
    rows: DataFrame, path_col: str = "source_file", names: dict[str, str] = CITY_NAMES
) -> DataFrame:
    """Residential high-rise sale rows of the known cities, one per sale, dated."""
    return dated_city_rows(rows.filter(high_rise_predicate()), path_col, names)


def high_rise_stored_rows(stored: DataFrame, names: dict[str, str] = CITY_NAMES) -> DataFrame:
    """The same sales from store rows, which already carry ``city_code`` and ``city``."""
    kept = stored.filter(F.col("city_code").isin(list(names)) & high_rise_predicate())
    return drop_label_rows(kept).withColumn("date", roc_to_date("roc_date"))


def distinct_events(rows: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Distinct (city, date, district, building_state) of known-city data rows."""
    return dated_city_rows(rows, path_col).select(*EVENT_COLUMNS).distinct()


def high_rise_events(rows: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Distinct (city, date, district, building_state) of residential high-rise sales."""
    return high_rise_rows(rows, path_col=path_col).select(*EVENT_COLUMNS).distinct()


def sort_city_date(events: DataFrame) -> DataFrame:
    """Order by city (code-point order), then newest date first, NULL dates last."""
    return events.orderBy(F.asc("city"), F.desc_nulls_last("date"))


def _event_struct():
    return F.struct(F.col("district").alias("District"), F.col("building_state"))


def events_by_day(events: DataFrame, keys: tuple[str, ...] = ("city", "date")) -> DataFrame:
    """One row per key (city and date) with its distinct events, sorted.

    ``events`` holds District and building_state structs ordered by District,
    then building_state, in code-point order.  Repeated input rows collapse, so
    this accepts sale rows as well as distinct events.
    """
    return events.groupBy(*keys).agg(F.array_sort(F.collect_set(_event_struct())).alias("events"))


def slots_by_city(days: DataFrame, keys: tuple[str, ...] = ("city",)) -> DataFrame:
    """One row per key (city) with its days as ``time_slots``, newest first.

    Struct ordering puts a NULL date first ascending, so the descending sort
    leaves it last.
    """
    slot = F.struct("date", "events")
    return days.groupBy(*keys).agg(F.sort_array(F.collect_list(slot), asc=False).alias("time_slots"))


def timeline_documents(sales: DataFrame, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """One JSON document per city from high-rise sale rows or events.

    ``document`` is ``{"city":..,"time_slots":[{"date":..,"events":[..]},..]}``;
    ``part`` assigns the city to output part 1 or 2.
    """
    nested = slots_by_city(events_by_day(sales))
    return nested.select(
        "city",
        split_part_of("city", seed).alias("part"),
        json_object("city", "time_slots").alias("document"),
    )


def year_timeline_documents(sales: DataFrame, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """One JSON document per city and Gregorian year of the sale date.

    Bounds every document by one year of days, however long the history.
    Events without a date form the row whose year is NULL.  The part comes
    from the city alone, so all years of a city share it.
    """
    dated = sales.withColumn("year", F.year("date"))
    nested = slots_by_city(events_by_day(dated, ("city", "year", "date")), ("city", "year"))
    return nested.select(
        "city",
        "year",
        split_part_of("city", seed).alias("part"),
        json_object("city", "year", "time_slots").alias("document"),
    )
