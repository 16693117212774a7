"""Searches of sale records by district, building type and floor count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.numerals import floor_label
from estate_analytics.functions.patterns import like_contains
from estate_analytics.operators.prepare import known_cities
from estate_analytics.schema import CITY_NAMES, STORE_COLUMNS
from estate_analytics.workspace import broadcast_if_small, materialize

SEARCH_KEYS = ["area_name", "building_type", "floors"]
POSITION = ["source_file", "line_no"]
# Distinct searches up to this many rows are broadcast to the record scan.
MAX_BROADCAST_SEARCHES = 200_000


def search_transactions(rows: DataFrame, district: str, building_type: str, floors: int) -> DataFrame:
    """Rows of known-city files matching one search, columns unchanged.

    District equals ``district`` exactly, the building type contains
    ``building_type`` (% and _ are wildcards) and the floor label equals the
    label of ``floors`` (13 -> 十三層).  No use filter, dedup or order.
    """
    label = floor_label(F.lit(floors).cast("bigint"))
    return known_cities(rows).filter(
        (F.col("district") == district)
        & (F.col("total_floors") == label)
        & like_contains("building_state", building_type)
    ).select(*rows.columns)


def logged_searches(requests: DataFrame) -> DataFrame:
    """Distinct (area_name, building_type, floors) with the number of request ids.

    A request logged twice counts once.  ``label`` is the floor label asked for,
    NULL where the count has none (above 10^8).
    """
    # Rows with one request_id are copies, so a plain distinct (a hash
    # aggregate) drops them; each search then counts its request ids.
    counted = (
        requests.select(*SEARCH_KEYS, "request_id")
        .distinct()
        .groupBy(*SEARCH_KEYS)
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counted.withColumn("label", floor_label("floors"))


def distinct_searches(requests: DataFrame) -> DataFrame:
    """The logged searches that have a floor label; others can match nothing."""
    return logged_searches(requests).filter(F.col("label").isNotNull())


def searchable_positions(rows: DataFrame) -> DataFrame:
    """Record positions of known-city files with the columns a search tests."""
    return known_cities(rows).select(
        *POSITION, "district", "total_floors", "building_state"
    ).filter(F.col("district").isNotNull() & F.col("total_floors").isNotNull())


def join_searches(searches: DataFrame, records: DataFrame) -> DataFrame:
    """Each search with each record that passes its three tests, all columns of both."""
    small = broadcast_if_small(searches, MAX_BROADCAST_SEARCHES)
    return records.join(
        small,
        (records["district"] == small["area_name"])
        & (records["total_floors"] == small["label"])
        & like_contains(records["building_state"], small["building_type"]),
    )


def search_store(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Records of the season and city store found by each logged search, unchanged.

    One row per search and record of the known cities; searches without
    matches give none.
    """
    searches = materialize(distinct_searches(requests).select(*SEARCH_KEYS, "label"), "store-searches")
    records = stored.filter(F.col("city_code").isin(list(CITY_NAMES)))
    return join_searches(searches, records).select(*SEARCH_KEYS, *STORE_COLUMNS)


def unanswered_searches(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Searches that match no record, with the first test that no record passes.

    ``reason`` is district, building_type (no record of the district has the
    type) or floors.  The records first shrink to the floor labels of each
    district and building type, so a search meets few rows.
    """
    kinds = known_cities(rows).groupBy("district", "building_state").agg(
        F.collect_set("total_floors").alias("labels")
    )
    searches = materialize(logged_searches(requests), "logged-searches")
    typed = F.coalesce(like_contains(F.col("building_state"), F.col("building_type")), F.lit(False))
    placed = F.coalesce(F.array_contains("labels", F.col("label")), F.lit(False))
    passed = F.when(F.col("labels").isNull(), 0).when(~typed, 1).when(~placed, 2).otherwise(3)
    furthest = (
        searches.join(kinds, F.col("area_name") == F.col("district"), "left")
        .groupBy(*SEARCH_KEYS, "requests")
        .agg(F.max(passed).alias("passed"))
    )
    reason = F.when(F.col("passed") == 0, "district").when(F.col("passed") == 1, "building_type").otherwise("floors")
    return furthest.filter("passed < 3").select(*SEARCH_KEYS, reason.alias("reason"), "requests")


def counted_positions(positions: DataFrame) -> DataFrame:
    """Each position once, with ``copies``, the number of its rows; rows at one position are copies."""
    return positions.groupBy(*positions.columns).agg(F.count(F.lit(1)).alias("copies"))


def match_searches(searches: DataFrame, positions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Join searches to positions: equal district and floor label, then the type test.

    The equality keys drive a hash join; the wildcard test runs on the pairs.
    ``positions`` come from :func:`counted_positions`, so the matches, far more
    than the positions, are passed on as they are found and never grouped.
    Searches are broadcast when a count proves them small; otherwise both sides
    shuffle on (district, label) and adaptive execution splits skewed keys.
    Columns named in ``carry`` (one value per search) pass through to the result.
    """
    return join_searches(searches, positions).select(*SEARCH_KEYS, *carry, *POSITION, "copies")


def answer_searches(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Every logged search at once: matches per distinct search with its request count.

    The distinct searches are written once to the shared folder, so the size
    check and the join read them instead of aggregating the log twice.
    """
    searches = materialize(distinct_searches(requests), "distinct-searches")
    matched = match_searches(searches, counted_positions(searchable_positions(rows)), carry=("requests",))
    return matched.select(*SEARCH_KEYS, *POSITION, "copies", "requests")
