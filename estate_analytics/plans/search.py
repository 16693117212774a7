"""Numerals, floor labels and searches of sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.functions.json import json_object
from estate_analytics.functions.numerals import chinese_numeral, floor_label
from estate_analytics.operators import search
from estate_analytics.plans.ingest import landed_store
from estate_analytics.plans.sql_fragments import CITY_CASE
from estate_analytics.schema import LAND_ROW_COLUMNS
from estate_analytics.sinks import write_json_lines
from estate_analytics.sources.tables import read_table
from estate_analytics.workspace import new_run_dir


def _distinct_floors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests").select("floors").distinct()


def chinese_numerals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct requested floor count spelled as a Chinese numeral."""
    return _distinct_floors(spark, tables_dir).withColumn("numeral", chinese_numeral("floors"))


def floor_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct requested floor count as the floor label stored with sales."""
    return _distinct_floors(spark, tables_dir).withColumn("label", floor_label("floors"))


# Digit by digit: each nonzero digit with its unit; the last zero of a run
# that follows a nonzero digit and precedes one reads 零, except the ones
# digit of the ten-thousands group, whose zeros the 萬 absorbs.
_DIGIT_SPELLING = (
    "array_to_string(list_transform(range(1, 9), lambda i: "
    "CASE WHEN CAST(substr(s, i, 1) AS INTEGER) > 0 "
    "THEN substr('零一二三四五六七八九', CAST(substr(s, i, 1) AS INTEGER) + 1, 1) "
    "|| ['千', '百', '十', '', '千', '百', '十', ''][i] "
    "WHEN i <> 4 AND i < 8 AND TRY_CAST(substr(s, i + 1, 1) AS INTEGER) > 0 "
    "AND TRY_CAST(substr(s, 1, i - 1) AS BIGINT) > 0 THEN '零' ELSE '' END "
    "|| CASE WHEN i = 4 AND CAST(substr(s, 1, 4) AS INTEGER) > 0 THEN '萬' ELSE '' END), '')"
)
NUMERALS_BY_FLOORS = (
    "SELECT floors, CASE WHEN abs(floors) > 100000000 THEN NULL "
    "ELSE (CASE WHEN floors < 0 THEN '負' ELSE '' END) || "
    "(CASE WHEN floors = 0 THEN '零' WHEN abs(floors) = 100000000 THEN '一億' "
    f"ELSE {_DIGIT_SPELLING} END) END AS numeral "
    "FROM (SELECT floors, lpad(CAST(abs(floors) AS VARCHAR), 8, '0') AS s "
    "FROM (SELECT DISTINCT floors FROM search_requests))"
)
CHINESE_NUMERALS_SQL = NUMERALS_BY_FLOORS
FLOOR_LABELS_SQL = (
    "SELECT floors, regexp_replace(numeral, '^一十', '十') || '層' AS label "
    f"FROM ({NUMERALS_BY_FLOORS})"
)


def transaction_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales in 翠堤區 whose type contains 住宅大樓 in 13-floor buildings.

    The matches are written as JSON records, one object per line, and
    returned read back from that output with the table's columns and types.
    """
    rows = read_table(spark, tables_dir, "land_rows")
    found = search.search_transactions(rows, "翠堤區", "住宅大樓", 13)
    target = new_run_dir(spark, "transaction-search")
    write_json_lines(found.select(json_object(*found.columns).alias("json")), "json", target)
    return spark.read.schema(found.schema).json(target)


TRANSACTION_SEARCH_SQL = (
    f"SELECT {', '.join(LAND_ROW_COLUMNS)} FROM land_rows WHERE {CITY_CASE} IS NOT NULL "
    "AND district = '翠堤區' AND building_state LIKE '%住宅大樓%' AND total_floors = '十三層'"
)


def search_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged searches answered at once, with the requests asking each."""
    requests = read_table(spark, tables_dir, "search_requests")
    rows = read_table(spark, tables_dir, "land_rows")
    return search.answer_searches(requests, rows)


SEARCH_REQUEST_BATCH_SQL = (
    "WITH s AS (SELECT area_name, building_type, floors, count(DISTINCT request_id) AS requests "
    "FROM search_requests GROUP BY ALL), "
    f"l AS ({FLOOR_LABELS_SQL}), "
    "m AS (SELECT s.area_name, s.building_type, s.floors, r.source_file, r.line_no, s.requests "
    "FROM s JOIN l ON s.floors = l.floors JOIN land_rows r ON r.district = s.area_name "
    "AND r.total_floors = l.label AND r.building_state LIKE '%' || s.building_type || '%' "
    f"WHERE {CITY_CASE.replace('source_file', 'r.source_file')} IS NOT NULL) "
    "SELECT area_name, building_type, floors, source_file, line_no, count(*) AS copies, requests "
    "FROM m GROUP BY ALL"
)


def store_search(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The logged searches answered from the store of landed archives and downloaded files."""
    stored = landed_store(spark, tables_dir, root)
    return search.search_store(read_table(spark, tables_dir, "search_requests"), stored)


def unanswered_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged searches that match no sale record, and the condition at which each fails."""
    requests = read_table(spark, tables_dir, "search_requests")
    return search.unanswered_searches(requests, read_table(spark, tables_dir, "land_rows"))


UNANSWERED_SEARCHES_SQL = (
    "WITH s AS (SELECT area_name, building_type, floors, count(DISTINCT request_id) AS requests "
    "FROM search_requests GROUP BY ALL), "
    f"l AS ({FLOOR_LABELS_SQL}), "
    "k AS (SELECT DISTINCT district, building_state, total_floors FROM land_rows "
    f"WHERE {CITY_CASE} IS NOT NULL), "
    "m AS (SELECT s.*, max(CASE WHEN k.district IS NULL THEN 0 "
    "WHEN (k.building_state LIKE '%' || s.building_type || '%') IS NOT TRUE THEN 1 "
    "WHEN (k.total_floors = l.label) IS NOT TRUE THEN 2 ELSE 3 END) AS passed "
    "FROM s LEFT JOIN l ON s.floors = l.floors LEFT JOIN k ON k.district = s.area_name GROUP BY ALL) "
    "SELECT area_name, building_type, floors, ['district', 'building_type', 'floors'][passed + 1] AS reason, requests "
    "FROM m WHERE passed < 3"
)
