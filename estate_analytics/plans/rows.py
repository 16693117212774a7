"""Jobs over parsed city rows: tagging, filters, dates, types and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.dates import roc_to_date
from estate_analytics.functions.json import json_array, json_object
from estate_analytics.operators import filters, prepare, profiling, quality
from estate_analytics.plans.sql_fragments import CITY_CASE, CITY_CODE, NOT_LABEL, PART, ROC_DATE
from estate_analytics.schema import LAND_ROW_COLUMNS, LOW_RISE_LABELS
from estate_analytics.sinks import write_json_lines
from estate_analytics.sources.tables import read_table
from estate_analytics.workspace import materialize, new_run_dir

ALL_COLUMNS = ", ".join(LAND_ROW_COLUMNS)


def tag_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City code and city of every parsed row, from its file name."""
    rows = read_table(spark, tables_dir, "land_rows")
    return prepare.tag_city(rows).select("source_file", "line_no", "city_code", "city")


TAG_CITY_SQL = f"SELECT source_file, line_no, {CITY_CODE} AS city_code, {CITY_CASE} AS city FROM land_rows"


def drop_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows without the English label rows and rows without a district."""
    return prepare.drop_label_rows(read_table(spark, tables_dir, "land_rows"))


DROP_LABEL_ROWS_SQL = f"SELECT {ALL_COLUMNS} FROM land_rows WHERE {NOT_LABEL}"


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residential sales (main use 住家用) of the district 翠堤區, exact text."""
    rows = read_table(spark, tables_dir, "land_rows")
    return filters.filter_equals(rows, {"main_use": "住家用", "district": "翠堤區"})


FILTER_EQUALS_SQL = f"SELECT {ALL_COLUMNS} FROM land_rows WHERE main_use = '住家用' AND district = '翠堤區'"


def building_type_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose building type matches 住_大樓 anywhere, _ standing for one character."""
    return filters.building_type_match(read_table(spark, tables_dir, "land_rows"), "住_大樓")


BUILDING_TYPE_MATCH_SQL = f"SELECT {ALL_COLUMNS} FROM land_rows WHERE building_state LIKE '%住_大樓%'"


def exclude_low_rise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose floor label is present and not one of the twelve low-rise labels."""
    return filters.exclude_low_rise(read_table(spark, tables_dir, "land_rows"))


EXCLUDE_LOW_RISE_SQL = (
    f"SELECT {ALL_COLUMNS} FROM land_rows WHERE total_floors IS NOT NULL AND total_floors NOT IN ("
    + ", ".join(f"'{x}'" for x in LOW_RISE_LABELS)
    + ")"
)


def filter_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of Taipei (台北市) and Kaohsiung (高雄市) files, with the city."""
    return filters.filter_cities(read_table(spark, tables_dir, "land_rows"), ["台北市", "高雄市"])


FILTER_CITIES_SQL = (
    f"SELECT {ALL_COLUMNS}, {CITY_CASE} AS city FROM land_rows "
    f"WHERE {CITY_CASE} IN ('台北市', '高雄市')"
)


def split_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known city present in the rows with its output part (seed 42)."""
    return filters.city_parts(read_table(spark, tables_dir, "land_rows"))


SPLIT_BY_CITY_SQL = (
    f"SELECT city, {PART} AS part FROM (SELECT DISTINCT {CITY_CASE} AS city FROM land_rows) "
    "WHERE city IS NOT NULL"
)


def normalize_roc_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-NULL sale date text with the date it converts to."""
    rows = read_table(spark, tables_dir, "land_rows")
    values = rows.select("roc_date").filter(F.col("roc_date").isNotNull()).distinct()
    return values.withColumn("date", roc_to_date("roc_date"))


NORMALIZE_ROC_DATES_SQL = (
    f"SELECT roc_date, {ROC_DATE} AS date FROM (SELECT DISTINCT roc_date FROM land_rows "
    "WHERE roc_date IS NOT NULL)"
)


def roc_date_check(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Data rows with a missing or unreadable sale date, written to a quarantine table.

    With ``strict`` the job fails when there is any such row.
    """
    problems = quality.roc_date_problems(read_table(spark, tables_dir, "land_rows"))
    return quality.write_quarantine(problems, new_run_dir(spark, "roc-date-quarantine"), strict)


ROC_DATE_CHECK_SQL = (
    "SELECT source_file, line_no, roc_date, CASE WHEN roc_date IS NULL THEN 'missing' "
    f"ELSE 'invalid' END AS reason FROM land_rows WHERE {NOT_LABEL} AND ({ROC_DATE}) IS NULL"
)


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type chosen for every column of the data rows by profiling all values.

    The data rows are also written cast to those types, as a typed table.
    """
    data = prepare.drop_label_rows(read_table(spark, tables_dir, "land_rows"))
    types = materialize(profiling.infer_types(data), "inferred-types")
    profiling.apply_types(data, types).write.parquet(new_run_dir(spark, "typed-land-rows"))
    return types


def _written_json(spark: SparkSession, json: DataFrame, name: str, source_path: str, line_path: str) -> DataFrame:
    """Write the JSON lines once and return them read back with their row keys."""
    target = new_run_dir(spark, name)
    write_json_lines(json, "json", target)
    lines = spark.read.text(target)
    return lines.select(
        F.get_json_object("value", source_path).alias("source_file"),
        F.get_json_object("value", line_path).cast("bigint").alias("line_no"),
        F.col("value").alias("json"),
    )


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row as one JSON object, written as JSON Lines and returned from the output."""
    rows = read_table(spark, tables_dir, "land_rows")
    objects = rows.select(json_object(*rows.columns).alias("json"))
    return _written_json(spark, objects, "json-records", "$.source_file", "$.line_no")


def json_row_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row as one JSON array of its values, written one per line and returned."""
    rows = read_table(spark, tables_dir, "land_rows")
    arrays = rows.select(json_array(*rows.columns).alias("json"))
    return _written_json(spark, arrays, "json-row-arrays", "$[0]", "$[1]")
