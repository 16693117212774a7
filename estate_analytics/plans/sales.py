"""Jobs over sales that were reported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.operators import comparables, estimates, sales
from estate_analytics.plans.sql_fragments import NOT_LABEL, ROC_DATE
from estate_analytics.schema import LAND_ROW_COLUMNS
from estate_analytics.sources.tables import read_table


def re_reported_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale once, at its latest report, so that re-reports are not separate sales."""
    return sales.latest_reports(
        read_table(spark, tables_dir, "land_rows"), read_table(spark, tables_dir, "land_files")
    )


RE_REPORTED_SALES_SQL = (
    "WITH r AS (SELECT DISTINCT ON (source_file, line_no) *, "
    "left(regexp_extract(source_file, '[^/]*$'), 1) AS city_code FROM land_rows "
    f"WHERE {NOT_LABEL}), "
    "t AS (SELECT source_file, max(modification_time) AS landed FROM land_files GROUP BY 1), "
    "o AS (SELECT r.*, landed, CASE WHEN serial_no IS NULL THEN source_file || '|' || line_no END AS own "
    "FROM r LEFT JOIN t USING (source_file)), "
    "w AS (SELECT *, count(*) OVER p AS reports, "
    "first_value(total_price) OVER (p ORDER BY landed NULLS FIRST, source_file, line_no) AS first_price, "
    "row_number() OVER (p ORDER BY landed DESC NULLS LAST, source_file DESC, line_no DESC) AS n "
    "FROM o WINDOW p AS (PARTITION BY city_code, serial_no, own)) "
    f"SELECT city_code, {', '.join(LAND_ROW_COLUMNS)}, reports, first_price FROM w WHERE n = 1"
)


def district_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per square metre by district and quarter of sale, each sale counted once."""
    return sales.price_trend(re_reported_sales(spark, tables_dir))


DISTRICT_PRICE_TREND_SQL = (
    f"WITH d AS (SELECT *, {ROC_DATE} AS sold, "
    "CASE WHEN regexp_full_match(unit_price, '[0-9]+(\\.[0-9]+)?') AND CAST(unit_price AS DOUBLE) > 0 "
    "THEN CAST(unit_price AS DOUBLE) END AS price "
    f"FROM ({RE_REPORTED_SALES_SQL})) "
    "SELECT city_code, district, (year(sold) - 1911) || 'S' || quarter(sold) AS quarter, count(*) AS sales, "
    "count(price) AS priced_sales, median(price) AS median_unit_price FROM d WHERE sold IS NOT NULL GROUP BY ALL"
)


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most comparable earlier sales of every sale, with their prices."""
    rows, landed = (read_table(spark, tables_dir, name) for name in ("land_rows", "land_files"))
    return comparables.comparable_sales(sales.latest_reports(rows, landed, comparables.COLUMNS))


_AREA = (
    "CASE WHEN regexp_full_match(building_area, '[0-9]+(\\.[0-9]+)?') "
    "THEN nullif(CAST(building_area AS DECIMAL(37, 18)), 0) END"
)
_PRICE = (
    "CASE WHEN regexp_full_match(unit_price, '[0-9]+(\\.[0-9]+)?') THEN nullif(CAST(unit_price AS DOUBLE), 0) END"
)
COMPARABLE_SALES_SQL = (
    f"WITH s AS (SELECT *, {ROC_DATE} AS sold, {_AREA} AS area, {_PRICE} AS price FROM ({RE_REPORTED_SALES_SQL})), "
    "p AS (SELECT a.source_file, a.line_no, b.source_file AS comparable_file, b.line_no AS comparable_line, "
    "b.price AS comparable_price, row_number() OVER (PARTITION BY a.source_file, a.line_no "
    "ORDER BY abs(a.area - b.area), b.sold DESC, b.source_file, b.line_no) AS rank "
    "FROM s a JOIN s b USING (city_code, district, building_state) "
    "WHERE b.price IS NOT NULL AND a.area IS NOT NULL AND b.area IS NOT NULL AND a.sold - b.sold BETWEEN 1 AND 365) "
    "SELECT source_file, line_no, rank, comparable_file, comparable_line, comparable_price FROM p WHERE rank <= 5"
)


def price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale's price per square metre beside an estimate learned from other sales."""
    return estimates.price_estimates(re_reported_sales(spark, tables_dir))
