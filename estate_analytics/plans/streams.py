"""Streaming jobs run to completion over the landed tables.

A table stored as a folder of files is streamed from that folder; one stored as
a single file is the one landed file of the tables folder.  Everything landed is
processed with an available-now trigger, and the final output is returned.  In
production the same start functions run on a landing folder with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.plans.search import FLOOR_LABELS_SQL
from estate_analytics.plans.sql_fragments import NOT_LABEL
from estate_analytics.sources.tables import read_table
from estate_analytics.streaming import archive_ingest, search_answers
from estate_analytics.streaming import search_alerts as alerts
from estate_analytics.workspace import new_run_dir


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    table = read_table(spark, tables_dir, name)
    # Old files count however much younger the newest one is.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if [x.rsplit("/", 1)[-1] for x in table.inputFiles()] == [f"{name}.parquet"]:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def archive_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed archives ingested as a stream; returns the resulting store.

    A later run with the same ``root`` resumes after the last finished batch.
    """
    root = root or new_run_dir(spark, "archive-stream")
    query = archive_ingest.start_archive_ingest(
        _table_stream(spark, tables_dir, "season_archives"), root, available_now=True
    )
    query.awaitTermination()
    return archive_ingest.read_ingested(spark, root)


def search_request_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Logged searches answered as a stream; returns the final answers.

    A later run with the same ``root`` resumes after the last finished batch.
    """
    root = root or new_run_dir(spark, "search-stream")
    query = search_answers.start_search_answers(
        _table_stream(spark, tables_dir, "search_requests"),
        read_table(spark, tables_dir, "land_rows"),
        root,
        available_now=True,
    )
    query.awaitTermination()
    return search_answers.read_answers(spark, root)


def search_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Logged searches alerted to matching sales that landed later; returns all alerts.

    A later run with the same ``root`` resumes after the last finished batch.
    """
    root = root or new_run_dir(spark, "search-alerts")
    query = alerts.start_search_alerts(
        _table_stream(spark, tables_dir, "search_requests"),
        _table_stream(spark, tables_dir, "land_rows"),
        read_table(spark, tables_dir, "land_files"),
        root,
        available_now=True,
    )
    query.awaitTermination()
    return alerts.read_alerts(spark, root)


SEARCH_ALERTS_SQL = (
    "WITH r AS (SELECT DISTINCT ON (source_file, line_no) *, "
    "left(regexp_extract(source_file, '[^/]*$'), 1) AS city_code FROM land_rows "
    f"WHERE {NOT_LABEL}), "
    "t AS (SELECT source_file, max(modification_time) AS landed FROM land_files GROUP BY 1), "
    "e AS (SELECT * FROM r LEFT JOIN t USING (source_file) QUALIFY row_number() OVER (PARTITION BY city_code, "
    "serial_no, CASE WHEN serial_no IS NULL THEN source_file || '|' || line_no END "
    "ORDER BY landed NULLS FIRST, source_file, line_no) = 1), "
    f"l AS (SELECT floors, label FROM ({FLOOR_LABELS_SQL})) "
    "SELECT area_name, building_type, floors, source_file, line_no, count(DISTINCT request_id) AS requests "
    "FROM search_requests JOIN l USING (floors) JOIN e ON district = area_name AND total_floors = label "
    "AND building_state LIKE '%' || building_type || '%' AND requested_at < landed "
    "WHERE city_code IN ('A', 'B', 'E', 'F', 'H') GROUP BY ALL"
)
