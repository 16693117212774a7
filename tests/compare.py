"""Comparing Spark results with SQL statements of the same results, run by DuckDB."""

from __future__ import annotations

import datetime
import json
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("land_rows", "season_archives", "csv_files", "search_requests", "land_files")


def normalize(value):
    """A hashable, engine-neutral form of a result value."""
    if isinstance(value, Row):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, [tuple(normalize(v) for v in row) for row in cursor.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in row) for row in df.collect()]


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> int:
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).items())[:5]
        only_d = list((d_count - s_count).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\n"
            f"only in spark: {json.dumps(only_s, ensure_ascii=False, default=str)[:2000]}\n"
            f"only in sql: {json.dumps(only_d, ensure_ascii=False, default=str)[:2000]}"
        )
    return len(s_rows)
