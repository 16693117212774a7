"""Type inference over all values and the cast it drives."""

from __future__ import annotations

import re

import duckdb

from estate_analytics.operators import prepare, profiling
from estate_analytics.sources.tables import read_table
from tests.conftest import tables


def brute_force_type(values):
    present = [v for v in values if v is not None]
    if not present:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", v) for v in present):
        return "double"
    return "string"


def test_fixture_columns(spark):
    df = spark.createDataFrame(
        [("12", "1", "1", None, "x"), (None, "1.5", "1d", None, "99999999999999999999")],
        "a string, b string, c string, d string, e string",
    )
    types = {r.column_name: r.data_type for r in profiling.infer_types(df).collect()}
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "string", "e": "string"}
    cast = profiling.apply_types(df, profiling.infer_types(df))
    assert [f.dataType.simpleString() for f in cast.schema.fields] == ["bigint", "double", "string", "string", "string"]


def test_land_rows_types_match_brute_force(spark):
    for scale in ("sf0.01", "odd"):
        data = prepare.drop_label_rows(read_table(spark, tables(scale), "land_rows"))
        got = {r.column_name: r.data_type for r in profiling.infer_types(data).collect()}
        path = f"{tables(scale)}/land_rows.parquet"
        rows = duckdb.sql(
            f"SELECT * FROM '{path}' WHERE district IS NOT NULL "
            "AND district <> 'The villages and towns urban district'"
        ).fetchall()
        columns = data.columns
        expected = {}
        for i, c in enumerate(columns):
            if c == "line_no":
                expected[c] = "bigint"
            elif c == "roc_date":
                expected[c] = "string"
            else:
                expected[c] = brute_force_type([r[i] for r in rows])
        assert got == expected
        assert list(got) == columns
