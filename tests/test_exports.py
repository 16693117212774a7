"""JSON exports and the date quarantine against plain-Python builds."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from estate_analytics.operators import quality
from estate_analytics.plans import rows
from estate_analytics.schema import LAND_ROW_COLUMNS
from estate_analytics.sources.tables import read_table
from tests.conftest import tables

COMPACT = {"ensure_ascii": False, "separators": (",", ":")}


def land_rows(scale):
    return duckdb.sql(f"SELECT * FROM '{tables(scale)}/land_rows.parquet'").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_records_and_arrays(spark, scale):
    source = land_rows(scale)
    expected_objects = sorted(json.dumps(dict(zip(LAND_ROW_COLUMNS, r)), **COMPACT) for r in source)
    expected_arrays = sorted(json.dumps(list(r), **COMPACT) for r in source)
    objects = rows.json_records(spark, tables(scale)).collect()
    arrays = rows.json_row_arrays(spark, tables(scale)).collect()
    assert sorted(r.json for r in objects) == expected_objects
    assert sorted(r.json for r in arrays) == expected_arrays
    assert all(json.loads(r.json)["source_file"] == r.source_file for r in objects[:50])


def test_quarantine_strict_run_fails_after_writing(spark, scratch):
    problems = quality.roc_date_problems(read_table(spark, tables("odd"), "land_rows"))
    path = os.path.join(scratch, "quarantine")
    with pytest.raises(ValueError, match="quarantine"):
        quality.write_quarantine(problems, path, strict=True)
    assert spark.read.parquet(path).count() == problems.count() > 0
    assert {r.reason for r in spark.read.parquet(path).collect()} == {"missing", "invalid"}
    clean = problems.limit(0)
    assert quality.write_quarantine(clean, os.path.join(scratch, "clean"), strict=True).count() == 0
