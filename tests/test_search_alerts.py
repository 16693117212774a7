"""Alerts against SQL over the whole tables, also when requests and records arrive in parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estate_analytics.plans import streams
from estate_analytics.streaming import search_alerts
from tests.compare import assert_same_rows
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, scale):
    assert_same_rows(streams.search_alerts(spark, tables(scale)), streams.SEARCH_ALERTS_SQL, tables(scale))


def test_alerts_of_parts_arriving_in_any_order(spark, scratch):
    """The second part arrives after a restart; half of its files landed before those of the first."""
    source = tables("sf0.01")
    spark.read.parquet(f"{source}/land_files.parquet").write.parquet(f"{scratch}/land_files.parquet")
    for part in (1, 0):
        for name, key in (("search_requests", "request_id"), ("land_rows", "source_file")):
            chosen = F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(2)) == part
            rows = spark.read.parquet(f"{source}/{name}.parquet").filter(chosen)
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        found = streams.search_alerts(spark, scratch, f"{scratch}/root")
    assert assert_same_rows(found, streams.SEARCH_ALERTS_SQL, source) > 0
    assert assert_same_rows(streams.search_alerts(spark, scratch, f"{scratch}/root"), streams.SEARCH_ALERTS_SQL, source) > 0


def test_new_searches_and_sales_meet_once(spark, scratch, monkeypatch):
    """Where a batch brings new searches only, its sales are not matched a second time."""
    calls = []
    matching = search_alerts.matching_alerts
    monkeypatch.setattr(search_alerts, "matching_alerts", lambda *both: calls.append(1) or matching(*both))
    found = streams.search_alerts(spark, tables("sf0.001"), f"{scratch}/root")
    assert_same_rows(found, streams.SEARCH_ALERTS_SQL, tables("sf0.001"))
    assert len(calls) == 1
