"""Physical plans: no Python in the row jobs, pushed filters, pruned columns."""

from __future__ import annotations

import pytest

from estate_analytics.plans import reports, rows, search
from tests.conftest import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.high_rise_events, reports.events_by_day, reports.slots_by_city, rows.normalize_roc_dates,
     search.chinese_numerals, search.search_request_batch, rows.filter_cities],
)
def test_no_python_workers(spark, job):
    plan = plan_text(job(spark, tables("sf0.001")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark):
    plan = plan_text(rows.filter_equals(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(main_use), IsNotNull(district), EqualTo(main_use,住家用), EqualTo(district,翠堤區)]" in plan


def test_report_reads_only_needed_columns(spark):
    plan = plan_text(reports.high_rise_events(spark, tables("sf0.001")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read = scan.split("ReadSchema: ")[1]
    for unused in ("note", "serial_no", "total_price", "land_location"):
        assert unused not in read
    assert "PushedFilters" in scan and "EqualTo(main_use,住家用)" in scan


def test_timeline_uses_two_exchanges(spark):
    from estate_analytics.operators import events
    from estate_analytics.sources.tables import read_table

    sales = events.high_rise_rows(read_table(spark, tables("sf0.001"), "land_rows"))
    plan = plan_text(events.timeline_documents(sales))
    assert plan.count("Exchange hashpartitioning") == 2


def test_ingests_move_only_winning_contents_to_parse_them(spark):
    from estate_analytics.sources import archives, csv_files
    from estate_analytics.sources.tables import read_table

    landed = read_table(spark, tables("sf0.01"), "season_archives")
    downloaded = read_table(spark, tables("sf0.01"), "csv_files")
    for job in (archives.ingest_archives(landed), csv_files.ingest_csv_files(downloaded)):
        plan = plan_text(job)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        # The join picks the winners below the exchange that deals them over tasks.
        assert plan.index("REPARTITION_BY_NUM") < plan.index("BroadcastHashJoin")
    members = plan_text(archives.archive_members(landed))
    assert "Join" not in members and members.count("REPARTITION_BY_NUM") == 1


def test_files_of_one_row_group_are_parsed_by_several_tasks(spark):
    from pyspark.sql import functions as F

    from estate_analytics.sources import csv_files
    from estate_analytics.sources.tables import read_table

    downloaded = read_table(spark, tables("sf0.1"), "csv_files")
    assert downloaded.select(F.spark_partition_id()).distinct().count() == 1
    records = csv_files.csv_file_records(downloaded)
    assert records.select(F.spark_partition_id()).distinct().count() > 2


def test_season_filter_reaches_the_scan(spark):
    from estate_analytics.operators import events, prepare

    rows = spark.read.parquet(f"{tables('sf0.1')}/land_rows.parquet")
    plan = plan_text(events.timeline_documents(events.high_rise_rows(prepare.in_season(rows, "108S2"))))
    assert "StringContains(source_fi" in plan


def test_store_write_rebalances_and_tracked_reads_prune(spark, scratch):
    import os

    from estate_analytics.sources import archives, store
    from estate_analytics.sources.tables import read_table

    landed = read_table(spark, tables("sf0.01"), "season_archives")
    winners = archives.latest_members(archives.archive_inventory(landed))
    rows = archives.ingest_archives(landed, winners=winners)
    hinted = plan_text(rows.hint("rebalance", *store.PARTITIONS))
    assert "REBALANCE_PARTITIONS_BY_COL" in hinted and "hashpartitioning(season" in hinted
    root = os.path.join(scratch, "store")
    store.write_store(rows, root, releases=winners)
    sliced = store.read_slice(spark, root, store.store_schema(rows), ["108S2"], ["A"])
    plan = plan_text(sliced)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    data = [line for line in scans if "_releases" not in line]
    assert len(scans) == 2 and len(data) == 1
    assert "PartitionFilters: [" in data[0] and "108S2" in data[0].split("PartitionFilters: [")[1]
    assert sliced.count() > 0


def test_results_hold_beyond_the_broadcast_bounds(spark, monkeypatch):
    from collections import Counter

    from estate_analytics.operators import search as search_ops
    from estate_analytics.sources import archives, csv_files, store
    from estate_analytics.sources.tables import read_table

    def rows_of(df):
        return Counter(tuple(r) for r in df.collect())

    requests = read_table(spark, tables("odd"), "search_requests")
    land = read_table(spark, tables("odd"), "land_rows")
    landed = read_table(spark, tables("odd"), "season_archives")
    downloaded = read_table(spark, tables("odd"), "csv_files")
    expected = [
        rows_of(search_ops.answer_searches(requests, land)),
        rows_of(archives.ingest_archives(landed)),
        rows_of(csv_files.ingest_csv_files(downloaded)),
    ]
    for module, name in [(search_ops, "MAX_BROADCAST_SEARCHES"), (archives, "MAX_BROADCAST_MEMBERS"),
                         (csv_files, "MAX_BROADCAST_FILES"), (store, "MAX_BROADCAST_RELEASES")]:
        monkeypatch.setattr(module, name, 0)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for key in keys:
        spark.conf.set(key, "-1")
    try:
        answered = search_ops.answer_searches(requests, land)
        assert "SortMergeJoin" in plan_text(answered)
        got = [rows_of(answered), rows_of(archives.ingest_archives(landed)), rows_of(csv_files.ingest_csv_files(downloaded))]
    finally:
        for key in keys:
            spark.conf.unset(key)
    assert got == expected
