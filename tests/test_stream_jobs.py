"""Stream jobs over tables of several files, stopped first starts, and split outputs."""

from __future__ import annotations

import os

from estate_analytics.operators import search as matching
from estate_analytics.plans import search, streams
from estate_analytics.sinks import write_parts
from estate_analytics.streaming import archive_ingest, search_answers
from estate_analytics.workspace import materialize
from tests.conftest import tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def _in_several_files(spark, scratch):
    source = tables("sf0.001")
    for name in ("land_rows", "search_requests"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_search_stream_reads_every_file_of_a_table(spark, scratch):
    folder = _in_several_files(spark, scratch)
    answers = _rows(streams.search_request_stream(spark, folder))
    assert answers and answers == _rows(search.search_request_batch(spark, folder))


def test_half_written_positions_are_written_again(spark, scratch):
    folder = _in_several_files(spark, scratch)
    root = f"{scratch}/answers"
    os.makedirs(f"{root}/positions/_temporary/0")
    query = search_answers.start_search_answers(
        spark.readStream.schema("request_id long, requested_at timestamp_ntz, area_name string,"
                                " building_type string, floors long")
        .parquet(f"{folder}/search_requests.parquet"),
        spark.read.parquet(f"{folder}/land_rows.parquet"),
        root,
        available_now=True,
    )
    query.awaitTermination()
    expected = _rows(search.search_request_batch(spark, folder))
    assert _rows(search_answers.read_answers(spark, root)) == expected


def test_store_is_empty_before_any_archive(spark, scratch):
    assert archive_ingest.read_ingested(spark, f"{scratch}/none").isEmpty()


def test_part_without_documents_leaves_no_old_lines(spark, scratch):
    both = spark.createDataFrame([(1, "{}"), (2, "[]")], "part int, document string")
    write_parts(both, scratch)
    assert set(write_parts(both.filter("part = 1"), scratch)) == {1}
    assert spark.read.text(f"{scratch}/result-part2").isEmpty()


def test_matches_are_passed_on_ungrouped(spark):
    """Made-up records, one of them read twice."""
    kind = "source_file string, line_no long, district string, total_floors string, building_state string"
    rows = spark.createDataFrame([("f", 3, "d", "l", "ab"), ("f", 3, "d", "l", "ab"), ("f", 4, "d", "l", "b")], kind)
    asked = "area_name string, building_type string, floors long, label string"
    searches = spark.createDataFrame([("d", "a", 1, "l"), ("d", "b", 1, "l")], asked)
    positions = materialize(matching.counted_positions(rows), "positions")
    found = matching.match_searches(searches, positions)
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.building_type, r.line_no, r.copies) for r in found.collect()) == [("a", 3, 2), ("b", 3, 2), ("b", 4, 1)]
