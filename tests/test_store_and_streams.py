"""The season store's rerun semantics and the streaming jobs' restarts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estate_analytics.operators import prepare
from estate_analytics.operators.search import answer_searches
from estate_analytics.plans import ingest, search
from estate_analytics.sources import archives, store
from estate_analytics.sources.tables import read_table
from estate_analytics.streaming import archive_ingest, search_answers
from tests.conftest import tables


def season_rows(spark, scale):
    rows = read_table(spark, tables(scale), "land_rows")
    return prepare.with_season(rows).select(*ingest.SEASON_STORE_COLUMNS)


def collect(df):
    return Counter(tuple(r) for r in df.collect())


def test_rerun_replaces_only_its_partitions(spark, scratch):
    rows = season_rows(spark, "sf0.01")
    root = os.path.join(scratch, "store")
    schema = store.store_schema(rows)
    store.write_store(rows, root)
    seasons = sorted(r.season for r in rows.select("season").distinct().collect())
    chosen = rows.filter(F.col("season") == seasons[0])
    store.write_store(chosen, root)
    store.write_store(chosen, root)
    assert collect(store.read_store(spark, root, schema)) == collect(rows)
    shrunk = chosen.filter(F.col("line_no") % 2 == 0)
    store.write_store(shrunk, root)
    expected = collect(rows.filter(F.col("season") != seasons[0])) + collect(shrunk)
    assert collect(store.read_store(spark, root, schema)) == expected


def test_slice_reads_only_chosen_partitions(spark, scratch):
    rows = season_rows(spark, "sf0.01")
    root = os.path.join(scratch, "store")
    store.write_store(rows, root)
    season = rows.select("season").first().season
    sliced = store.read_slice(spark, root, store.store_schema(rows), [season], ["A", "F"])
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(season" in plan.replace("`", "")
    expected = rows.filter((F.col("season") == season) & F.col("city_code").isin("A", "F"))
    assert collect(sliced.select(*rows.columns)) == collect(expected)


def land_in_batches(spark, df, folder, batches, seed):
    """Write the rows as several Parquet files, in a shuffled order of batches."""
    tagged = df.withColumn("_batch", (F.rand(seed) * batches).cast("int"))
    order = list(range(batches))
    random.Random(seed).shuffle(order)
    for position, batch in enumerate(order):
        part = tagged.filter(F.col("_batch") == batch).drop("_batch")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"staging-{position}"))
        yield position, os.path.join(folder, f"staging-{position}")


def move_parquet(staging, target, name):
    for file in os.listdir(staging):
        if file.endswith(".parquet"):
            os.replace(os.path.join(staging, file), os.path.join(target, name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_stream_survives_restarts(spark, scratch, scale):
    landed_rows = read_table(spark, tables(scale), "season_archives")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch, "ingest")
    staged = list(land_in_batches(spark, landed_rows, scratch, 3, seed=7))
    for position, staging in staged:
        move_parquet(staging, landing, f"batch-{position}.parquet")
        stream = archive_ingest.landed_archive_stream(spark, landing)
        archive_ingest.start_archive_ingest(stream, root, available_now=True).awaitTermination()
    expected = collect(archives.ingest_archives(landed_rows))
    assert collect(archive_ingest.read_ingested(spark, root)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_stream_survives_restarts(spark, scratch, scale):
    requests = read_table(spark, tables(scale), "search_requests")
    rows = read_table(spark, tables(scale), "land_rows")
    landing = os.path.join(scratch, "requests")
    os.makedirs(landing)
    root = os.path.join(scratch, "answers")
    # Land a copy of some requests again later, as a log that repeats rows.
    repeated = requests.unionByName(requests.sample(fraction=0.2, seed=3))
    for position, staging in land_in_batches(spark, repeated, scratch, 4, seed=11):
        move_parquet(staging, landing, f"batch-{position}.parquet")
        stream = search_answers.request_stream(spark, landing, files_per_batch=2)
        search_answers.start_search_answers(stream, rows, root, available_now=True).awaitTermination()
    assert collect(search_answers.read_answers(spark, root)) == collect(answer_searches(requests, rows))


def test_batch_search_counts_requests_once(spark):
    requests = read_table(spark, tables("odd"), "search_requests")
    rows = read_table(spark, tables("odd"), "land_rows")
    once = collect(answer_searches(requests, rows))
    twice = collect(answer_searches(requests.unionByName(requests), rows))
    assert once == twice and once == collect(search.search_request_batch(spark, tables("odd")))


class InjectedStop(RuntimeError):
    """A made-up failure standing for a process lost in the middle of a batch."""


def fail_once(monkeypatch, module, folder_key):
    """Make the first log write to ``folder_key`` fail after the batch's other writes."""
    original = module.write_batch_log
    state = {"failed": False}

    def flaky(rows, root, batch_id):
        if root.endswith(folder_key) and batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise InjectedStop("stopped in the middle of a batch")
        return original(rows, root, batch_id)

    monkeypatch.setattr(module, "write_batch_log", flaky)
    return state


def run_until_done(start):
    for _ in range(3):
        query = start()
        try:
            query.awaitTermination()
            return
        except Exception as error:
            assert "stopped in the middle of a batch" in str(error)
    raise AssertionError("the stream did not finish after a restart")


def test_archive_stream_recovers_from_a_stop_inside_a_batch(spark, scratch, monkeypatch):
    landed_rows = read_table(spark, tables("odd"), "season_archives")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for position, staging in land_in_batches(spark, landed_rows, scratch, 3, seed=5):
        move_parquet(staging, landing, f"batch-{position}.parquet")
    publish, state = store.publish, {"calls": 0}

    def stop_second(*args):
        """Stops the second batch after its rows are written, before they are published."""
        state["calls"] += 1
        if state["calls"] == 2:
            raise InjectedStop("stopped in the middle of a batch")
        publish(*args)

    monkeypatch.setattr(store, "publish", stop_second)
    root = os.path.join(scratch, "ingest")
    run_until_done(
        lambda: archive_ingest.start_archive_ingest(
            archive_ingest.landed_archive_stream(spark, landing), root, available_now=True
        )
    )
    assert state["calls"] > 2
    assert collect(archive_ingest.read_ingested(spark, root)) == collect(archives.ingest_archives(landed_rows))


def test_search_stream_recovers_from_a_stop_inside_a_batch(spark, scratch, monkeypatch):
    requests = read_table(spark, tables("odd"), "search_requests")
    rows = read_table(spark, tables("odd"), "land_rows")
    landing = os.path.join(scratch, "requests")
    os.makedirs(landing)
    for position, staging in land_in_batches(spark, requests, scratch, 3, seed=9):
        move_parquet(staging, landing, f"batch-{position}.parquet")
    state = fail_once(monkeypatch, search_answers, "counts")
    root = os.path.join(scratch, "answers")
    run_until_done(
        lambda: search_answers.start_search_answers(
            search_answers.request_stream(spark, landing), rows, root, available_now=True
        )
    )
    assert state["failed"]
    assert collect(search_answers.read_answers(spark, root)) == collect(answer_searches(requests, rows))


def test_failed_store_write_leaves_partitions_whole(spark, scratch):
    rows = season_rows(spark, "sf0.01")
    root = os.path.join(scratch, "store")
    schema = store.store_schema(rows)
    store.write_store(rows, root)
    before = collect(store.read_store(spark, root, schema))
    # A made-up failure: some rows fail mid-job while others are already written.
    poisoned = rows.withColumn(
        "note", F.when(F.col("line_no") == 7, F.raise_error(F.lit("made-up write failure"))).otherwise(F.col("note"))
    )
    with pytest.raises(Exception, match="made-up write failure"):
        store.write_store(poisoned, root)
    assert collect(store.read_store(spark, root, schema)) == before
    store.write_store(rows, root)
    assert collect(store.read_store(spark, root, schema)) == before


def test_release_filter_keeps_null_keys(spark, scratch):
    rows = spark.createDataFrame(
        [("p1", 3, None, "A"), ("p1", 4, None, "A"), ("p0", 3, "108S2", "F"), ("old", 3, "108S2", "F")],
        "path string, record_no bigint, season string, city_code string",
    )
    releases = spark.createDataFrame([("p1", None, "A"), ("p0", "108S2", "F")], "path string, season string, city_code string")
    root = os.path.join(scratch, "store")
    store.write_store(rows, root, releases=releases)
    got = sorted(tuple(r) for r in store.read_store(spark, root, store.store_schema(rows)).collect())
    assert got == [("p0", 3, "108S2", "F"), ("p1", 3, None, "A"), ("p1", 4, None, "A")]
