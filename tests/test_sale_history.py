"""Comparable sales, price estimates, record versions and misspelled records against plain versions."""

from __future__ import annotations

import re
import statistics
import unicodedata
from collections import defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from estate_analytics.functions.numerals import LOW_NUMERAL, NUMERAL, chinese_numeral, floor_label
from estate_analytics.operators import comparables, history
from estate_analytics.plans import ingest, reports, sales
from estate_analytics.schema import CITY_NAMES, RECORD_COLUMNS
from tests import brute_force
from tests.compare import assert_same_rows
from tests.conftest import tables
from tests.test_releases import archived, rows_of, table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparable_sales_match_sql(spark, scale):
    assert assert_same_rows(sales.comparable_sales(spark, tables(scale)), sales.COMPARABLE_SALES_SQL, tables(scale)) > 0


def test_narrow_search_finds_the_same_comparables(spark):
    reported = sales.re_reported_sales(spark, tables("sf0.01"))
    narrow = comparables.comparable_sales(reported, together=3)
    assert assert_same_rows(narrow, sales.COMPARABLE_SALES_SQL, tables("sf0.01")) > 0


def test_dense_sales_are_not_paired_up(spark):
    """Made-up sales of one district whose areas all lie within a few square centimetres."""
    area = F.concat(F.lit("100.0000"), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 4, "0"))
    day = F.concat(F.lit("10805"), F.lpad((F.col("id") % 20 + 1).cast("string"), 2, "0"))
    made_up = spark.range(5000).select(
        F.lit("f").alias("source_file"), F.col("id").alias("line_no"), day.alias("roc_date"), area.alias("building_area"),
        *[F.lit("1").alias(name) for name in ("city_code", "district", "building_state", "unit_price")],
    )
    found = comparables.comparable_sales(made_up)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    got = defaultdict(list)
    for row in found.orderBy("line_no", "rank").collect():
        got[row.line_no].append(row.comparable_line)
    for i in range(0, 5000, 97):
        earlier = [j for j in range(5000) if j % 20 < i % 20]
        earlier.sort(key=lambda j: (abs(i * 7919 % 5000 - j * 7919 % 5000), -(j % 20), j))
        assert got[i] == earlier[:5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_estimates_beat_the_median(spark, scale):
    rows = sales.price_estimates(spark, tables(scale)).collect()
    assert len(rows) == sales.re_reported_sales(spark, tables(scale)).count()
    assert all(r.estimate > 0 for r in rows)
    assert not any(r.held_out and r.unit_price is None for r in rows)
    median = statistics.median(r.unit_price for r in rows if r.unit_price is not None and not r.held_out)
    tested = [r for r in rows if r.held_out]
    error = statistics.mean(abs(log(r.estimate / r.unit_price)) for r in tested)
    plain = statistics.mean(abs(log(median / r.unit_price)) for r in tested)
    assert len(tested) < 300 or error <= 0.9 * plain


def test_estimates_ignore_held_out_prices(spark):
    reported = sales.re_reported_sales(spark, tables("odd"))
    before = {(r.source_file, r.line_no): r for r in sales.estimates.price_estimates(reported).collect()}
    held = sales.estimates.held_out()
    # Made-up prices for the held-out sales and made-up totals for all.
    changed = reported.withColumns(
        {"unit_price": F.when(held & F.col("unit_price").isNotNull(), "7").otherwise(F.col("unit_price")), "total_price": F.lit("1")}
    )
    for row in sales.estimates.price_estimates(changed).collect():
        assert row.estimate == pytest.approx(before[row.source_file, row.line_no].estimate, rel=1e-6)


def test_estimates_without_any_price(spark):
    unpriced = sales.re_reported_sales(spark, tables("odd")).withColumn("unit_price", F.lit(None).cast("string"))
    rows = sales.estimates.price_estimates(unpriced).collect()
    assert rows and all(r.estimate is None and not r.held_out for r in rows)


def plain_history(scale, before=None):
    """Versions by walking over each season and city's releases one by one."""
    expected = set()
    for (season, code), releases in archived(scale, "monthly_archives").items():
        by_time = {}
        for modified, path, text in sorted(releases):
            if before is None or modified < before:
                by_time[modified] = {
                    tuple(values[c] for c in RECORD_COLUMNS)
                    for _, values in brute_force.bound_records(text)
                    if brute_force.is_data(values)
                }
        valid_since = {}
        for time in sorted(by_time):
            for record in valid_since.keys() - by_time[time]:
                expected.add((season, code, *record, valid_since.pop(record), time))
            for record in by_time[time] - valid_since.keys():
                valid_since[record] = time
        expected |= {(season, code, *record, since, None) for record, since in valid_since.items()}
    return expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_history_matches_a_plain_walk(spark, scale):
    found = rows_of(ingest.record_history(spark, tables(scale)))
    assert set(found) == plain_history(scale)
    assert found and max(found.values()) == 1


def test_releases_added_in_any_order_give_the_same_history(spark, scratch):
    landed = spark.read.parquet(f"{tables('sf0.01')}/monthly_archives.parquet")
    times = sorted(modified for (modified,) in table("sf0.01", "monthly_archives", "modification_time"))
    middle = times[len(times) // 2]
    for name, first in (("forward", F.col("modification_time") < middle), ("backward", F.col("modification_time") >= middle)):
        landed.filter(first).write.parquet(f"{scratch}/{name}/monthly_archives.parquet")
        started = rows_of(ingest.record_history(spark, f"{scratch}/{name}", f"{scratch}/{name}-store"))
        if name == "forward":
            assert set(started) == plain_history("sf0.01", middle)
        whole = ingest.record_history(spark, tables("sf0.01"), f"{scratch}/{name}-store")
        assert set(rows_of(whole)) == plain_history("sf0.01")
    again = ingest.record_history(spark, tables("sf0.01"), f"{scratch}/forward-store")
    assert set(rows_of(again)) == plain_history("sf0.01")


def test_stop_while_adding_leaves_the_history_as_it_was(spark, scratch, monkeypatch):
    root = f"{scratch}/history"
    before = rows_of(ingest.record_history(spark, tables("odd"), root))

    def stop(*_):
        raise RuntimeError("made-up stop between two writes")

    with monkeypatch.context() as patch:
        patch.setattr(history.store, "publish", stop)
        with pytest.raises(RuntimeError, match="made-up stop"):
            ingest.record_history(spark, tables("sf0.01"), root)
    assert rows_of(history.read_history(spark, root)) == before


def test_numerals_are_told_from_other_texts(spark):
    numbers = spark.range(-3000, 30000).union(spark.range(99_000_000, 10**8 + 1, 997)).union(spark.range(10**8, 10**8 + 1))
    whole, low = rf"\A(?:{NUMERAL})\z", rf"\A(?:{LOW_NUMERAL})\z"
    for text in (chinese_numeral("id"), F.regexp_replace(floor_label("id"), "層$", "")):
        read = numbers.select("id", text.rlike(whole).alias("whole"), text.rlike(low).alias("low"))
        assert read.filter("not whole or low <> (id < 13)").count() == 0
    wrong = ["", "十十", "一百零", "零三", "三二", "不詳", "負", "地下二", "萬", "一百三", "一萬二百"]
    assert not any(re.fullmatch(NUMERAL, text) for text in wrong)


WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]")


def plain_spelling_check(rows):
    labels = {brute_force.label_of(n): n for n in range(200)} | {"一" + brute_force.label_of(n): n for n in range(10, 20)}
    low = {brute_force.label_of(n) for n in range(1, 13)}
    found = {}
    for file, line, district, *cells in rows:
        if district is None or file.rsplit("/", 1)[-1][:1] not in CITY_NAMES:
            continue
        meant = [None if x is None else WHITE_SPACE.sub("", unicodedata.normalize("NFKC", x)) for x in cells]
        meant = [None if x is None else x.replace("楼", "樓").replace("层", "層") for x in meant]
        results = []
        for use, kind, _ in (cells, meant):
            results.append([use == "住家用", "住宅大樓" in (kind or "")])
        stored = cells[2] is not None and cells[2] not in low
        results[0].append(stored)
        digits = re.fullmatch("([0-9]+)層", meant[2] or "")
        number = int(digits[1]) if digits else labels.get(meant[2])
        results[1].append(stored if number is None else number >= 13)
        if all(results[0]) != all(results[1]):
            names = ("main_use", "building_state", "total_floors")
            causes = [name for name, a, b in zip(names, *results, strict=True) if a != b]
            found[file, line] = ("missed" if all(results[1]) else "wrongly included", causes)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spelling_check_matches_plain_rules(spark, scale):
    columns = "source_file, line_no, district, main_use, building_state, total_floors"
    expected = plain_spelling_check(table(scale, "land_rows", columns))
    got = reports.report_spelling_check(spark, tables(scale)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == expected
    assert len(got) == len(expected) > 0
