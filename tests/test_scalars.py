"""Column functions at their edges, and against plain-Python versions."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from estate_analytics.functions import (
    archive_season,
    chinese_numeral,
    city_code_of,
    city_name,
    floor_label,
    json_array,
    json_object,
    like_contains,
    roc_to_date,
    season_key,
)
from tests import brute_force


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


ROC_CASES = [
    ("1080520", datetime.date(2019, 5, 20)),
    ("990101", datetime.date(2010, 1, 1)),
    ("0990101", datetime.date(2010, 1, 1)),
    ("10101", datetime.date(1912, 1, 1)),
    ("1090229", datetime.date(2020, 2, 29)),
    ("1080229", None),
    ("1080500", None),
    ("1081301", None),
    ("0520", None),
    ("abc", None),
    ("不詳", None),
    (" 1080520", None),
    ("1080520 ", None),
    ("1080520\n", None),
    ("１０８０５２０", None),
    ("0000101", None),
    ("20190520", None),
    (None, None),
]


def test_roc_dates(spark):
    got = one_column(spark, [v for v, _ in ROC_CASES], "string", roc_to_date)
    assert got == [d for _, d in ROC_CASES]


def test_roc_dates_strict_fails_on_bad_value(spark):
    with pytest.raises(Exception, match="not a valid ROC date"):
        one_column(spark, ["1080520", "1080229"], "string", lambda c: roc_to_date(c, strict=True))
    assert one_column(spark, ["1080520", None], "string", lambda c: roc_to_date(c, strict=True)) == [
        datetime.date(2019, 5, 20),
        None,
    ]


NUMERAL_CASES = {
    0: "零", 5: "五", -5: "負五", 10: "一十", 13: "一十三", 101: "一百零一", 1001: "一千零一",
    1010: "一千零一十", 10000: "一萬", 10001: "一萬零一", 12345: "一萬二千三百四十五",
    100000: "一十萬", 100001: "一十萬零一", 101000: "一十萬一千", 100000000: "一億",
    -100000000: "負一億", 100000001: None, -100000001: None, None: None,
}


def test_numeral_vectors(spark):
    got = one_column(spark, list(NUMERAL_CASES), "bigint", chinese_numeral)
    assert got == list(NUMERAL_CASES.values())


def test_numerals_match_digit_walk(spark):
    values = list(range(0, 30001)) + [
        v for base in (10**5, 10**6, 10**7, 10**8 - 10**4) for v in range(base - 300, base + 300)
    ] + [10001000, 10000001, 10000100, 10010000, 99999999, 2**63 - 1, -(2**63), -12345]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r.v: r.n for r in df.select("v", chinese_numeral("v").alias("n")).collect()}
    wrong = [(v, got[v], brute_force.spell_number(v)) for v in values if got[v] != brute_force.spell_number(v)]
    assert not wrong, wrong[:10]


def test_floor_labels(spark):
    cases = {0: "零層", 5: "五層", 10: "十層", 13: "十三層", 21: "二十一層", 110: "一百一十層",
             100000: "十萬層", 100000000: "一億層", 100000001: None}
    assert one_column(spark, list(cases), "bigint", floor_label) == list(cases.values())


def test_season_keys(spark):
    df = spark.createDataFrame([(108, 2), (2019, 2), (2010, 4), (1000, 1)], "y int, q int")
    assert [r[0] for r in df.select(season_key("y", "q")).collect()] == ["108S2", "108S2", "99S4", "1000S1"]
    paths = ["landing/1/1082.zip", "landing/2/20192.zip", "x/994.zip", "20104.zip", "a/10001.zip", "a/b/bad.zip"]
    got = one_column(spark, paths, "string", archive_season)
    assert got == [brute_force.archive_season(p) for p in paths] == ["108S2", "108S2", "99S4", "99S4", "1000S1", None]


def test_city_codes(spark):
    paths = ["lvr/1/108S2/A_lvr_land_A.csv", "lvr/1/108S2/z_lvr_land_A.csv", "Z_lvr_land_A.csv", "lvr/x/"]
    assert one_column(spark, paths, "string", city_code_of) == ["A", "Z", "Z", None]
    assert one_column(spark, ["A", "B", "E", "F", "H", "Z", None], "string", city_name) == [
        "台北市", "台中市", "高雄市", "新北市", "桃園市", None, None,
    ]


def test_like_contains_has_no_escape_character(spark):
    values = ["住宅大樓", " 住宅大樓 ", "住宅 大樓", "住宅大楼", None, "a\\b", "100%住宅大樓", "住X大樓"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for text in ["住_大樓", "住宅大樓", "%", "\\", "a\\b", "100%住宅", "住__樓"]:
        import re as _re

        rx = _re.compile(".*".join(_re.escape(p).replace("_", ".") for p in text.split("%")), _re.S)
        expected = [v is not None and rx.search(v) is not None for v in values]
        literal = [bool(r[0]) for r in df.select(like_contains("v", text)).collect()]
        as_column = [bool(r[0]) for r in df.select(like_contains("v", F.lit(text))).collect()]
        assert literal == expected == as_column, text


def test_json_functions_match_python(spark):
    # Made-up values with quotes, a line break, a control character and Chinese text.
    rows = [(1, "甲", 1.5, None), (2, 'p "q", r\n\t\x01\\', None, "乙/丙")]
    df = spark.createDataFrame(rows, "a bigint, b string, c double, d string")
    objects = [r[0] for r in df.select(json_object("a", "b", "c", "d")).collect()]
    arrays = [r[0] for r in df.select(json_array("a", "b", "c", "d")).collect()]
    for row, obj, arr in zip(rows, objects, arrays):
        assert json.loads(obj) == dict(zip("abcd", row))
        assert json.loads(arr) == list(row)
        compact = {"ensure_ascii": False, "separators": (",", ":")}
        assert obj == json.dumps(dict(zip("abcd", row)), **compact)
        assert arr == json.dumps(list(row), **compact)
    assert arrays[0] == '[1,"甲",1.5,null]'
