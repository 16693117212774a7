"""Generated CSV texts and integers against the plain-Python versions."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estate_analytics.functions import chinese_numeral
from estate_analytics.schema import EXPECTED_HEADER, RECORD_COLUMNS
from estate_analytics.sources.csv_files import parse_csv_text
from tests import brute_force

# Made-up cell texts mixing Chinese, commas, quotes, line breaks and spaces.
cells = st.text(alphabet=st.sampled_from(list('ab 區樓,"\n\r\t1')), max_size=8)
records = st.lists(st.lists(cells, min_size=1, max_size=14), min_size=0, max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_csv(header, rows, line_end):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
    writer.writerow(header)
    for row in rows:
        writer.writerow(row)
    return buffer.getvalue()


@SETTINGS
@given(records, st.sampled_from(["\n", "\r\n"]), st.booleans(), st.permutations(EXPECTED_HEADER))
def test_generated_csv_matches_csv_module(spark, rows, line_end, bom, header):
    text = ("\ufeff" if bom else "") + to_csv(list(header), rows, line_end)
    expected = [
        ("f", number, *[values[c] for c in RECORD_COLUMNS])
        for number, values in brute_force.bound_records(text)
    ]
    df = spark.createDataFrame([("f", text)], "path string, content string")
    got = [tuple(r) for r in parse_csv_text(df).orderBy("record_no").collect()]
    assert got == expected


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-(10**8) - 5, max_value=10**8 + 5), min_size=1, max_size=50))
def test_generated_numerals(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(chinese_numeral("v")).collect()]
    assert got == [brute_force.spell_number(v) for v in values]
