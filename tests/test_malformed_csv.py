"""CSV texts with misplaced quotes keep every cell under its own header."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estate_analytics.functions.csv_text import csv_fields, csv_records
from tests import brute_force


def parsed(spark, texts):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    from pyspark.sql import functions as F

    records = table.select("i", F.posexplode(csv_records("text")).alias("n", "record"))
    out = {i: [] for i in range(len(texts))}
    for row in records.select("i", "n", csv_fields("record").alias("cells")).orderBy("i", "n").collect():
        out[row.i].append(list(row.cells))
    return [out[i] for i in range(len(texts))]


def expected(text):
    # The csv module gives no cells for a blank line; here it is one empty cell.
    return [[cell or None for cell in record] or [None] for record in brute_force.csv_rows(text)]


def test_cells_around_misplaced_quotes(spark):
    # Made-up damage: text after a closing quote, and a quote that is never closed.
    texts = ['a,b,c\nx,"abc"def,y\nz,z,z\n', 'a,b,c\nx,y,"open', 'a,b\nx,"open\nmore,of it\n', '"a""b"c"d",e']
    assert parsed(spark, texts) == [
        [["a", "b", "c"], ["x", "abcdef", "y"], ["z", "z", "z"]],
        [["a", "b", "c"], ["x", "y", "open"]],
        [["a", "b"], ["x", "open\nmore,of it\n"]],
        [['a"bc"d"', "e"]],
    ]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet='ab,"\n 大', max_size=14), min_size=40, max_size=80))
def test_any_quotes_match_the_csv_module(spark, texts):
    assert parsed(spark, texts) == [expected(t) for t in texts]
