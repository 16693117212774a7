"""A file that many tasks parse gives the records that one task finds."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from estate_analytics.sources.csv_blocks import block_records, read_csv_blocks, text_blocks
from estate_analytics.sources.csv_files import csv_file_records, parse_csv_blocks
from estate_analytics.sources.tables import read_table
from tests import brute_force
from tests.conftest import tables


def _texts() -> list[str]:
    """Made-up texts with quotes closed, doubled, misplaced and left open."""
    rng = random.Random(4)
    parts = ['"', '""', ",", "\n", "\r\n", "\r", "a", "大b", '"x\ny"', ',"', '",']
    mixed = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]
    return ["﻿a,b\n1,2\n﻿3,4\n", 'a\n"open\n' + "more\n" * 40, "a", "\n\n\n", "a\n" * 50, *mixed]


def test_blocks_find_their_own_records(spark):
    texts = _texts()
    files = spark.createDataFrame([(str(i), x) for i, x in enumerate(texts)], "path string, content string")
    expected = {
        (str(i), n): cells
        for i, text in enumerate(texts)
        for n, cells in enumerate(brute_force.csv_rows(text.removeprefix("﻿")), 1)
    }
    from estate_analytics.functions.csv_text import csv_fields

    for size in (1, 7, 30):
        blocks = text_blocks(files, size)
        assert blocks.groupBy("path").count().agg(F.max("count")).first()[0] > 5
        whole = blocks.groupBy("path").agg(F.sum(F.length("text")).alias("n")).collect()
        assert {x.path: x.n for x in whole} == {str(i): len(x) for i, x in enumerate(texts)}
        found = block_records(blocks).select("path", "record_no", csv_fields("record").alias("cells")).collect()
        assert len(found) == len(expected)
        for row in found:
            cells = [x or None for x in expected[row.path, row.record_no]] or [None]
            assert row.cells == cells, (size, texts[int(row.path)])


def test_large_files_give_the_same_table(spark):
    files = read_table(spark, tables("sf0.001"), "csv_files")
    whole = Counter(map(tuple, csv_file_records(files).collect()))
    size = files.agg(F.expr("percentile(length(content), 0.5)")).first()[0]
    # Half of the files in blocks, then all of them.
    for block_chars in (int(size), 500):
        assert Counter(map(tuple, csv_file_records(files, block_chars).collect())) == whole


def test_files_in_storage_are_read_by_many_tasks(spark, scratch):
    note = 'a ""note""\nof two lines, '
    rows = "".join(f'區{i % 7},{i},"{note}{i}"\n' for i in range(9000))
    path = os.path.join(scratch, "A_lvr_land_A.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("鄉鎮市區,編號,備註\n" + rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        blocks = read_csv_blocks(spark, path)
        assert blocks.count() > 5
        found = parse_csv_blocks(blocks).select("record_no", "district", "serial_no", "note").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    text = note.replace('""', '"')
    assert sorted(map(tuple, found)) == [(i + 2, f"區{i % 7}", str(i), f"{text}{i}") for i in range(9000)]
