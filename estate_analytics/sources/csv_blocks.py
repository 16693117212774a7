"""Parsing one large CSV file in many tasks.

A line break ends a record only outside quotes, so where a record starts depends on
everything before it.  Files are cut into blocks at any line breaks.  Each block says
whether it would end inside a quoted cell, once if it began outside and once if inside;
a running scan over these answers tells every block how it really begins.  Blocks are
then parsed on their own, and only the records that a border cuts are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.functions.csv_text import BYTE_ORDER_MARK, RECORD_PATTERN
from estate_analytics.workspace import broadcast_if_small, materialize

# Characters in a block, up to the next line break.
BLOCK_CHARS = 4_000_000
# Lines in a block of a file that is read from storage line by line.
BLOCK_LINES = 20_000
MAX_BROADCAST_BLOCKS = 100_000
# A quoted cell; group 1 is its closing quote, empty if the text ends before one.
_QUOTED_CELL = r'(?:^|(?<=[,\r\n]))"(?:[^"]++|"")*+("|\z)'


def text_blocks(files: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``path``, ``block`` (its number) and ``text`` of each block of the files' ``content``."""
    pattern = rf"(?s).{{1,{block_chars}}}+[^\n]*+(?:\n|\z)"
    blocks = files.select(
        "path", F.posexplode(F.regexp_extract_all("content", F.lit(pattern), 0)).alias("block", "text")
    )
    return blocks.repartition("path", "block")


def read_csv_blocks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Blocks of CSV files in storage; no file is ever one value, and many tasks read it.

    A last cell whose quote is never closed ends with a line break, whether the
    file does or not.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    block = F.struct("start", F.floor(F.col("line") / BLOCK_LINES).alias("part"))
    texts = F.sort_array(F.collect_list(F.struct("line", "value")))
    blocks = lines.groupBy("path", block.alias("block")).agg(
        F.concat(F.array_join(F.transform(texts, lambda x: x["value"]), "\n"), F.lit("\n")).alias("text")
    )
    return blocks


def _ends_open(text: Column) -> Column:
    """Whether the text ends inside a quoted cell."""
    closings = F.regexp_extract_all(text, F.lit(_QUOTED_CELL), 1)
    return F.coalesce(F.try_element_at(closings, F.lit(-1)) == "", F.lit(False))


def block_states(blocks: DataFrame) -> DataFrame:
    """Whether each block begins (``inside``) and ends (``open``) in a quoted cell; no texts."""
    ends = materialize(
        blocks.select(
            "path",
            "block",
            _ends_open(F.col("text")).alias("from_outside"),
            _ends_open(F.concat(F.lit('"'), "text")).alias("from_inside"),
        ),
        "block_ends",
    )
    # A block either settles how it ends, or keeps the state, or turns it round.
    settles = F.col("from_outside") == F.col("from_inside")
    turns = (F.col("from_outside") & ~F.col("from_inside")).cast("int")
    along = Window.partitionBy("path").orderBy("block")
    turned = ends.withColumn("turns", F.sum(turns).over(along))
    settled = F.when(settles, F.struct("from_outside", "turns"))
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    found = turned.select(
        "path",
        "block",
        "from_outside",
        "from_inside",
        F.last(settled, ignorenulls=True).over(before).alias("settled"),
        F.coalesce(F.lag("turns").over(along), F.lit(0)).alias("turned"),
    )
    since = F.col("turned") - F.coalesce("settled.turns", F.lit(0))
    inside = F.coalesce("settled.from_outside", F.lit(False)) != (since % 2 == 1)
    return found.withColumn("inside", inside).select(
        "path",
        "block",
        "inside",
        F.when(F.col("inside"), F.col("from_inside")).otherwise(F.col("from_outside")).alias("open"),
        (F.row_number().over(along) == 1).alias("first"),
    )


def block_records(blocks: DataFrame) -> DataFrame:
    """``path``, ``record_no`` (the header is 1) and the raw ``record``, as one task would find them.

    ``blocks`` has path, block (any type that sorts in the order of the file) and
    text, which ends with a line break or the file.  Paths must be unique.
    """
    states = broadcast_if_small(materialize(block_states(blocks), "block_states"), MAX_BROADCAST_BLOCKS)
    text = F.when(F.col("inside"), F.concat(F.lit('"'), "text")).otherwise(
        F.when(F.col("first"), F.regexp_replace("text", "^" + BYTE_ORDER_MARK, "")).otherwise(F.col("text"))
    )
    parsed = materialize(
        blocks.join(states, ["path", "block"]).select(
            "path", "block", "inside", "open", F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1).alias("records")
        ),
        "block_records",
    )
    begun = F.size("records") - F.col("inside").cast("int")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = parsed.select("path", "block", begun.alias("begun")).select(
        "path", "block", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("earlier")
    )
    starts = broadcast_if_small(materialize(starts, "block_starts"), MAX_BROADCAST_BLOCKS)
    last = F.size("records") - 1
    rows = parsed.join(starts, ["path", "block"]).select(
        "path",
        "block",
        "inside",
        "open",
        "earlier",
        last.alias("last"),
        F.posexplode("records").alias("at", "record"),
    )
    continued = F.col("inside") & (F.col("at") == 0)
    number = F.col("earlier") + F.col("at") + F.when(F.col("inside"), 0).otherwise(1)
    rows = rows.select(
        "path",
        "block",
        number.cast("bigint").alias("record_no"),
        # Without the quote that stood for the state before the block.
        F.when(continued, F.expr("substring(record, 2)")).otherwise(F.col("record")).alias("record"),
        (continued | (F.col("open") & (F.col("at") == F.col("last")))).alias("cut"),
    )
    parts = F.sort_array(F.collect_list(F.struct("block", "record")))
    joined = rows.where("cut").groupBy("path", "record_no").agg(
        F.array_join(F.transform(parts, lambda x: x["record"]), "").alias("record")
    )
    return rows.where("not cut").select("path", "record_no", "record").unionByName(joined)
