"""Fill-in-the-middle examples, made by exchanging blocks of a text in place.

A text is cut after two of its lines into prefix, middle and suffix.  Sentinels go
in front of the three parts in one buffer, and neighbouring blocks change places by
reversing each of them and then both together.  The same exchange undoes itself, so
the text comes back exactly from the example and the name of its form.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import let_go, slices

# Marks in front of the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
SEED = 7
# Percent of the texts that are rearranged, and of those that begin with the suffix.
RATE, SUFFIX_FIRST = 100, 50


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Swaps the blocks before and after ``border`` in place by three reversals."""
    for low, high in ((start, border), (border, end), (start, end)):
        part = buffer[low:high]
        part.reverse()
        buffer[low:high] = part


def rearranged(text: bytes, cuts: tuple[int, int], form: str, marks: list[bytes]) -> bytearray:
    """The example of a form: psm (prefix, suffix, middle) or spm (suffix, prefix, middle)."""
    before, after, between = marks
    buffer = bytearray(text)
    # From the back, so that the cuts stay right.
    buffer[cuts[1] : cuts[1]] = after
    buffer[cuts[0] : cuts[0]] = between
    buffer[0:0] = before
    middle = len(before) + cuts[0]
    suffix = len(before) + len(between) + cuts[1]
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return buffer


def restored(example: bytes, form: str, marks: list[bytes]) -> bytearray:
    """The text that ``rearranged`` made the example of."""
    before, after, between = marks
    buffer, end = bytearray(example), len(example)
    if form == "psm":
        middle, border = buffer.find(after), buffer.find(between)
        exchange(buffer, middle, border, end)
        suffix = middle + end - border
    else:
        border = buffer.find(before)
        middle = buffer.find(between, border) - border
        exchange(buffer, 0, border, end)
        suffix = end - border
    del buffer[suffix : suffix + len(after)]
    del buffer[middle : middle + len(between)]
    del buffer[: len(before)]
    return buffer


def _letters(data: np.ndarray) -> int:
    """Code points of UTF-8 bytes: all bytes but those that continue a character."""
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def infill_examples(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = SEED,
    rate: int = RATE,
    suffix_first: int = SUFFIX_FIRST,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """``key``, n (lines), form, prefix_chars, middle_chars and the ``output`` of each text.

    A checksum of the seed and the key decides on the cuts and the form, so rows
    with one key are cut by the same draws.  NULL counts as an empty text, and a
    NULL key as an empty one.  Texts that are empty, hold a sentinel or are not
    drawn stay as they are: form ``plain``, without lengths.
    """
    marks = [x.encode() for x in sentinels]

    def example(name: bytes, data: bytes) -> tuple:
        first, second, drawn, order = struct.unpack(">4I", hashlib.sha256(name).digest()[:16])
        letters = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(letters == 10) + 1
        if data and data[-1] != 10:
            ends = np.append(ends, len(data))
        n = len(ends)
        if not data or drawn % 100 >= rate or any(x in data for x in marks):
            return n, "plain", None, None, data
        lines = sorted((first % (n + 1), second % (n + 1)))
        low, high = (int(ends[x - 1]) if x else 0 for x in lines)
        form = "spm" if order % 100 < suffix_first else "psm"
        output = bytes(rearranged(data, (low, high), form, marks))
        return n, form, _letters(letters[:low]), _letters(letters[low:high]), output

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = [key, "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in (part for whole in batches for part in slices(whole)):
            rows = zip(batch.column(1), batch.column(2), strict=True)
            out = [example(name.as_py(), data.as_py()) for name, data in rows]
            columns = zip(*out, strict=True) if out else [[]] * len(kinds)
            arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    kind = df.schema[key].dataType.simpleString()
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    found = df.select(F.col(key), name.cast("binary").alias("name"), data.alias("data")).mapInArrow(
        run,
        f"`{key}` {kind}, n long, form string, prefix_chars long, middle_chars long, output binary",
    )
    return found.withColumn("output", F.col("output").cast("string"))


def restored_texts(
    df: DataFrame,
    output: str = "output",
    form: str = "form",
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """``df`` with the original text of every example in the column ``restored``."""
    marks = [x.encode() for x in sentinels]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            pairs = zip(batch.column("_example"), batch.column("_form"), strict=True)
            texts = [
                data.as_py() if kind.as_py() == "plain" else bytes(restored(data.as_py(), kind.as_py(), marks))
                for data, kind in pairs
            ]
            columns = [*batch.columns[:-2], pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], "restored"])

    df = df.drop("restored")
    kinds = df.withColumn("restored", F.lit(b"")).schema
    rows = df.select("*", F.col(output).cast("binary").alias("_example"), F.col(form).alias("_form"))
    return rows.mapInArrow(run, kinds).withColumn("restored", F.col("restored").cast("string"))
