"""Removing long passages that occur more than once, by suffix sorting.

Every window of ``length`` bytes is assigned to an anchor inside it: the run of
``GRAM`` bytes with the smallest hash.  Equal windows have equal anchors in equal
places, so stretches of text around equal anchors go to the same task, aligned
at the anchor.  There the suffixes of all stretches are sorted by induction from
right to left: the order of the suffixes that start one byte earlier follows from
the order just found and the bytes in front of it, and so do the lengths of the
prefixes that neighbours have in common.  A window is repeated when it shares
``length`` bytes with a neighbour.

Stretches arrive through Spark's sort, which keeps them on disk, and are worked
off a few thousand at a time, whole anchors together, so memory does not grow
with the shard.  Equal stretches are sent once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estate_analytics.llm.arrays import hash_sums, let_go, slices, span_hashes, text_blocks
from estate_analytics.llm.rows import identified, identity
from estate_analytics.workspace import broadcast_if_small, materialize

LENGTH = 400
GRAM = 128
# Stretches sorted together; more only where one anchor has more.
TOGETHER = 4_096
# An anchor with more different stretches than this is split by whole windows.
MAX_VARIANTS = 2_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_RUNS = 200_000
# Bytes of text looked at together.
CHUNK = 1 << 19
PLACE = np.uint64((1 << 24) - 1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of windows with the same anchor.

    Returns the row, the first and last window start, the anchor's place (all in
    ``data``), the anchor's hash and the hash of the bytes that the run covers.
    """
    gram = min(GRAM, max(1, length // 3))
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2
    sums = hash_sums(data)
    places = np.arange(len(data) - gram + 1)
    hashes = span_hashes(sums, places, places + gram)
    # Of equal hashes the last one counts, in every text alike.
    least = _sliding_least((hashes & ~PLACE) | (PLACE - places.astype(np.uint64)), length - gram + 1)
    anchors = (PLACE - (least & PLACE)).astype(np.int64)
    crossing = np.zeros(len(data) + 1, np.int32)
    borders = offsets[1:-1]
    np.add.at(crossing, np.maximum(borders - length + 1, 0), 1)
    np.add.at(crossing, borders, -1)
    whole = np.cumsum(crossing)[: len(anchors)] == 0
    change = np.ones(len(anchors) + 1, bool)
    change[1:-1] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change[:-1] & whole)
    last = np.flatnonzero(change[1:] & whole)
    rows = np.searchsorted(offsets, first, side="right") - 1
    at = anchors[first]
    return [rows, first, last, at, hashes[at], span_hashes(sums, first, last + length)]


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    let_go()
    names = ["id", "first", "last", "anchor", "gram", "content"]
    for batch in batches:
        for row, _, data, offsets in text_blocks(batch.column(1), CHUNK):
            for low in range(0, max(len(data) - length + 1, 1), CHUNK):
                part = data[low : low + CHUNK + length - 1]
                inside = np.clip(offsets - low, 0, len(part))
                rows, first, last, at, gram, content = anchored_stretches(part, inside, length)
                shift = low - offsets[rows]
                columns = [batch.column(0).take(pa.array(rows + row))]
                columns += [pa.array((x + shift).astype(np.int32)) for x in (first, last, at)]
                columns += [pa.array(x.view(np.int64)) for x in (gram, content)]
                yield pa.RecordBatch.from_arrays(columns, names)


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each listed stretch, or the hashes of its windows where an anchor is crowded."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    kinds.append(pa.list_(pa.int64()))
    names = ["gram", "content", "copies", "back", "windows", "piece", "hashes"]
    for batch in (part for whole in batches for part in slices(whole, 100)):
        out = []
        for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
            data, sums = (text.as_py() or "").encode(), None
            for x in wanted.as_py():
                first, last = x["first"], x["last"]
                piece, hashes = data[first : last + length], None
                if x["variants"] > MAX_VARIANTS:
                    sums = hash_sums(np.frombuffer(piece, np.uint8))
                    starts = np.arange(last - first + 1)
                    hashes = span_hashes(sums, starts, starts + length).view(np.int64)
                    piece = None
                place = (x["anchor"] - first, last - first + 1)
                out.append((x["gram"], x["content"], x["copies"], *place, piece, hashes))
        columns = zip(*out, strict=True) if out else [[]] * 7
        arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names)


def repeated_windows(
    pieces: list[bytes], backs: np.ndarray, windows: np.ndarray, length: int
) -> np.ndarray:
    """Which windows of which piece also start in another one: a row for each place.

    Pieces are aligned ``backs`` bytes after their start; row r is the place r -
    max(backs) from there.
    """
    n, front = len(pieces), int(backs.max())
    sizes = np.array([len(x) for x in pieces])
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(n), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes + backs, sizes) + front
    # Zero stands for no byte.
    letters = np.zeros((int(place.max()) + 1, n), np.uint16)
    letters[place, owner] = flat.astype(np.uint16) + 1
    found = np.zeros((front + 1, n), bool)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int32)
    bounds = np.empty(2 * (n - 1), np.int64)
    for row in range(len(letters) - 1, -1, -1):
        ahead = letters[row][order]
        moved = np.argsort(ahead, kind="stable")
        ahead = ahead[moved]
        # The common prefix of new neighbours: this byte, and the least between their old places.
        bounds[::2], bounds[1::2] = moved[:-1] + 1, moved[1:] + 1
        least = np.minimum.reduceat(common, bounds)[::2] if n > 1 else common[:0]
        same = (ahead[1:] == ahead[:-1]) & (ahead[1:] > 0)
        common = np.zeros(n + 1, np.int32)
        common[1:n] = np.where(same, least + 1, 0)
        order = order[moved]
        if row <= front:
            found[row, order] = np.maximum(common[:-1], common[1:]) >= length
    starts = np.arange(front + 1)[:, None] - front + backs
    return found & (starts >= 0) & (starts < windows)


def _sorted_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows of each piece; pieces come ordered by anchor."""

    def runs(table: pa.Table) -> pa.RecordBatch:
        columns = {x: table.column(x).to_numpy() for x in ("copies", "back", "windows")}
        backs = columns["back"].astype(np.int64)
        pieces = table.column("piece").to_pylist()
        found = repeated_windows(pieces, backs, columns["windows"], length)
        # Equal stretches repeat each other from end to end.
        starts = np.arange(len(found))[:, None] - backs.max() + backs
        found |= (columns["copies"] > 1) & (starts >= 0) & (starts < columns["windows"])
        edges = np.diff(np.pad(found.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        owner, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        shift = backs[owner] - backs.max()
        keys = [table.column(x).combine_chunks().take(pa.array(owner)) for x in ("gram", "content")]
        spans = [pa.array((x + shift).astype(np.int32)) for x in (begin, end - 1)]
        return pa.RecordBatch.from_arrays([*keys, *spans], ["gram", "content", "begin", "until"])

    held: list[pa.RecordBatch] = []
    for batch in (part for whole in batches for part in slices(whole, 1_000)):
        held.append(batch)
        if sum(x.num_rows for x in held) < TOGETHER:
            continue
        table = pa.Table.from_batches(held)
        grams = table.column("gram").to_numpy()
        # Whole anchors only; the last one may go on in the next batch.
        whole = int(np.searchsorted(grams, grams[-1]))
        if whole:
            yield runs(table.slice(0, whole))
        held = table.slice(whole).to_batches()
    if sum(x.num_rows for x in held):
        yield runs(pa.Table.from_batches(held))


def repeated_spans(
    df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH
) -> DataFrame:
    """For each stretch with repeated windows, ``key`` and ``spans``: runs of their starts.

    A span has the first and the last start, in bytes of the UTF-8 text.  A text
    has a row for each of its stretches; spans may touch.  Keys should be unique.
    """
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    stretches = materialize(
        texts.mapInArrow(
            lambda x: _stretches(x, length),
            f"id {kind}, first int, last int, anchor int, gram long, content long",
        ),
        "stretches",
    )
    # Most anchors occur once; their stretches need not move.
    grams = stretches.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1")
    grams = materialize(grams.select("gram"), "grams")
    stretches = stretches.join(broadcast_if_small(grams, MAX_BROADCAST_ROWS), "gram", "left_semi")
    place = F.struct("id", "first", "last", "anchor")
    contents = stretches.groupBy("gram", "content").agg(
        F.count("*").alias("copies"), F.min(place).alias("sample")
    )
    contents = materialize(contents, "contents")
    variants = contents.groupBy("gram").agg(F.count("*").alias("variants"))
    shared = materialize(contents.join(variants, "gram"), "shared")
    fields = ["gram", "content", "copies", "variants", "sample.first", "sample.last"]
    wanted = shared.groupBy(F.col("sample.id").alias("id")).agg(
        F.collect_list(F.struct(*fields, "sample.anchor")).alias("wanted")
    )
    needed = broadcast_if_small(wanted.select("id"), MAX_BROADCAST_ROWS)
    pieces = (
        texts.join(needed, "id", "left_semi")
        .join(wanted, "id")
        .select("text", "wanted")
        .mapInArrow(
            lambda x: _pieces(x, length),
            "gram long, content long, copies long, back int, windows int,"
            " piece binary, hashes array<long>",
        )
    )
    crowded = not shared.where(F.col("variants") > MAX_VARIANTS).isEmpty()
    if crowded:
        pieces = materialize(pieces, "pieces")
    found = (
        pieces.where("piece is not null")
        .drop("hashes")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(
            lambda x: _sorted_out(x, length), "gram long, content long, begin int, until int"
        )
    )
    if crowded:
        windows = pieces.where("piece is null").select(
            "gram", "content", "copies", F.posexplode("hashes").alias("begin", "window")
        )
        places = windows.groupBy("gram", "window").agg(F.sum("copies").alias("places"))
        again = windows.join(places.where("places > 1"), ["gram", "window"])
        # Windows in a row make one run.
        order = F.row_number().over(Window.partitionBy("gram", "content").orderBy("begin"))
        again = again.select("gram", "content", "begin", (F.col("begin") - order).alias("run"))
        runs = again.groupBy("gram", "content", "run").agg(F.min("begin"), F.max("begin"))
        found = found.union(runs.drop("run"))
    # One row for each stretch, so a stretch with many copies makes no more rows than it has.
    runs = found.groupBy("gram", "content").agg(
        F.collect_list(F.struct("begin", "until")).alias("runs")
    )
    runs = broadcast_if_small(materialize(runs, "runs"), MAX_BROADCAST_RUNS)
    moved = F.transform(
        "runs",
        lambda x: F.struct(
            (F.col("first") + x["begin"]).alias("first"), (F.col("first") + x["until"]).alias("last")
        ),
    )
    return stretches.join(runs, ["gram", "content"]).select(F.col("id").alias(key), moved.alias("spans"))


def _kept_bytes(
    data: np.ndarray, spans: list[tuple[int, int]], length: int, least_words: int
) -> tuple[np.ndarray, int]:
    """The bytes outside all windows that start in the spans, and the number of removed runs.

    Runs with fewer words stay, where words are what white space separates.
    """
    edges = np.zeros(len(data) + 1, np.int32)
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    np.add.at(edges, first, 1)
    np.add.at(edges, last + length, -1)
    gone = np.cumsum(edges)[:-1] > 0
    borders = np.flatnonzero(np.diff(np.pad(gone.astype(np.int8), 1))).reshape(-1, 2)
    removed = 0
    for start, end in borders.tolist():
        if least_words and len(data[start:end].tobytes().split()) < least_words:
            gone[start:end] = False
        else:
            removed += 1
    return data[~gone], removed


def without_repeats(
    df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH
) -> DataFrame:
    """``key``, n_bytes, n_removed, n_spans and the remaining bytes (``kept``) of each text.

    Each byte goes that a string of ``length`` bytes covers which also starts
    anywhere else in the table, the same text included.  NULL counts as an empty
    text; texts shorter than ``length`` stay as they are.  Every row counts, also
    where keys or whole rows are repeated.  Removal may cut a character of
    several bytes in two.
    """
    cut = _cut_rows(df.select(key, text), key, text, length, 0, as_text=False)
    return cut.select(f"row.{key}", "n_bytes", "n_removed", "n_spans", "kept")


def cut_repeats(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    least_words: int = 0,
) -> DataFrame:
    """``df`` with every text cut as by ``without_repeats``, all rows and columns kept.

    Stretches of fewer than ``least_words`` words stay.  A character that the cut
    would halve goes as a whole; NULL becomes empty.
    """
    cut = _cut_rows(df, key, text, length, least_words, as_text=True)
    places = [F.col("kept" if x == text else f"row.`{x}`").alias(x) for x in df.columns]
    return cut.select(places)


def _cut_rows(
    df: DataFrame, key: str, text: str, length: int, least_words: int, as_text: bool
) -> DataFrame:
    """``row``, all columns but the text, beside the counts of removed bytes and what is left."""
    spans = repeated_spans(identified(df, key, text), "id", "text", length)
    gathered = spans.groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    others = F.struct(*[F.col(f"`{x}`") for x in df.columns if x != text])
    texts = df.select(identity(key, text).alias("id"), others.alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            out = []
            for value, found in zip(batch.column(1), batch.column(2), strict=True):
                data = (value.as_py() or "").encode()
                kept, runs = data, 0
                if found.is_valid:
                    pairs = list(zip(*(found.values.field(i).to_pylist() for i in (0, 1)), strict=True))
                    rest, runs = _kept_bytes(np.frombuffer(data, np.uint8), pairs, length, least_words)
                    kept = rest.tobytes()
                out.append((len(data), len(data) - len(kept), runs, kept))
            if as_text:
                out = [(*x, rest.decode("utf-8", "ignore")) for *x, rest in out]
            kinds = [pa.int64()] * 3 + [pa.string() if as_text else pa.binary()]
            columns = [pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)]
            names = ["row", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kinds = StructType([texts.schema["row"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        kinds.add(name, "long")
    kinds.add("kept", "string" if as_text else "binary")
    return texts.join(gathered, "id", "left").select("row", "text", "spans").mapInArrow(run, kinds)
