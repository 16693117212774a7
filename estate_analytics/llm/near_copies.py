"""Near copies of texts by SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks of bits.  When two of them differ in at most d
bits, some choice of blocks is equal in both, so all close pairs meet in the
join on those blocks, where their Hamming distance is verified.  Equal
fingerprints are one row throughout, and every group of equal blocks passes on a
spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import let_go, lower_ascii, text_blocks, word_bounds
from estate_analytics.llm.components import connected_components
from estate_analytics.llm.rows import identified, matching
from estate_analytics.workspace import broadcast_if_small, materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
# A group of more fingerprints with equal blocks is cut again by its other bits.
MAX_GROUP = 10_000
MAX_BROADCAST_ROWS = 100_000
MAX_DROPPED_ROWS = 1_000_000


def _majority(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row of hashes, a value with the bits set that over half of them have."""
    out = np.zeros(len(rows) - 1, np.uint64)
    full = np.flatnonzero(rows[1:] > rows[:-1])
    if len(full) == 0:
        return out
    half = (rows[1:] - rows[:-1])[full] // 2
    for bit in range(64):
        set_bits = ((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32)
        over = np.add.reduceat(set_bits, rows[:-1][full]) > half
        out[full] |= over.astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS
) -> DataFrame:
    """``key`` and the 64-bit SimHash of each text over its shingles of ``words`` words.

    A-Z are lowered.  Repeated shingles count each time; a text of fewer words
    is one shingle, and NULL or a text without words has the fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        let_go()
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1), 1 << 20):
                lowered = lower_ascii(data)
                starts, ends, first = word_bounds(lowered, offsets)
                # The words again, with one space between any two.
                lengths = ends - starts
                at = np.concatenate([[0], np.cumsum(lengths + 1)])
                spaced = np.full(at[-1], 32, np.uint8)
                moved = np.repeat(starts - at[:-1], lengths + 1) + np.arange(at[-1])
                letters = np.ones(at[-1], bool)
                letters[at[1:] - 1] = False
                spaced[letters] = lowered[moved[letters]]
                joined = spaced.tobytes()
                hashes, rows = [], [0]
                heads, tails = at[:-1].tolist(), (at[1:] - 1).tolist()
                for a, b in pairwise(first.tolist()):
                    if b - a >= words:
                        spans = zip(heads[a : b - words + 1], tails[a + words - 1 : b], strict=True)
                        hashes += [digest(joined[x:y], 42) for x, y in spans]
                    elif b > a:
                        hashes.append(digest(joined[heads[a] : tails[b - 1]], 42))
                    rows.append(len(hashes))
                found = _majority(np.array(hashes, np.uint64), np.array(rows))
                keys = batch.column(0).slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(found.view(np.int64))], [key, "simhash"]
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, simhash long")


def block_masks(bits: list[int], differing: int, shared: int) -> list[int]:
    """Masks of ``shared`` blocks, one of which is equal in any two values that differ
    in at most ``differing`` of the given bits."""
    blocks = np.array_split(np.array(bits), differing + shared)
    masks = [sum(1 << int(b) for b in block) for block in blocks]
    return [sum(chosen) for chosen in combinations(masks, shared)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _forest(batches: Iterator[pa.RecordBatch], differing: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect what is close within each run of equal (mask, block)."""
    tables = [x for x in batches if x.num_rows]
    if not tables:
        return
    table = pa.Table.from_batches(tables)
    masks, blocks, values = (table.column(i).to_numpy() for i in range(3))
    order = np.lexsort((values, blocks, masks))
    masks, blocks, values = masks[order], blocks[order], values[order]
    root = np.arange(len(values))
    alive = np.arange(len(values) - 1)
    step = 1
    while len(alive):
        alive = alive[alive + step < len(values)]
        other = alive + step
        same = (masks[alive] == masks[other]) & (blocks[alive] == blocks[other])
        alive = alive[same]
        other = alive + step
        distance = np.bitwise_count((values[alive] ^ values[other]).view(np.uint64))
        near = distance <= differing
        _unite(root, alive[near], other[near])
        step += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    pairs = [pa.array(values[linked]), pa.array(values[root[linked]])]
    yield pa.RecordBatch.from_arrays(pairs, ["a", "b"])


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of a[i] and b[i] for all i; roots are the smallest members."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            higher = root[root]
            if np.array_equal(higher, root):
                break
            root[:] = higher


def near_links(values: DataFrame, differing: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct ``simhash`` values within ``differing`` bits."""
    everything = list(range(64))
    coarse = block_masks(everything, differing, 2)
    fine = {
        mask: [
            mask | other
            for other in block_masks([b for b in everything if not mask >> b & 1], differing, 2)
        ]
        for mask in coarse
    }

    def dealt(df: DataFrame, masks) -> DataFrame:
        return df.withColumn("mask", F.explode(masks)).withColumn(
            "block", F.col("simhash").bitwiseAND(F.col("mask"))
        )

    rows = dealt(values, F.array(*[F.lit(_signed(x)) for x in coarse]))
    sizes = materialize(
        rows.groupBy("mask", "block").agg(F.count("*").alias("members")).where("members > 1"),
        "blocks",
    )
    large = sizes.where(F.col("members") > MAX_GROUP).select("mask", "block")
    some = sizes.where(F.col("members") <= MAX_GROUP).select("mask", "block")
    meeting = rows.join(some, ["mask", "block"], "left_semi")
    if not large.isEmpty():
        again = rows.join(broadcast_if_small(large, MAX_BROADCAST_ROWS), ["mask", "block"])
        finer = F.create_map(
            *[
                F.lit(x)
                for mask, masks in fine.items()
                for x in (_signed(mask), [_signed(m) for m in masks])
            ]
        )
        again = again.select("simhash", finer[F.col("mask")].alias("masks"))
        meeting = meeting.unionByName(dealt(again, F.col("masks")).select("mask", "block", "simhash"))
    ordered = meeting.select("mask", "block", "simhash").repartition("mask", "block")
    return ordered.mapInArrow(lambda x: _forest(x, differing), "a long, b long").distinct()


def near_groups(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    differing: int = MAX_BITS,
) -> DataFrame:
    """Each row's fingerprint and group: ``key``, simhash, component_id.

    component_id is the smallest key that links of close fingerprints reach from
    the row, its own included.  Texts without words have equal fingerprints and
    form a group like any other; an empty table gives an empty result.
    """
    marked = materialize(fingerprints(df, key, text, words), "fingerprints")
    values = marked.groupBy("simhash").agg(F.min(key).alias("least"))
    values = materialize(values, "distinct_fingerprints")
    found = connected_components(near_links(values.select("simhash"), differing))
    grouped = values.join(found.withColumnRenamed("node", "simhash"), "simhash", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "simhash"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = grouped.join(least, "component").select("simhash", "component_id")
    return marked.join(labels, "simhash").select(key, "simhash", "component_id")


def without_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay when every group of near copies keeps one.

    The row with the smallest key stays.  Rows that agree in key and text stay or
    go together; different texts under one key are told apart.
    """
    groups = near_groups(identified(df, key, text), "id")
    dropped = materialize(groups.where("id != component_id").select("id"), "near_copies")
    return matching(df, dropped, key, text, MAX_DROPPED_ROWS, "left_anti")
