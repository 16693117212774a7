"""The tree of beginnings that conversations share.

Conversations, as sequences of turn digests, are sorted over the whole table and cut
into shards of consecutive ones.  Each shard numbers its turns by a dictionary and
inserts its distinct sequences, medians first, into a ternary search tree; one pass
over the nodes, children before parents, adds up members, leaves and savings.

A node can occur in several shards only if the first or the last sequence of a shard
begins with it.  These few nodes are merged by a digest of their beginning, and what
lies below them is added up along links to ever more distant ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import let_go, slices
from estate_analytics.workspace import broadcast_if_small, materialize

# Turns whose conversations are put into one tree together.
SHARD_TURNS = 100_000
# Members in one row of those listed for a node that several shards share.
LISTED = 500
MAX_BROADCAST_ROWS = 200_000
ROOT = bytes(16)
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

NODES = (
    "node binary, up binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, size long, ends_sha256 string, members string"
)


def turn_sequences(
    df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``key`` and the ``turns`` of each conversation in order: a digest and the text's bytes.

    NULL turns come first, and turns with one number in the order of their
    digests; NULL roles and texts count as empty.  Rows without a key belong to no
    conversation.  A conversation is one row, with 24 bytes for a turn.
    """
    who, said = (F.coalesce(F.col(x), F.lit("")) for x in (role, text))
    digest = F.unhex(F.md5(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, said)))
    size = F.octet_length(said).cast("long")
    entry = F.struct(F.col(turn).alias("turn"), digest.alias("digest"), size.alias("size"))
    turns = F.sort_array(F.collect_list(entry))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.transform(turns, lambda x: F.struct(x["digest"], x["size"])).alias("turns"))
    )


def medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle one of each range before the rest of it."""
    waiting = [(0, n)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """Sequences of numbers; node 0 is the root and stands for no child as well.

    ``low`` and ``high`` lead to siblings with smaller and larger turns, ``same`` to
    the first child looked at.  Parents always have smaller numbers than children.
    """

    def __init__(self) -> None:
        self.turn, self.low, self.same, self.high = [-1], [0], [0], [0]
        self.above, self.depth = [-1], [0]

    def insert(self, sequence: list[int]) -> int:
        """The node where the sequence ends, made if it is new."""
        at = 0
        for turn in sequence:
            links, owner = self.same, at
            while (found := links[owner]) and self.turn[found] != turn:
                links, owner = self.low if turn < self.turn[found] else self.high, found
            if not found:
                found = links[owner] = len(self.turn)
                self.turn.append(turn)
                self.above.append(at)
                self.depth.append(self.depth[at] + 1)
                for empty in (self.low, self.same, self.high):
                    empty.append(0)
            at = found
        return at

    def path(self, at: int) -> list[int]:
        """The nodes from the root to ``at``."""
        found = []
        while at >= 0:
            found.append(at)
            at = self.above[at]
        return found[::-1]


def shard_nodes(convs: list[int], paths: list[list[bytes]], sizes: list[list[int]]) -> list[tuple]:
    """Rows of ``NODES`` for one shard of sorted conversations.

    Nodes that other shards may have as well carry ``node``; their children, leaves
    and savings leave out what lies below other such nodes, and their own members
    come in rows of their own.
    """
    digests = np.array([x for path in paths for x in path], "S16")
    dictionary, numbers = np.unique(digests, return_inverse=True)
    size_of = np.zeros(len(dictionary), np.int64)
    size_of[numbers] = [x for some in sizes for x in some]
    bounds = np.cumsum([0, *map(len, paths)])
    numbers = numbers.tolist()
    sequences = [numbers[a:b] for a, b in zip(bounds, bounds[1:])]
    distinct = [(x, [i for i, _ in same]) for x, same in groupby(enumerate(sequences), lambda x: x[1])]

    tree = TernaryTree()
    ends: dict[int, list[int]] = {}
    for at in medians_first(len(distinct)):
        sequence, rows = distinct[at]
        ends[tree.insert(sequence)] = [convs[i] for i in rows]
    n = len(tree.turn)
    size = [0, *size_of[tree.turn[1:]].tolist()]

    names: dict[int, bytes] = {0: ROOT}
    for edge in (distinct[0][0], distinct[-1][0]):
        for node in tree.path(tree.insert(edge))[1:]:
            if node not in names:
                turn = paths_key(dictionary[tree.turn[node]])
                names[node] = hashlib.md5(names[tree.above[node]] + turn).digest()

    members, children, leaves, saved = ([0] * n for _ in range(4))
    least: list[int | None] = [None] * n
    for node in range(n - 1, -1, -1):
        own = ends.get(node, ())
        members[node] += len(own)
        least[node] = min((x for x in (least[node], *own[:1]) if x is not None))
        if node not in names:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * size[node]
        above = tree.above[node]
        if above >= 0:
            members[above] += members[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
            if node not in names:
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]

    out = []
    for node in range(n):
        above, name, own = tree.above[node], names.get(node), ends.get(node, [])
        up = names.get(above)
        parent = None if up or above < 0 else least[above]
        digest = None
        if name is None:
            digest = hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() if own else NO_MEMBERS
        counts = (members[node], children[node], leaves[node], saved[node], size[node])
        out.append((name, up, least[node], tree.depth[node], parent, *counts, digest, None))
        if name is not None:
            for at in range(0, len(own), LISTED):
                some = own[at : at + LISTED]
                out.append((name, None, some[0], *[None] * 8, ",".join(map(str, some))))
    return out


def paths_key(value: bytes) -> bytes:
    """A digest with the zero bytes at its end that numpy leaves out."""
    return bytes(value).ljust(16, b"\0")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    let_go()
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string(), pa.string()]
    names = [x.split()[0] for x in NODES.split(",")]

    def nodes(table: pa.Table) -> pa.RecordBatch:
        rows = shard_nodes(*(table.column(x).to_pylist() for x in ("conv", "path", "sizes")))
        columns = zip(*rows, strict=True)
        arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names)

    held: list[pa.RecordBatch] = []
    turns = 0
    for batch in (part for whole in batches for part in slices(whole)):
        held.append(batch)
        turns += batch.num_rows + len(batch.column("path").flatten())
        if turns >= SHARD_TURNS:
            yield nodes(pa.Table.from_batches(held))
            held, turns = [], 0
    if turns:
        yield nodes(pa.Table.from_batches(held))


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 a node over its lists of members, which come one after the other."""

    def row(node: bytes, digest) -> pa.RecordBatch:
        columns = [pa.array([node], pa.binary()), pa.array([digest.hexdigest()])]
        return pa.RecordBatch.from_arrays(columns, ["node", "ends"])

    current, digest = None, None
    for batch in batches:
        for node, some in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield row(current, digest)
                current, digest = node, hashlib.sha256()
            digest.update(some.encode())
    if current is not None:
        yield row(current, digest)


def _added_up(nodes: DataFrame) -> DataFrame:
    """``node`` with leaves and saved summed over the node and all nodes below it.

    In each step a node's sums go to the ancestor that its link leads to, and the
    link then leads twice as far.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    linked = nodes.select("node", "up", "leaves", "saved")
    for _ in range(int(deepest).bit_length()):
        below = linked.where("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        farther = linked.select(F.col("node").alias("up"), F.col("up").alias("next"))
        linked = materialize(
            linked.join(below, "node", "left")
            .join(farther, "up", "left")
            .select(
                "node",
                F.col("next").alias("up"),
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            ),
            "linked",
        )
    return linked.drop("up")


def prefix_nodes(df: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct beginning of the sequences, from the empty one on.

    ``turns`` is as ``turn_sequences`` returns it, and keys are unique whole numbers.
    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's, NULL
    for the root), n_convs, n_children, n_leaves and saved_tokens of the subtree, and
    ends_sha256 over the members that end here.  An empty table has no nodes.
    """

    def part(field: str) -> Column:
        return F.transform(F.coalesce(turns, F.array()), lambda x: x[field])

    rows = df.select(
        F.col(key).cast("long").alias("conv"), part("digest").alias("path"), part("size").alias("sizes")
    )
    # Sampling the borders would otherwise build all sequences a second time.
    rows = materialize(rows, "sequences")
    sorted_rows = rows.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
    found = materialize(sorted_rows.mapInArrow(_trees, NODES), "nodes")

    shared = found.where("node is not null and members is null")
    merged = shared.groupBy("node", "up", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    merged = materialize(merged, "merged")
    below = merged.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("more"))
    merged = merged.join(below, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0))
    )
    own = merged.select(
        "node",
        "up",
        "depth",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    sums = _added_up(materialize(own, "own"))
    digests = (
        found.where("members is not null")
        .select("node", "members", "conv_id")
        .repartition("node")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(_member_digests, "node binary, ends string")
    )
    parents = merged.select(F.col("node").alias("up"), F.col("conv_id").alias("parent"))
    parents = broadcast_if_small(parents, MAX_BROADCAST_ROWS)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    edges = merged.join(sums, "node").join(digests, "node", "left").join(parents, "up", "left")
    edges = edges.select(
        "conv_id",
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
    inner = found.where("node is null")
    under_edges = inner.where("up is not null").join(parents, "up")
    under_edges = under_edges.withColumn("parent_conv_id", F.col("parent")).select(columns)
    return inner.where("up is null").select(columns).unionByName(under_edges).unionByName(edges)
