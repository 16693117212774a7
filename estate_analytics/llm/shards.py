"""Placing rows in weighted shards that can grow, by descending a tree of hash draws.

Regions hold racks and racks hold shards.  At every level each child draws a number
from a hash of the row's key and its own name, divided by its weight, and the smallest
one wins.  A child's draw depends on nothing but the key, the child and its weight, so
a change of weights moves rows only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weight of each shard, by region and rack.
Tree = dict[str, dict[str, dict[int, float]]]

# Parts of a shard that are numbered side by side.
BLOCKS = 1024


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight one in racks and regions of equal size."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = tree.setdefault(f"region {rack // racks}", {})
        region.setdefault(f"rack {rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No other weight changes, so rows move into the new shard and nowhere else.
    """
    shard = 1 + max((x for racks in tree.values() for rack in racks.values() for x in rack), default=-1)
    return {**tree, f"region of shard {shard}": {f"rack of shard {shard}": {shard: weight}}}


def _winner(children: Column, key: Column) -> Column:
    """What the child with the smallest draw leads to."""

    def drawn(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(child["name"], key), 11)
        # Exponential numbers: the smallest is each child's as often as its share of the weight.
        wait = -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / child["weight"]
        return F.struct(wait.alias("wait"), child["leads_to"].alias("leads_to"))

    return F.array_min(F.transform(children, drawn))["leads_to"]


def _children(rows: list[tuple[str, float, int]]) -> Column:
    names = ("name", "weight", "leads_to")
    return F.array(
        *[F.struct(*[F.lit(x).alias(n) for x, n in zip(row, names, strict=True)]) for row in rows]
    )


def place(df: DataFrame, tree: Tree, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """``df`` with the shard of each row; nodes without weight get no rows.

    Only the key, as text, and the tree decide; NULL is a key like any other.
    """
    regions, racks, leaves = [], [], []
    for region, inside in tree.items():
        members = []
        for rack, shards in inside.items():
            weighted = [(f"shard {x}", float(w), x) for x, w in shards.items() if w > 0]
            if weighted:
                members.append((rack, sum(w for _, w, _ in weighted), len(leaves)))
                leaves.append(_children(weighted))
        if members:
            regions.append((region, sum(w for _, w, _ in members), len(racks)))
            racks.append(_children(members))
    if not regions:
        raise ValueError("no shard has any weight")
    name = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit(""))
    found = _winner(_children(regions), name)
    for level in (racks, leaves):
        found = _winner(F.element_at(F.array(*level), found + 1), name)
    return df.withColumn(shard, found)


def with_slots(df: DataFrame, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """``df`` with each row's ``slot``, numbered from 0 without gaps in its shard.

    Every shard is numbered in ``BLOCKS`` parts, each after the rows of those
    before it, so no task sorts a whole shard.  All columns must be sortable;
    equal rows may change places when a task runs again.
    """
    columns = [F.col(f"`{x}`") for x in df.columns]
    blocks = df.withColumn("_block", F.pmod(F.xxhash64(*columns), F.lit(BLOCKS)))
    sizes = blocks.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        shard, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key, *columns))
    # At most BLOCKS rows for each shard.
    return (
        blocks.withColumn("_place", within)
        .join(F.broadcast(starts), [shard, "_block"])
        .select(*df.columns, (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot"))
    )
