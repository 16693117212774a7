"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has two columns of nodes, in any direction and order.  In each
    step every node is linked to the smallest node beside it instead of to its
    neighbours, larger neighbours first and smaller ones next, until nothing
    changes; a node with many links is one row in an aggregate, never a list.
    """
    first, second = links.columns
    edges = links.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).where("a != b")
    edges = materialize(edges.distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of a node move to the smallest node beside it.
        large = (
            edges.select(F.col("b").alias("a"), F.col("a").alias("other"))
            .join(least, "a")
            .select(F.col("other").alias("a"), F.col("m").alias("b"))
        )
        large = materialize(large.distinct(), "links")
        # Smaller neighbours, and the node itself, do so afterwards.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), "m")
        edges = materialize(
            small.where("a != m").select("a", F.col("m").alias("b")).distinct(), "links"
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
