"""Fingerprints of documents that keep a fixed share of all shingle hashes.

A text's shingles are its runs of five words.  The fingerprint is the sorted set
of shingle hashes below a fixed threshold, so fingerprints of parts can be
merged, and two fingerprints estimate resemblance and containment even where one
text is far longer than the other.  Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.workspace import materialize

SHINGLE_WORDS = 5
# One in so many shingle hashes is kept.
KEPT_SHARE = 4


def sketch(text: Column, words: int = SHINGLE_WORDS, share: int = KEPT_SHARE) -> Column:
    """Sorted distinct 32-bit shingle hashes below 2^32 / ``share``.

    A text of fewer words is one shingle.  A text none of whose hashes is below
    the threshold keeps its smallest one, so only texts without words have an
    empty sketch.
    """
    each = F.transform(
        F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda x: x != ""), lambda x: F.xxhash64(x)
    )

    def hashes(h: Column) -> Column:
        last = F.greatest(F.size(h) - (words - 1), F.lit(1))
        shingle = F.transform(
            F.slice(h, F.lit(1), last),
            lambda x, i: F.shiftrightunsigned(
                F.xxhash64(x, *[F.get(h, i + k) for k in range(1, words)]), 32
            ),
        )
        return shingle

    def chosen(s: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(s, lambda x: x < (1 << 32) // share)))
        least = F.filter(F.array(F.array_min(s)), lambda x: x.isNotNull())
        return F.when(F.size(low) > 0, low).otherwise(least)

    return _let(_let(each, hashes), chosen)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def merged(first: Column, second: Column) -> Column:
    """The sketch of both texts' shingles together."""
    return F.array_sort(F.array_union(first, second))


def resemblance(first: Column, second: Column) -> Column:
    """Estimated share of all shingles that both texts have; 1 for two texts without words."""
    both = F.size(F.array_intersect(first, second))
    either = F.size(first) + F.size(second) - both
    return F.when(either == 0, 1.0).otherwise(both / either)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    both = F.size(F.array_intersect(part, whole))
    return F.when(F.size(part) == 0, 1.0).otherwise(both / F.size(part))


def fingerprint(sketched: Column) -> Column:
    """The sketch as a string of eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``df`` with ``next_<column>``: the values of the row with the next larger key.

    After the last key follows the first.  Rows with equal keys follow each other
    by the values of ``columns``.  Rows are dealt out in stretches of the key;
    only the first row of each stretch is looked up by another one.
    """
    spark = df.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / parts for i in range(1, parts)]
    found = df.agg(F.percentile_approx(key, steps, 10 * parts)).first()[0] or []
    splitters = F.array(*[F.lit(x) for x in sorted(set(found))]).cast("array<long>")
    stretch = F.size(F.filter(splitters, lambda x: x < F.col(key)))
    keys = df.select(key, stretch.alias("_stretch"))
    heads = keys.groupBy("_stretch").agg(F.min(key).alias("_head"))
    # One row for each stretch, so this window is small.
    around = Window.orderBy("_stretch")
    following = heads.select(
        "_stretch",
        F.coalesce(
            F.lead("_head").over(around),
            F.first("_head").over(around.rowsBetween(Window.unboundedPreceding, 0)),
        ).alias("_head"),
    )
    first_rows = df.select(
        F.col(key).alias("_head"), *[F.col(x).alias(f"_head_{x}") for x in columns]
    )
    heads_of = [f"_head_{x}" for x in columns]
    first_rows = first_rows.join(F.broadcast(following), "_head").groupBy("_stretch")
    first_rows = first_rows.agg(F.min(F.struct(*heads_of)).alias("_least"))
    first_rows = materialize(first_rows.select("_stretch", "_least.*"), "heads")
    along = Window.partitionBy("_stretch").orderBy(key, *columns)
    inside = df.withColumn("_stretch", stretch).select(
        "*", F.lead(F.struct(*columns)).over(along).alias("_next")
    )
    return inside.join(F.broadcast(first_rows), "_stretch", "left").select(
        *df.columns,
        *[
            F.when(F.col("_next").isNotNull(), F.col(f"_next.{x}"))
            .otherwise(F.col(f"_head_{x}"))
            .alias(f"next_{x}")
            for x in columns
        ],
    )
