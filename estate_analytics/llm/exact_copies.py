"""Exact copies of texts, found by sorting the whole table by content.

Rows are dealt out by sampled splitters of the normalised text, so that every
partition holds one stretch of the sorted table; Spark's external sort puts
equal texts next to each other, and each row is compared in full with the one
before it.  A text with more copies than a partition should hold is dealt out
over several stretches, whose results are added up afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.llm.rows import identified, matching
from estate_analytics.workspace import broadcast_if_small, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Leading characters that the splitters compare before a hash of the whole text.
LEAD = 24
# A text is dealt out once its copies exceed this share of an average partition.
SHARE = 4
MAX_BROADCAST_ROWS = 100_000
MAX_DROPPED_ROWS = 1_000_000


def normalized(text: str = "text") -> Column:
    """The text as it is compared: A-Z lowered, NULL as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def copy_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's group of equal texts: ``key``, keep_id, group_size, kept, text_sha256.

    keep_id is the largest key of the group.  NULL equals the empty text.  Keys
    should be unique; rows that share one are counted one by one and kept
    alike.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    body = df.select(F.col(key).alias("id"), normalized(text).alias("body"))
    rows = body.withColumn("digest", F.xxhash64("body"))
    sizes = rows.groupBy("digest").agg(F.count("*").alias("copies"))
    sizes = materialize(sizes.where("copies > 1"), "copies")
    total = df.count()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = max(16, total // (parts * SHARE))
    # At most one in ``most`` rows can head such a group.
    large = sizes.where(F.col("copies") > most)
    dealt = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("copies") / most))
    rows = (
        rows.join(broadcast_if_small(large, MAX_BROADCAST_ROWS), "digest", "left")
        .withColumn("stretch", F.coalesce(dealt, F.lit(0)))
        .withColumn("lead", F.substring("body", 1, LEAD))
        .drop("copies")
    )
    place = ["lead", "digest", "stretch"]
    along = Window.partitionBy(*place).orderBy("body", F.desc("id"))
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sorted_rows = (
        rows.repartitionByRange(parts, *place)
        .withColumn("before", F.lag("body").over(along))
        .withColumn("opens", F.coalesce(F.col("before") != F.col("body"), F.lit(True)))
        .withColumn("first_id", F.last(F.when(F.col("opens"), F.col("id")), True).over(so_far))
        .select("id", "first_id", F.sha2("body", 256).alias("text_sha256"))
    )
    members = materialize(sorted_rows, "members")
    groups = members.groupBy("text_sha256").agg(
        F.max("first_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return members.join(groups, "text_sha256").select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay when every group of equal texts keeps exactly one.

    The row with the largest key stays, NULL being the smallest; of rows that
    agree in key and text, any one.
    """
    groups = copy_groups(identified(df, key, text), "id").where("group_size > 1")
    groups = materialize(groups.select("id", "kept"), "copy_groups")
    left = matching(df, groups.where("not kept"), key, text, MAX_DROPPED_ROWS, "left_anti")
    repeated = groups.where("kept").groupBy("id").count().where("count > 1")
    if repeated.isEmpty():
        return left
    once = matching(left, repeated, key, text, MAX_DROPPED_ROWS, "left_anti")
    again = matching(left, repeated, key, text, MAX_DROPPED_ROWS)
    return once.unionByName(again.dropDuplicates([key, text]))
