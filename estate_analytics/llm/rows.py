"""Telling rows apart in tables whose keys may be NULL or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.workspace import broadcast_if_small


def identity(key: str, text: str) -> Column:
    """A value that only rows with the same key and the same text share; never NULL."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text"))


def identified(df: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, the identity of each row, and its ``text``."""
    return df.select(identity(key, text).alias("id"), F.col(text).alias("text"))


def matching(
    df: DataFrame, ids: DataFrame, key: str, text: str, max_rows: int, how: str = "left_semi"
) -> DataFrame:
    """The rows of ``df`` whose identity is in ``ids.id``; with ``left_anti``, the others.

    ``ids`` is broadcast if it has at most ``max_rows`` rows.
    """
    some = broadcast_if_small(ids.select(F.col("id").alias("_identity")), max_rows)
    return df.join(some, identity(key, text) == some["_identity"], how)
