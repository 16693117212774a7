"""Row filters and the reproducible split of cities into two parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.patterns import like_contains
from estate_analytics.operators.prepare import tag_city
from estate_analytics.schema import CITY_NAMES, DEFAULT_SPLIT_SEED, LOW_RISE_LABELS


def filter_equals(rows: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Keep rows where every named column equals its value exactly; NULL never matches."""
    predicate = F.lit(True)
    for column, value in conditions.items():
        predicate = predicate & (F.col(column) == F.lit(value))
    return rows.filter(predicate)


def building_type_match(rows: DataFrame, text: str, column: str = "building_state") -> DataFrame:
    """Keep rows whose building type contains ``text``; % and _ are wildcards."""
    return rows.filter(like_contains(column, text))


def exclude_low_rise(
    rows: DataFrame, labels: list[str] = LOW_RISE_LABELS, column: str = "total_floors"
) -> DataFrame:
    """Drop rows whose floor label is NULL or one of the low-rise labels.

    This is a test on the label text: anything else, such as 十三層 or 不詳,
    passes.
    """
    return rows.filter(F.col(column).isNotNull() & ~F.col(column).isin(labels))


def filter_cities(
    rows: DataFrame,
    cities: list[str],
    negate: bool = False,
    path_col: str = "source_file",
    names: dict[str, str] = CITY_NAMES,
) -> DataFrame:
    """Keep rows of the listed cities, or with ``negate`` of all other known cities.

    Rows of files whose letter is not a known city are never kept.  A ``city``
    column is added.
    """
    tagged = tag_city(rows, path_col, names).drop("city_code")
    member = F.col("city").isin(cities) if cities else F.lit(False)
    keep = F.col("city").isNotNull() & (~member if negate else member)
    return tagged.filter(keep)


def split_part_of(key: Column | str, seed: int = DEFAULT_SPLIT_SEED) -> Column:
    """Part 1 or 2 of a key: the first 8 hex digits of md5('<seed>:<key>') mod 2, plus 1.

    The part depends on the key alone, so a city stays whole and lands in the
    same part on every rerun and retry, whatever the partitioning.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (number % 2 + 1).cast("int")


def split_by_city(table: DataFrame, key: str = "city", seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """Add ``part`` (1 or 2) to every row from its key; either part may be empty."""
    return table.withColumn("part", split_part_of(key, seed))


def city_parts(rows: DataFrame, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """One row per known city present in ``rows``, with its part."""
    cities = tag_city(rows).select("city").filter(F.col("city").isNotNull()).distinct()
    return split_by_city(cities, "city", seed)
