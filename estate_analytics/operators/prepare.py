"""Tagging, renaming, cleaning and combining parsed city rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.paths import city_code_of, city_name, path_segment
from estate_analytics.schema import CITY_NAMES, HEADER_COLUMNS, LABEL_DISTRICT


def tag_city(
    rows: DataFrame, path_col: str = "source_file", names: dict[str, str] = CITY_NAMES
) -> DataFrame:
    """Add ``city_code`` (upper-cased first letter of the file name) and ``city``.

    Codes outside ``names`` get a NULL city; the rows stay.
    """
    code = city_code_of(path_col)
    return rows.withColumn("city_code", code).withColumn("city", city_name(F.col("city_code"), names))


def with_season(rows: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``season`` (third path segment) and ``city_code`` (file letter, as written)."""
    return rows.withColumns(
        {"season": path_segment(path_col, 3), "city_code": city_code_of(path_col, upper=False)}
    )


def in_season(rows: DataFrame, season: str, path_col: str = "source_file") -> DataFrame:
    """Rows of the files of one season: the third path segment equals ``season``.

    The segment test is exact; the substring test it implies reaches the
    Parquet reader, which can skip row groups of other seasons by dictionary.
    """
    path = F.col(path_col)
    return rows.filter(path.contains("/" + season) & (path_segment(path_col, 3) == season))


def known_cities(
    rows: DataFrame, path_col: str = "source_file", names: dict[str, str] = CITY_NAMES
) -> DataFrame:
    """Rows of the cities in ``names`` only, tagged with their city."""
    return tag_city(rows, path_col, names).filter(F.col("city_code").isin(list(names)))


def drop_label_rows(rows: DataFrame, label: str = LABEL_DISTRICT) -> DataFrame:
    """Remove the English label rows and rows without a district.

    A label row is recognised by its district cell, compared exactly.
    """
    return rows.filter(F.col("district").isNotNull() & (F.col("district") != label))


def rename_columns(table: DataFrame, mapping: dict[str, str] = HEADER_COLUMNS) -> DataFrame:
    """Give Chinese headers their column names; other columns stay as they are."""
    present = {old: new for old, new in mapping.items() if old in table.columns}
    return table.withColumnsRenamed(present)


def union_tables(tables: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column some tables lack is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
