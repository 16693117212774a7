"""JSON text of rows: objects keyed by column name, or bare value arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(*columns: str) -> Column:
    """One compact JSON object of the columns; NULL values kept as null.

    Non-ASCII text stays as itself; quotes and control characters use standard
    JSON escapes.
    """
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_array(*columns: str) -> Column:
    """A compact JSON array of the column values in order, without names.

    Values are cast to VARIANT so numbers stay numbers and text stays text in
    one array.
    """
    return F.to_json(F.array(*[F.col(c).cast("variant") for c in columns]))
