"""Substring matching where % and _ act as wildcards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_contains(value: Column | str, text: Column | str) -> Column:
    """``value LIKE '%' || text || '%'`` with no escape character.

    % matches any run of characters and _ exactly one; every other character,
    backslash included, is literal.  Spark's LIKE treats backslash as an escape,
    so backslashes in the text are doubled first.  Texts without wildcards use
    a plain substring test.  ``text`` is a literal string or a column.
    """
    value = F.col(value) if isinstance(value, str) else value
    if isinstance(text, str):
        if "%" not in text and "_" not in text:
            return value.contains(text)
        return value.like("%" + text.replace("\\", "\\\\") + "%")
    pattern = F.concat(F.lit("%"), F.regexp_replace(text, r"\\", r"\\\\"), F.lit("%"))
    return F.when(text.rlike("[%_]"), F.like(value, pattern)).otherwise(value.contains(text))
