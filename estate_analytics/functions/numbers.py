"""Numbers read from text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional point and further digits, nothing around them.
PLAIN_NUMBER = r"\A[0-9]+(\.[0-9]+)?\z"


def positive_number(text: Column | str, kind: str = "double") -> Column:
    """The number above 0 that a cell spells in plain digits; NULL for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(kind))
    return F.when(value > 0, value)
