"""Texts compared by what they mean, however they were typed."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def compatible_form(text: Column | str) -> Column:
    """Unicode form NFKC: full-width digits become ASCII ones, and so on."""

    def normalize(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFKC")

    return F.arrow_udf(normalize, "string")(text)


def without_white_space(text: Column | str) -> Column:
    """The text without any character that Unicode counts as white space."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}+", "")
