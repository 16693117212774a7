"""Sale dates written as an ROC (Minguo) year followed by MMDD."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ROC year = Gregorian year - 1911; adding this to YYYMMDD gives yyyyMMdd.
ROC_OFFSET = 19110000
# A convertible value is five to seven ASCII digits and nothing else.
ROC_DIGITS = r"^[0-9]{5,7}\z"


def roc_to_date(value: Column | str, strict: bool = False) -> Column:
    """Convert ``1080520`` to 2019-05-20; NULL when not a real calendar date.

    The last four digits are the month and day, the digits before them the ROC
    year (any width, leading zeros allowed).  Values that are not five to seven
    digits, below 10101 or not a valid date (``1080229``, ``1080500``) give
    NULL.  With ``strict`` a non-NULL value that does not convert fails the job.
    """
    value = F.col(value) if isinstance(value, str) else value
    number = F.when(value.rlike(ROC_DIGITS), value.try_cast("int"))
    converted = F.when(
        number >= 10101,
        F.try_to_date((number + ROC_OFFSET).cast("string"), "yyyyMMdd"),
    )
    if not strict:
        return converted
    return F.when(
        value.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit("not a valid ROC date: "), value)),
    ).otherwise(converted)
