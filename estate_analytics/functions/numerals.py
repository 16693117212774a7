"""Integers spelled as Chinese numerals, as floor counts are labelled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chinese digits for 0 to 9, in order.
DIGITS = "零一二三四五六七八九"
LIMIT = 100_000_000

# The numerals of 1 to 9, 1 to 99, 1 to 999 and 1 to 9999 as regular expressions.
_ONES = "[一二三四五六七八九]"
_TENS = f"(?:{_ONES}十{_ONES}?|{_ONES})"
_HUNDREDS = f"(?:{_ONES}百(?:零{_ONES}|{_ONES}十{_ONES}?)?|{_TENS})"
_FULL_THOUSANDS = f"{_ONES}千(?:零{_TENS}|{_ONES}百(?:零{_ONES}|{_ONES}十{_ONES}?)?)?"
_THOUSANDS = f"(?:{_FULL_THOUSANDS}|{_HUNDREDS})"
# Every numeral that chinese_numeral and floor_label write; a leading 一十 may be a mere 十.
NUMERAL = f"負?(?:零|一億|(?:{_THOUSANDS}|十{_ONES}?)(?:萬(?:{_FULL_THOUSANDS}|零{_HUNDREDS})?)?)"
# Those of 12 or less.
LOW_NUMERAL = f"(?:零|{_ONES}|一?十[一二]?|負{NUMERAL})"


def chinese_numeral(value: Column | str) -> Column:
    """Spell an integer with 十百千萬, e.g. 13 -> 一十三, 10001 -> 一萬零一.

    Magnitudes up to 10^8 are spelled; larger ones give NULL.  A run of zero
    digits between nonzero digits reads as one 零, trailing zeros are silent and
    negative numbers take 負.  The spelling is built from the eight padded
    digits with string expressions, so it runs inside whole-stage codegen.
    """
    value = F.col(value) if isinstance(value, str) else value
    n = value.cast("bigint")
    in_range = (n >= -LIMIT) & (n <= LIMIT)
    padded = F.lpad(F.abs(F.when(in_range, n)).cast("string"), 8, "0")
    # Each digit followed by its unit: d千d百d十d萬d千d百d十d.
    s = F.regexp_replace(padded, r"^(.)(.)(.)(.)(.)(.)(.)(.)$", "$1千$2百$3十$4萬$5千$6百$7十$8")
    s = F.regexp_replace(s, "0[千百十]", "0")
    s = F.regexp_replace(s, "0+", "0")
    s = F.regexp_replace(s, "0萬", "萬")
    s = F.regexp_replace(s, "^萬?0?", "")
    s = F.regexp_replace(s, "0$", "")
    spelled = F.translate(s, "0123456789", DIGITS)
    magnitude = (
        F.when(n == 0, F.lit("零"))
        .when(F.abs(F.when(in_range, n)) == LIMIT, F.lit("一億"))
        .otherwise(spelled)
    )
    return (
        F.when(~in_range, F.lit(None).cast("string"))
        .when(n < 0, F.concat(F.lit("負"), magnitude))
        .otherwise(magnitude)
    )


def floor_label(value: Column | str, suffix: str = "層") -> Column:
    """The stored floor label of a floor count: 13 -> 十三層, 10 -> 十層.

    The numeral of :func:`chinese_numeral` with a leading 一十 shortened to 十,
    then the suffix.  NULL when the count is out of range.
    """
    return F.concat(F.regexp_replace(chinese_numeral(value), "^一十", "十"), F.lit(suffix))
