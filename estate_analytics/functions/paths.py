"""Keys taken from file paths: file names, seasons and city codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estate_analytics.schema import CITY_NAMES


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def file_name(path: Column | str) -> Column:
    """The last '/' segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def path_segment(path: Column | str, number: int) -> Column:
    """The ``number``-th '/' segment of a path (1-based), NULL when absent."""
    return F.nullif(F.split_part(_col(path), F.lit("/"), F.lit(number)), F.lit(""))


def city_code_of(path: Column | str, upper: bool = True) -> Column:
    """The first character of the file name, e.g. F for ``F_lvr_land_A.csv``."""
    code = F.nullif(F.substring(file_name(path), 1, 1), F.lit(""))
    return F.upper(code) if upper else code


def city_name(code: Column | str, names: dict[str, str] = CITY_NAMES) -> Column:
    """The city of a city code; NULL for codes outside ``names``."""
    code = _col(code)
    result = None
    for letter, city in names.items():
        result = (F.when if result is None else result.when)(code == letter, F.lit(city))
    return result if result is not None else F.lit(None).cast("string")


def season_key(year: Column | str, quarter: Column | str) -> Column:
    """``<ROC year>S<quarter>``; a year above 1000 is Gregorian and loses 1911."""
    year = _col(year)
    roc = F.when(year > 1000, year - 1911).otherwise(year)
    return F.concat(roc.cast("string"), F.lit("S"), _col(quarter).cast("string"))


def archive_season(path: Column | str) -> Column:
    """Season of a landed archive from its name: 1082.zip and 20192.zip -> 108S2.

    The name is the last segment less ``.zip``; its last digit is the quarter
    and the digits before it the year.  NULL when the name is not numeric.
    """
    name = F.regexp_replace(file_name(path), r"\.zip$", "")
    digits = name.rlike(r"^[0-9]{2,}\z")
    year = F.when(digits, F.substring(name, 1, F.length(name) - 1).try_cast("int"))
    quarter = F.when(digits, F.substring(name, -1, 1))
    return season_key(year, quarter)
