"""Sale records that the high-rise report judges by their spelling instead of their meaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.numerals import LOW_NUMERAL, NUMERAL
from estate_analytics.functions.patterns import like_contains
from estate_analytics.functions.text import compatible_form, without_white_space
from estate_analytics.operators.prepare import known_cities
from estate_analytics.schema import HIGH_RISE_TYPE, LOW_RISE_LABELS, RESIDENTIAL_USE
from estate_analytics.workspace import broadcast_if_small, materialize

TESTED = ["main_use", "building_state", "total_floors"]
# Simplified characters and the traditional ones that the records use.
SIMPLIFIED, TRADITIONAL = "楼层", "樓層"
# Floor labels of whole numbers, in ASCII digits or as numerals.
FLOOR_LABEL = rf"\A(?:[0-9]+|{NUMERAL})層\z"
# Those of 12 or less.
LOW_LABEL = rf"\A(?:0*(?:1[0-2]|[0-9])|{LOW_NUMERAL})層\z"
# Spellings up to this many are broadcast to the records.
MAX_BROADCAST_SPELLINGS = 500_000


def as_meant(text: str) -> Column:
    """The text in one form: no white space, half-width signs, traditional characters."""
    return F.translate(without_white_space(compatible_form(text)), SIMPLIFIED, TRADITIONAL)


def misjudged_spellings(spellings: DataFrame) -> DataFrame:
    """Those (main_use, building_state, total_floors) that pass the report's tests in one way only.

    Adds ``problem``: missed (passes only as meant) or wrongly included (only
    as stored), and ``causes``: the columns that pass in one way only.
    """
    meant = spellings.select(*TESTED, *[as_meant(x).alias(f"meant_{x}") for x in TESTED])
    # Written once, so that no test runs the normalising again.
    meant = materialize(meant, "meant-spellings")
    floors = F.col("meant_total_floors")
    stored_floors = ~F.col("total_floors").isin(LOW_RISE_LABELS)
    meant_floors = F.when(floors.rlike(LOW_LABEL), False).when(floors.rlike(FLOOR_LABEL), True).otherwise(stored_floors)
    tests = {
        "main_use": (F.col("main_use") == RESIDENTIAL_USE, F.col("meant_main_use") == RESIDENTIAL_USE),
        "building_state": (
            like_contains("building_state", HIGH_RISE_TYPE),
            like_contains("meant_building_state", HIGH_RISE_TYPE),
        ),
        "total_floors": (stored_floors, meant_floors),
    }
    passes = [[F.coalesce(way, F.lit(False)) for way in ways] for ways in tests.values()]
    judged = meant.select(
        *TESTED,
        F.array(*[stored for stored, _ in passes]).alias("stored"),
        F.array(*[meant for _, meant in passes]).alias("meant"),
    )
    as_stored, as_intended = (F.forall(x, lambda passed: passed) for x in ("stored", "meant"))
    columns = F.array(*[F.lit(x) for x in TESTED])
    causes = F.filter(columns, lambda _, i: F.get("stored", i) != F.get("meant", i))
    problem = F.when(as_intended, "missed").otherwise("wrongly included")
    return judged.filter(as_stored != as_intended).select(*TESTED, problem.alias("problem"), causes.alias("causes"))


def report_spelling_check(rows: DataFrame) -> DataFrame:
    """Records of the known cities that the high-rise report wrongly leaves out or takes in.

    Each distinct spelling is judged once; the records only look theirs up.
    """
    records = known_cities(rows).filter(F.col("district").isNotNull()).select("source_file", "line_no", *TESTED)
    judged = materialize(misjudged_spellings(records.select(*TESTED).distinct()), "misjudged-spellings")
    judged = broadcast_if_small(judged, MAX_BROADCAST_SPELLINGS)
    # NULL fails its test both ways, so no misjudged record holds one and plain equality finds them all.
    found = records.join(judged, TESTED)
    return found.select("source_file", "line_no", "problem", "causes").dropDuplicates(["source_file", "line_no"])
