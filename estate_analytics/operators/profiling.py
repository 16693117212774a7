"""Column type inference by profiling every value, and the cast it drives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Optional sign then ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits, optional decimal point and fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Columns that always stay text, whatever their values look like.
KEEP_TEXT = ("roc_date",)


def infer_types(table: DataFrame, keep_text: tuple[str, ...] = KEEP_TEXT) -> DataFrame:
    """One row per column: ``column_name`` and the ``data_type`` chosen for it.

    Non-text columns keep their type.  A text column is bigint when every
    non-NULL value is an integer within 64 bits, else double when every value
    is a plain decimal number, else string; an all-NULL column is string.  All
    columns are profiled in one aggregation pass with map-side partials.
    """
    checks = []
    for name in table.columns:
        field = table.schema[name]
        if not isinstance(field.dataType, StringType) or name in keep_text:
            continue
        value = F.col(name)
        is_int = value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull()
        is_num = value.rlike(DECIMAL_TEXT) & value.try_cast("double").isNotNull()
        checks += [
            F.count(value).alias(f"{name}__n"),
            F.bool_and(F.when(value.isNotNull(), is_int)).alias(f"{name}__int"),
            F.bool_and(F.when(value.isNotNull(), is_num)).alias(f"{name}__num"),
        ]
    stats = table.agg(*checks) if checks else table.limit(1).select(F.lit(1).alias("_one"))
    entries = []
    for name in table.columns:
        field = table.schema[name]
        if not isinstance(field.dataType, StringType):
            chosen = F.lit(field.dataType.simpleString())
        elif name in keep_text:
            chosen = F.lit("string")
        else:
            seen = F.col(f"`{name}__n`") > 0
            chosen = (
                F.when(seen & F.col(f"`{name}__int`"), F.lit("bigint"))
                .when(seen & F.col(f"`{name}__num`"), F.lit("double"))
                .otherwise(F.lit("string"))
            )
        entries.append(F.struct(F.lit(name).alias("column_name"), chosen.alias("data_type")))
    return stats.select(F.inline(F.array(*entries)))


def apply_types(table: DataFrame, types: DataFrame) -> DataFrame:
    """Cast each column of ``table`` to the type chosen in ``types``.

    ``types`` has one small row per column (the schema, not the data), so it
    is read on the driver to build the projection.
    """
    chosen = {r["column_name"]: r["data_type"] for r in types.collect()}
    return table.select(
        *[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in table.columns]
    )
