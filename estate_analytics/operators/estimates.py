"""Prices per square metre learned from past sales."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import roc_to_date
from estate_analytics.functions.numbers import positive_number
from estate_analytics.workspace import materialize

KINDS = ["city_code", "district", "building_state", "main_use", "transaction_sign", "total_floors"]
HASHED_FEATURES = 1 << 14
# Logarithms beyond this belong to numbers that are not prices or areas.
MAX_LOG = 50.0


def held_out(file: str = "source_file", line: str = "line_no") -> Column:
    """A quarter of all records, by the first digit of a hash of their position."""
    position = F.concat(F.col(file), F.lit(":"), F.col(line).cast("string"))
    return F.substring(F.md5(position.cast("binary")), 1, 1).isin("0", "1", "2", "3")


def price_estimates(sales: DataFrame) -> DataFrame:
    """Each sale's price per square metre with an estimate of it.

    A linear model of the logarithm of the price, by the logarithm of the area,
    the date, and the city, district, building type, use, floors and kind of
    sale.  It learns from the priced sales that are not ``held_out``; a missing or
    unreadable detail counts as a value of its own.  Estimates stay within the
    prices learned from, and are NULL only where there are none.
    """
    area = F.ln(positive_number("building_area"))
    year = F.datediff(roc_to_date("roc_date"), F.lit("2010-01-01").cast("date")) / 365.25
    details = sales.select(
        "source_file",
        "line_no",
        positive_number("unit_price").alias("unit_price"),
        *[F.coalesce(F.col(x), F.lit("(none)")).alias(x) for x in KINDS],
        F.concat_ws("|", "city_code", "district", "building_state").alias("place"),
        F.coalesce(F.when(F.abs(area) < MAX_LOG, area), F.lit(0.0)).alias("log_area"),
        F.coalesce(F.abs(area) < MAX_LOG, F.lit(False)).cast("string").alias("has_area"),
        F.coalesce(year, F.lit(0.0)).alias("years"),
        year.isNotNull().cast("string").alias("has_date"),
    )
    details = details.withColumns(
        {"held_out": F.col("unit_price").isNotNull() & held_out(), "log_price": F.ln("unit_price")}
    )
    details = materialize(details, "sale-details")
    known = details.filter(~F.col("held_out") & (F.abs("log_price") < MAX_LOG))
    lowest, highest = known.agg(F.min("log_price"), F.max("log_price")).first()
    result = ["source_file", "line_no", "unit_price", "held_out"]
    if lowest is None:
        return details.select(*result, F.lit(None).cast("double").alias("estimate"))
    features = [*KINDS, "place", "log_area", "has_area", "years", "has_date"]
    hasher = FeatureHasher(inputCols=features, outputCol="features", numFeatures=HASHED_FEATURES)
    line = LinearRegression(labelCol="log_price", predictionCol="log_estimate", solver="l-bfgs", regParam=0.01, maxIter=50)
    estimated = Pipeline(stages=[hasher, line]).fit(known).transform(details)
    within = F.least(F.greatest(F.col("log_estimate"), F.lit(lowest)), F.lit(highest))
    return estimated.select(*result, F.exp(within).alias("estimate"))
