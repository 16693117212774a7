"""Sales counted once, at their latest report, and their prices over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import roc_to_date
from estate_analytics.functions.paths import city_code_of
from estate_analytics.operators.prepare import drop_label_rows
from estate_analytics.schema import LAND_ROW_COLUMNS
from estate_analytics.workspace import broadcast_if_small

# Landing times of up to this many files are broadcast to the record scan.
MAX_BROADCAST_FILES = 1_000_000


def latest_reports(rows: DataFrame, landed: DataFrame, columns: Sequence[str] = LAND_ROW_COLUMNS) -> DataFrame:
    """One row per sale: its latest report, the number of reports and the first price.

    Records of a city with one serial number report one sale; a record without
    a serial number is a sale of its own.  Reports follow each other by the
    landing time of their file (``landed``; unlisted files first), then by file
    and line.  Rows repeated at one file and line count once.  Of the latest
    report only ``columns`` are kept; fewer of them move less data.
    """
    times = landed.groupBy("source_file").agg(F.max("modification_time").alias("_landed"))
    records = drop_label_rows(rows).select(*LAND_ROW_COLUMNS).dropDuplicates(["source_file", "line_no"])
    records = records.join(broadcast_if_small(times, MAX_BROADCAST_FILES), "source_file", "left")
    order = F.struct("_landed", "source_file", "line_no")
    # The position tells apart sales without a serial number, so they share no group.
    own = F.when(F.col("serial_no").isNull(), F.struct("source_file", "line_no"))
    sales = (
        records.withColumns({"city_code": city_code_of("source_file", upper=False), "_own": own})
        .groupBy("city_code", "serial_no", "_own")
        .agg(
            F.max_by(F.struct(*columns), order).alias("_latest"),
            F.count(F.lit(1)).alias("reports"),
            F.min_by("total_price", order).alias("first_price"),
        )
    )
    return sales.select("city_code", "_latest.*", "reports", "first_price")


def price_trend(sales: DataFrame) -> DataFrame:
    """Sales and the median price per square metre by city, district and quarter of sale."""
    date = roc_to_date("roc_date")
    quarter = F.concat((F.year("_date") - 1911).cast("string"), F.lit("S"), F.quarter("_date").cast("string"))
    price = F.when(F.col("unit_price").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("unit_price").cast("double"))
    dated = sales.select("city_code", "district", date.alias("_date"), price.alias("_price"))
    priced = dated.filter(F.col("_date").isNotNull()).select(
        "city_code", "district", quarter.alias("quarter"), F.when(F.col("_price") > 0, F.col("_price")).alias("_price")
    )
    return priced.groupBy("city_code", "district", "quarter").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("_price").alias("priced_sales"),
        F.median("_price").alias("median_unit_price"),
    )
