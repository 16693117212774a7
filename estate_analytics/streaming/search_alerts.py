"""Alerts of newly landed sales that match searches logged before.

Requests and sale records stream in together.  Every micro-batch logs both, then
the alerts that they bring or change: those of its searches, and those of its
sales.  Only recorded times decide, so requests and files may arrive late, twice
or in any order.  Each batch writes its entries under its own number, and a batch
repeated after a restart replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estate_analytics.functions.numerals import floor_label
from estate_analytics.functions.paths import city_code_of
from estate_analytics.operators.prepare import drop_label_rows
from estate_analytics.operators.search import POSITION, SEARCH_KEYS, join_searches
from estate_analytics.schema import CITY_NAMES
from estate_analytics.streaming.progress import read_log, write_batch_log
from estate_analytics.workspace import broadcast_if_small, materialize

REQUEST = [*SEARCH_KEYS, "request_id", "requested_at"]
REQUEST_SCHEMA = "area_name string, building_type string, floors bigint, request_id bigint, requested_at timestamp_ntz"
SALE = ["city_code", "serial_no", "own"]
TESTED = ["district", "total_floors", "building_state"]
REPORT_SCHEMA = (
    "city_code string, serial_no string, own string, source_file string, line_no bigint, "
    "district string, total_floors string, building_state string, landed timestamp_ntz"
)
ALERT = [*SEARCH_KEYS, *POSITION]
ALERT_SCHEMA = (
    "area_name string, building_type string, floors bigint, source_file string, line_no bigint, requests bigint"
)
MAX_BROADCAST_FILES = 1_000_000


def _reports(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Sale records with their landing time; ``own`` tells apart those without a serial number."""
    own = F.when(F.col("serial_no").isNull(), F.concat_ws("|", *POSITION))
    records = drop_label_rows(rows).withColumns({"city_code": city_code_of("source_file", upper=False), "own": own})
    return records.join(times, "source_file", "left").select(*SALE, *POSITION, *TESTED, "landed").distinct()


def first_reports(reports: DataFrame) -> DataFrame:
    """The earliest report of every sale; files without a landing time came first."""
    order = F.struct("landed", *POSITION)
    first = F.min_by(F.struct(*POSITION, *TESTED, "landed"), order).alias("_first")
    return reports.groupBy(*SALE).agg(first).select(*SALE, "_first.*")


def matching_alerts(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Each search with each matching report that landed after a request for it.

    ``requests`` in the result counts the request ids that asked before.  Requests
    and landing times of one search are put in order once and counted along the
    way, so no request meets every report.
    """
    searches = requests.select(*SEARCH_KEYS).distinct().withColumn("label", floor_label("floors"))
    recent = reports.filter(F.col("landed").isNotNull() & F.col("city_code").isin(list(CITY_NAMES)))
    matches = join_searches(searches, recent).select(*ALERT, "landed")
    asked = requests.groupBy(*SEARCH_KEYS, "request_id").agg(F.min("requested_at").alias("at"))
    landings = matches.select(*SEARCH_KEYS, F.col("landed").alias("at")).distinct()
    moments = asked.select(*SEARCH_KEYS, "at", F.lit(1).alias("asks")).unionByName(
        landings.withColumn("asks", F.lit(0))
    )
    # At one moment the landing comes first, as only earlier requests count.
    so_far = Window.partitionBy(*SEARCH_KEYS).orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("requests", F.sum("asks").over(so_far)).filter("asks = 0 and requests > 0")
    counted = counted.select(*SEARCH_KEYS, F.col("at").alias("landed"), "requests")
    return matches.join(counted, [*SEARCH_KEYS, "landed"]).select(*ALERT, "requests")


def start_search_alerts(
    requests: DataFrame, rows: DataFrame, landed: DataFrame, root: str, available_now: bool = False
) -> StreamingQuery:
    """Start alerting on streams of search requests and sale records below ``root``.

    ``landed`` is the table of landing times by source_file.  Restarting with
    the same root goes on after the last finished batch.
    """
    spark = rows.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        times = landed.groupBy("source_file").agg(F.max("modification_time").alias("landed"))
        times = broadcast_if_small(times, MAX_BROADCAST_FILES)
        batch = materialize(batch, "alert-batch")
        asked = batch.filter("request is not null").select("request.*").distinct()
        write_batch_log(asked, f"{root}/requests", batch_id)
        write_batch_log(_reports(batch.filter("record is not null").select("record.*"), times), f"{root}/reports", batch_id)
        logged = [
            read_log(spark, f"{root}/{name}", schema, before=batch_id + 1)
            for name, schema in (("requests", REQUEST_SCHEMA), ("reports", REPORT_SCHEMA))
        ]
        known, reports = logged[0].drop("batch_id"), logged[1]
        new_searches = logged[0].filter(F.col("batch_id") == batch_id).select(*SEARCH_KEYS).distinct()
        new_places = reports.filter(F.col("batch_id") == batch_id).select(*POSITION).distinct()
        first = materialize(first_reports(reports), "first-reports")
        of_searches = matching_alerts(known.join(new_searches, SEARCH_KEYS, "left_semi"), first)
        # New searches have met all sales by now, so new sales are left to the others.
        others = known.join(new_searches, SEARCH_KEYS, "left_anti")
        if not others.isEmpty():
            of_sales = matching_alerts(others, first.join(new_places, POSITION, "left_semi"))
            of_searches = of_searches.unionByName(of_sales)
        write_batch_log(of_searches, f"{root}/alerts", batch_id)

    request = F.struct(*REQUEST).alias("request")
    record = F.struct(*POSITION, "serial_no", *TESTED).alias("record")
    both = requests.select(request).unionByName(rows.select(record), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts, one row per search and first report of a matching sale.

    Requests that arrive late raise the count, so the latest entry holds.  A
    report that a late file proves not to be the first is left out.
    """
    alerts = read_log(spark, f"{root}/alerts", ALERT_SCHEMA)
    latest = alerts.groupBy(*ALERT).agg(F.max_by("requests", "batch_id").alias("requests"))
    first = first_reports(read_log(spark, f"{root}/reports", REPORT_SCHEMA)).select(*POSITION)
    return latest.join(first, POSITION, "left_semi").select(*ALERT, "requests")
