"""Run one job from the command line.

    python -m estate_analytics city_timeline_report hdfs:///estate/tables --output hdfs:///estate/out/report

or on a cluster, with the package zipped for the executors:

    spark-submit --py-files estate_analytics.zip --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        estate_analytics/__main__.py season_ingest hdfs:///estate/tables

The job's own outputs (stores, report parts, quarantines) go below the shared
checkpoint folder, or to ``--root`` so that later runs continue there; ``--output`` also writes the returned table as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from estate_analytics.config import recommended_conf
from estate_analytics.plans import ingest, reports, rows, sales, search, streams

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (reports, ["high_rise_events", "distinct_events", "events_by_day", "slots_by_city", "sort_city_date",
                   "city_timeline_report", "season_timeline_report", "city_year_timeline",
                   "report_spelling_check"]),
        (rows, ["tag_city", "drop_label_rows", "filter_equals", "building_type_match", "exclude_low_rise",
                "filter_cities", "split_by_city", "normalize_roc_dates", "roc_date_check", "infer_types",
                "json_records", "json_row_arrays"]),
        (search, ["chinese_numerals", "floor_labels", "transaction_search", "search_request_batch",
                  "store_search", "unanswered_searches"]),
        (ingest, ["season_keys", "season_store", "season_slice", "csv_file_scan", "csv_header_check",
                  "city_csv_ingest", "archive_members", "season_ingest", "archive_timeline_report",
                  "unreadable_archives", "season_releases", "landed_records", "release_changes",
                  "record_history"]),
        (sales, ["re_reported_sales", "district_price_trend", "comparable_sales", "price_estimates"]),
        (streams, ["archive_stream_ingest", "search_request_stream", "search_alerts"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="estate_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the job's result table here as Parquet")
    parser.add_argument("--root", help="folder of the store or stream to fill or resume, for jobs that have one")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    options = {"root": args.root} if args.root else {}
    if options and "root" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} has no --root")

    builder = SparkSession.builder.appName(f"estate-{args.job}")
    for key, value in recommended_conf(args.shuffle_partitions).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: wrote {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
