"""City CSV files held as text cells: scan, header check and season ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.csv_text import cell_value, csv_header, csv_records, first_record, raw_fields
from estate_analytics.functions.paths import city_code_of, city_name, path_segment
from estate_analytics.operators.prepare import drop_label_rows
from estate_analytics.schema import EXPECTED_HEADER, HEADER_COLUMNS, STORE_COLUMNS
from estate_analytics.sources.csv_blocks import BLOCK_CHARS, block_records, text_blocks
from estate_analytics.workspace import broadcast_if_small, spread_by_path

# Latest files of up to this many (season, city) pairs are broadcast to the scan.
MAX_BROADCAST_FILES = 100_000


def parse_csv_text(
    files: DataFrame,
    text_col: str = "content",
    keep: tuple[str, ...] = ("path",),
    columns: dict[str, str] = HEADER_COLUMNS,
) -> DataFrame:
    """One row per record after the header, values bound by header name.

    ``record_no`` counts records with the header as 1.  Each output column
    takes the value under its header (``columns`` maps header to column
    name); a header the file lacks gives NULL and unknown headers are dropped.
    The header positions are found once per file, before the records are
    exploded, so each record only indexes into its field array.
    """
    # Each stage computes an expensive expression once; the optimizer does not
    # inline an expensive column into several references of the next stage.
    staged = files.select(*keep, csv_records(text_col).alias("_records"))
    staged = staged.select(*keep, "_records", csv_header(F.element_at("_records", 1)).alias("_header"))
    per_file = staged.select(
        *keep,
        *[F.array_position("_header", F.lit(h)).alias(f"_at_{name}") for h, name in columns.items()],
        F.posexplode(F.slice("_records", 2, F.greatest(F.size("_records"), F.lit(1)))).alias("_pos", "_record"),
    )
    return _bound(per_file.withColumn("record_no", (F.col("_pos") + 2).cast("bigint")), keep, columns)


def _bound(records: DataFrame, keep: tuple[str, ...], columns: dict[str, str]) -> DataFrame:
    """The cells of each ``_record`` under the names whose header stands at ``_at_<name>``."""
    names = list(columns.values())
    with_fields = records.select(
        *keep, *[f"_at_{name}" for name in names], "record_no", raw_fields("_record").alias("_cells")
    )

    def value(name: str):
        # Only the cells that are kept get unquoted, in codegen'd expressions.
        at = F.col(f"_at_{name}")
        return cell_value(F.when(at > 0, F.try_element_at("_cells", at.cast("int")))).alias(name)

    return with_fields.select(*keep, "record_no", *[value(name) for name in names])


def parse_csv_blocks(blocks: DataFrame, columns: dict[str, str] = HEADER_COLUMNS) -> DataFrame:
    """As :func:`parse_csv_text` with ``path``, for files in blocks that many tasks parse.

    ``blocks`` comes from ``csv_blocks.text_blocks`` or ``csv_blocks.read_csv_blocks``.
    """
    records = block_records(blocks).withColumnRenamed("record", "_record")
    header = csv_header("_record")
    headers = records.where("record_no = 1").select("path", header.alias("_header")).select(
        "path", *[F.array_position("_header", F.lit(h)).alias(f"_at_{name}") for h, name in columns.items()]
    )
    rows = records.where("record_no > 1").join(broadcast_if_small(headers, MAX_BROADCAST_FILES), "path")
    return _bound(rows, ("path",), columns)


def csv_file_records(files: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every record of every file (label rows included) as text columns.

    A file of more than ``block_chars`` characters is parsed by several tasks.
    """
    files = files.select("path", "content")
    large = F.length("content") > block_chars
    if files.where(large).isEmpty():
        return parse_csv_text(spread_by_path(files), "content", ("path",))
    small = parse_csv_text(spread_by_path(files.where(~large)), "content", ("path",))
    return small.unionByName(parse_csv_blocks(text_blocks(files.where(large), block_chars)))


def header_check(files: DataFrame, expected: list[str] = EXPECTED_HEADER) -> DataFrame:
    """Each file's header names in file order and whether they equal ``expected``.

    A swapped pair, a missing name or an extra name makes ``expected`` false.
    Only the first record of each file is parsed.
    """
    header = csv_header(first_record("content"))
    return files.select(
        "path",
        header.alias("header"),
        (header == F.array(*[F.lit(h) for h in expected])).alias("expected"),
    )


def latest_files(files: DataFrame) -> DataFrame:
    """Per (season, city_code) the newest file and its time, ties to the greatest path.

    Reads only the path and modification time, never the content.
    """
    keyed = files.select(
        "path",
        "modification_time",
        path_segment("path", 3).alias("season"),
        city_code_of("path", upper=False).alias("city_code"),
    )
    order = F.struct("modification_time", "path")
    return keyed.groupBy("season", "city_code").agg(
        F.max_by("path", order).alias("path"), F.max("modification_time").alias("modification_time")
    )


def ingest_csv_files(files: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Store rows from downloaded city files: the newest file per season and city.

    Label rows and records without a district are dropped.  The winners (from
    :func:`latest_files` unless given) are chosen from file metadata and joined
    back by path, broadcast after a count proves them small (one per season and
    city), so only the winning contents move, once, to be parsed in parallel.  Pass the same winners to
    ``store.write_store(..., releases=winners)``.
    """
    winners = latest_files(files) if winners is None else winners
    chosen = files.join(broadcast_if_small(winners.select("path"), MAX_BROADCAST_FILES), "path", "left_semi")
    rows = parse_csv_text(spread_by_path(chosen.select("path", "content")), "content", ("path",))
    rows = drop_label_rows(rows).withColumns(
        {
            "season": path_segment("path", 3),
            "city_code": city_code_of("path", upper=False),
        }
    )
    return rows.withColumn("city", city_name("city_code")).select(*STORE_COLUMNS)
