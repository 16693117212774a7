"""Column expressions: each takes and returns a Column and stays JVM-side."""

from estate_analytics.functions.csv_text import (
    cell_value,
    csv_fields,
    csv_header,
    csv_records,
    first_record,
    header_map,
    raw_fields,
)
from estate_analytics.functions.dates import roc_to_date
from estate_analytics.functions.json import json_array, json_object
from estate_analytics.functions.numerals import chinese_numeral, floor_label
from estate_analytics.functions.paths import (
    archive_season,
    city_code_of,
    city_name,
    file_name,
    path_segment,
    season_key,
)
from estate_analytics.functions.patterns import like_contains

__all__ = [
    "archive_season",
    "cell_value",
    "chinese_numeral",
    "city_code_of",
    "city_name",
    "csv_fields",
    "csv_header",
    "csv_records",
    "file_name",
    "first_record",
    "floor_label",
    "header_map",
    "json_array",
    "json_object",
    "like_contains",
    "path_segment",
    "raw_fields",
    "roc_to_date",
    "season_key",
]
