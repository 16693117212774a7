"""CSV text held in a column, split and bound with JVM regular expressions.

Spark's CSV reader needs files and binds columns by position, but city files
arrive as text cells (downloaded files, archive members) whose headers differ
in order.  These expressions parse such a cell in place: records split on LF,
CRLF or CR outside double quotes, fields split on commas outside quotes,
doubled quotes unescaped, text after a closing quote kept, empty fields NULL,
nothing trimmed.  All of it is
built-in expressions, so it runs on executors without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field that starts with a quote: any run of non-quotes or doubled quotes up to
# the closing quote, then whatever stands before the next comma or line end.  A
# quote that is never closed runs to the end of the text.  Possessive quantifiers
# keep the regex engine from recursing once per character.
_QUOTED = r'"(?:[^"]++|"")*+(?:"[^,\r\n]*+|\z)'
_FIELD = rf'(?:{_QUOTED}|[^,"\r\n][^,\r\n]*+)?+'
# One record and its line end; the record is group 1.  Every text matches from its
# first character, so malformed quotes never cost the cells before them.  The
# lookahead stops the search from ending with an empty match at the end.
RECORD_PATTERN = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|\z)"
# One field with the comma before it, in a record that got a leading comma; group 1.
FIELD_PATTERN = rf",({_FIELD})"
# The quoted part of a field (group 1) and the text after its closing quote (group 2).
_QUOTED_PARTS = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'
BYTE_ORDER_MARK = "\ufeff"


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def csv_records(text: Column | str) -> Column:
    """The raw records of a CSV text, in order, byte-order mark removed."""
    body = F.regexp_replace(_col(text), "^" + BYTE_ORDER_MARK, "")
    return F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1)


def first_record(text: Column | str) -> Column:
    """The first record (the header) of a CSV text; only that record is scanned."""
    body = F.regexp_replace(_col(text), "^" + BYTE_ORDER_MARK, "")
    return F.regexp_extract(body, "^" + RECORD_PATTERN, 1)


def raw_fields(record: Column | str) -> Column:
    """The cells of one record as written (quotes kept), split on commas outside quotes.

    Records without a quote take a plain split; others the field pattern.
    """
    return _raw_fields(_col(record))


def cell_value(raw: Column) -> Column:
    """The value of one raw cell: quotes removed, doubled quotes undone, empty is NULL."""
    return F.nullif(_unquote(raw), F.lit(""))


def _raw_fields(record: Column) -> Column:
    return F.when(F.instr(record, '"') == 0, F.split(record, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    )


def _unquote(field: Column) -> Column:
    quoted = F.replace(F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(field, _QUOTED_PARTS, 2)
    return F.when(field.startswith('"'), F.concat(quoted, rest)).otherwise(field)


def csv_fields(record: Column | str) -> Column:
    """The values of one record as an array; empty fields are NULL."""
    return F.transform(_raw_fields(_col(record)), lambda f: F.nullif(_unquote(f), F.lit("")))


def csv_header(record: Column | str) -> Column:
    """The names of a header record, unquoted, empty names kept as ''."""
    return F.transform(_raw_fields(_col(record)), _unquote)


def header_map(header: Column, fields: Column) -> Column:
    """A map from each header name to the record's value.

    Cells beyond the header are ignored and missing cells are NULL; when a name
    repeats, its first column wins.
    """
    entries = F.transform(
        header, lambda h, i: F.struct(h.alias("key"), F.try_element_at(fields, i + 1).alias("value"))
    )
    first = F.filter(entries, lambda e, i: F.array_position(header, e["key"]) == i + 1)
    return F.map_from_entries(first)
