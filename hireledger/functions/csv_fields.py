"""Column expressions for parsing fields, null markers and integers from a CSV line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheet and dataframe exports write for a missing value.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""


def split_line(line: Column, num_fields: int) -> Column:
    """Split a line into an array starting with its first `num_fields` raw fields. Read them with `get_field_text`.

    Unlike `from_csv`, which fails the job on a line with too many fields, this accepts any line.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), fields).otherwise(
        F.split(line, ",", num_fields + 1)
    )


def get_field_text(fields: Column, index: int) -> Column:
    """Return a field's text, or null if it is missing or empty. Quoting follows RFC 4180; nothing is trimmed."""
    field = F.get(fields, index)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z")
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'^(?:(?:{_QUOTED_FIELD_PATTERN}|[^,"]*+),)*+"(?:[^"]++|"")*+\z')


def unless_null_marker(field: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Return the field, or null if it exactly matches a null marker."""
    return F.when(~field.isin(*markers), field) if markers else field


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer, or return null. Accepts `7.0`, which exports write for integer columns with nulls."""
    is_integer = field.rlike(r"^ *[+-]?\d+(?:\.0+)? *\z")
    return F.when(is_integer, F.substring_index(field, ".", 1).try_cast("long"))
