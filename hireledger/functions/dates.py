"""Date parsing and timestamp arithmetic that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 1, 9999

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00))"
# The patterns match the local time and check the UTC offset in a lookahead, so a match can be cast directly.
_DATETIME_PATTERNS = (
    rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,9}})?(?={_UTC_OFFSET_PATTERN}?\z)",
    rf"{_DATE_PATTERN}(?:[T ]\d\d:\d\d)?\z",
    rf"\d{{4}}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(?={_UTC_OFFSET_PATTERN}\z)",
)
_TIMESTAMP_NTZ_PATTERN = rf"^(?!0000)(?:{'|'.join(_DATETIME_PATTERNS)})"


def parse_date_text(text: Column | str) -> Column:
    """Parse the local time in an ISO date string as `timestamp_ntz`, or return null if the string is invalid.

    The format is `yyyy-MM-dd`, optionally followed by `T` or a space and `HH:mm[:ss[.fraction][offset]]`. Single-digit
    fields are accepted when `T`, seconds and an offset are present. The offset is validated but not applied, so a hire
    stays in the quarter of its recorded date. A plain cast would also accept bare years, padding and zone names.
    """
    return F.regexp_substr(text, F.lit(_TIMESTAMP_NTZ_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def starts_with_year(text: Column, year: int) -> Column:
    """Match date strings by `year` prefix. Unlike a filter on parsed dates, this allows Parquet predicate pushdown."""
    return text.startswith(f"{year:04d}-")


def mask_date_digits(text: Column | str) -> Column:
    """Return the format of a date string by replacing every digit with 9."""
    return F.translate(text, "012345678", "9" * 9)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a UTC `timestamp_ntz` literal. `lit` would convert from the process time zone to the session's."""
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two `timestamp_ntz` values as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def epoch_millis(moment: Column) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to epoch milliseconds, truncating toward zero."""
    return (seconds_between(timestamp_ntz_literal(_EPOCH), moment) * 1000).cast("long")
