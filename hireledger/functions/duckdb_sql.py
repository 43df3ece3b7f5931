"""DuckDB SQL expressions for parsing date strings and CSV integers, shared by the jobs' `duckdb_sql` modules."""

_UTC_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))"
_DATETIME_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{{1,9}})?{_UTC_OFFSET_PATTERN}?)?)?"
    rf"|\d{{4}}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?{_UTC_OFFSET_PATTERN}"
)


def parse_timestamp_ntz(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}') AND {text} NOT LIKE '0000%' THEN try_strptime(
        replace(regexp_extract({text}, '^\d+-\d+-\d+([T ][\d:]+(\.\d{{1,6}})?)?'), 'T', ' '),
        ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END"""


def parse_csv_integer(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT)"
