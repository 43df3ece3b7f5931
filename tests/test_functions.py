import csv
import io
import random
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from hireledger.functions import csv_fields, dates
from hireledger.functions.text import fold_label, fold_person_name
from hireledger.runtime.literals import create_local_df
from tests.support import generate_mutations, rows


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(rows(df.select("value", column_fn(F.col("value")))))


def test_parse_date_text_preserves_local_time(spark):
    expected = {
        "2021-07-27": datetime(2021, 7, 27),
        "2021-07-27 16:02": datetime(2021, 7, 27, 16, 2),
        "2021-07-27T16:02:08": datetime(2021, 7, 27, 16, 2, 8),
        "2021-07-27 16:02:08Z": datetime(2021, 7, 27, 16, 2, 8),
        "2021-07-27T16:02:08+0100": datetime(2021, 7, 27, 16, 2, 8),
        "2021-07-27T16:02:08.5": datetime(2021, 7, 27, 16, 2, 8, 500000),
        "2021-12-31T23:59:59.999999999-18:00": datetime(
            2021, 12, 31, 23, 59, 59, 999999
        ),
        "2021-7-2T3:4:5Z": datetime(2021, 7, 2, 3, 4, 5),
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
        "2020-02-29": datetime(2020, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
        "0001-01-01": datetime(1, 1, 1),
    }
    assert evaluate(spark, dates.parse_date_text, expected) == expected


def test_parse_date_text_returns_null_for_invalid_input(spark):
    invalid_dates = [
        *(
            None,
            "",
            "2021",
            "2021-07",
            "2021-7-2",
            "16:02:08",
            "27/07/2021",
            "20210727",
            "2021-W30-2",
            "٢٠٢١-07-27",
        ),
        *(
            "2021-02-29",
            "1500-02-29",
            "2021-13-01",
            "2021-00-10",
            "0000-01-01",
            "12021-01-01",
            "-2021-01-01",
        ),
        *(
            " 2021-07-27",
            "2021-07-27 ",
            "2021-07-27\n",
            "2021-07-27T",
            "2021-07-27Z",
            "2021-07-27t16:02:08",
        ),
        *(
            "2021-07-27T16",
            "2021-07-27T16:02Z",
            "2021-07-27T24:00:00",
            "2021-07-27T23:59:60",
            "2021-07-27T16:60",
        ),
        *(
            "2021-07-27T16:02:08 UTC",
            "2021-07-27T16:02:08+18:01",
            "2021-07-27T16:02:08+01",
            "2021-07-27T16:02:08z",
        ),
        *(
            "2021-07-27T16:02:08.",
            "2021-07-27T16:02:08.1234567890",
            "2021-07-27T16:02:08+01:60",
        ),
        *("2021-7-2T3:4:5", "2021-7-2 3:4:5Z", "2021-7-2T3:4:5.1Z"),
    ]
    assert evaluate(spark, dates.parse_date_text, invalid_dates) == dict.fromkeys(
        invalid_dates
    )


def reference_parse_date(text):
    """Parse a date string field by field, as a pure-Python reference for `parse_date_text`."""
    zone_pattern = r"(?:Z|[+-](?P<zone_hours>\d\d):?(?P<zone_minutes>[0-5]\d))"
    padded_pattern = rf"(\d{{4}})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(?P<fraction>\d{{1,9}}))?{zone_pattern}?)?)?"
    unpadded_pattern = (
        rf"(\d{{4}})-(\d\d?)-(\d\d?)T(\d\d?):(\d\d?):(\d\d?){zone_pattern}"
    )
    match = re.fullmatch(padded_pattern, text, re.ASCII) or re.fullmatch(
        unpadded_pattern, text, re.ASCII
    )
    if (
        not match
        or int(match["zone_hours"] or 0) * 60 + int(match["zone_minutes"] or 0)
        > 18 * 60
    ):
        return None
    microseconds = (match.groupdict().get("fraction") or "").ljust(6, "0")[:6]
    try:
        return datetime(*map(int, match.groups("0")[:6]), int(microseconds))
    except ValueError:
        return None


def test_parse_date_text_matches_reference_on_fuzzed_input(spark):
    seeds = [
        "2020-02-29",
        "0001-01-01 00:00",
        "2021-12-31T23:59:59.12345678+18:00",
        "1900-2-3T4:5:6-0130",
    ]
    mutations = generate_mutations(
        [*seeds, "2021-10-30T20:00:00Z"], "0123469-:T Z+.\n", 30_000
    )
    assert evaluate(spark, dates.parse_date_text, mutations) == {
        text: reference_parse_date(text) for text in mutations
    }


def test_epoch_millis_truncates_toward_zero(spark):
    expected = {
        datetime(2021, 1, 1): 1609459200000,
        datetime(1970, 1, 1, 0, 0, 0, 1999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 998001): -1,
        None: None,
    }
    assert evaluate(spark, dates.epoch_millis, expected, "timestamp_ntz") == expected


def test_timezone_aware_timestamps_convert_to_utc_ntz(spark):
    timestamp = datetime(2024, 11, 3, 8, 30, 0, 123456, timezone(timedelta(hours=2)))
    utc_df = spark.range(1).select(
        dates.timestamp_ntz_literal(timestamp),
        dates.to_utc_timestamp_ntz(F.lit(timestamp)),
    )
    assert rows(utc_df) == [(datetime(2024, 11, 3, 6, 30, 0, 123456),) * 2]


def first_three_fields(line):
    return F.struct(
        *[
            csv_fields.get_field_text(csv_fields.split_line(line, 3), index)
            for index in range(3)
        ]
    )


def test_csv_fields_round_trip_with_standard_quoting(spark):
    rng = random.Random(1)
    expected = {}
    for _ in range(3000):
        lengths = rng.choices(range(5), k=rng.randint(2, 5))
        fields = ["".join(rng.choices('a," \\\t#é;', k=length)) for length in lengths]
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        expected[line.getvalue()] = tuple(
            field or None for field in (fields + [""])[:3]
        )
    assert evaluate(spark, first_three_fields, expected) == expected


def test_split_line_handles_wide_long_and_malformed_lines(spark):
    # Synthetic edge cases.
    expected = {
        "1,a,b" + ",x" * 30_000: ("1", "a", "b"),
        '1,"a,b",c' + ',"x"' * 30_000: ("1", "a,b", "c"),
        '1,"' + 'x""' * 200_000 + '",c': ("1", 'x"' * 200_000, "c"),
        "\ufeff1,a\uffffb,\0": ("\ufeff1", "a\uffffb", "\0"),
        '1,"never closed,c': ("1", '"never closed', "c"),
    }
    assert evaluate(spark, first_three_fields, expected) == expected


def test_null_markers_must_match_exactly(spark):
    expected = {
        "NA": None,
        "#N/A N/A": None,
        "null": None,
        " NA": " NA",
        "na": "na",
        "Null": "Null",
        " ": " ",
    }
    assert evaluate(spark, csv_fields.unless_null_marker, expected) == expected


def test_parse_integer_handles_valid_and_invalid_input(spark):
    expected = {"7": 7, " +7 ": 7, "-007.00": -7, "9223372036854775807.0": 2**63 - 1}
    expected |= dict.fromkeys(
        [
            "7.5",
            "7.",
            ".0",
            "1e3",
            "\t7",
            "7\n",
            "- 7",
            "E-7",
            "٧",
            "9223372036854775808",
            None,
        ]
    )
    assert evaluate(spark, csv_fields.parse_integer, expected) == expected


def test_text_normalization_preserves_accents_and_tabs(spark):
    assert evaluate(spark, fold_label, [" ÉQUIPE  ", "a\t"]) == {
        " ÉQUIPE  ": " équipe",
        "a\t": "a\t",
    }
    assert evaluate(spark, fold_person_name, ["  ΟΔΟΣ  İ "]) == {
        "  ΟΔΟΣ  İ ": "ΟΔΟΣ  İ".lower()
    }
