import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from hireledger import HIRES, TABLES, Dataset
from hireledger.plans.batches import duckdb_sql, queries, rejects
from hireledger.plans.batches.anomalies import detect_daily_anomalies
from hireledger.plans.batches.envelopes import check_envelopes
from hireledger.plans.batches.ingest import REQUEST_LOG, ingest_requests
from hireledger.plans.batches.monitoring import (
    payload_schema_drift,
    reporting_lag,
    resent_batches,
)
from hireledger.plans.batches.validation import validate_requests, format_reasons
from hireledger.runtime.literals import create_local_df
from hireledger.sources.request_files import REQUEST_SCHEMA, read_request_files
from tests.support import (
    START_TIME,
    make_request_body,
    make_hire,
    read_json_lines,
    generate_mutations,
    requests,
    rows,
    sorted_rows,
    sql_rows,
    write_files,
)


def make_hire_json(**raw_fields):
    """Return a valid hire as a JSON string, with `raw_fields` appended verbatim."""
    return (
        json.dumps(make_hire())[:-1]
        + "".join(f', "{key}": {raw_value}' for key, raw_value in raw_fields.items())
        + "}"
    )


def make_envelope_json(table_name, elements):
    return f'{{"table_name": {table_name}, "rows": {elements}}}'


def make_body_json(table_name, element):
    return make_envelope_json(f'"{table_name}"', f"[{element}]")


def test_envelope_status_reports_first_failed_check(spark):
    valid_body = make_request_body("jobs", 1)
    # Synthetic request bodies, most of them intentionally invalid.
    malformed_bodies = [
        None,
        "",
        " ",
        valid_body[:-1],
        valid_body + "x",
        valid_body + valid_body,
        valid_body + "]",
        valid_body + ",1",
        "1,2",
        "NaN",
        "{'a': 1}",
    ]
    malformed_bodies += [
        '{"rows": [1,]}',
        '{"rows": [01]}',
        '{"rows": ["\t"]}',
        "﻿" + valid_body,
    ]
    falsy_values = ["null", "false", "0", "-0.0", "0e3", '""', "[]", "{ }"]
    expected = {
        **dict.fromkeys(malformed_bodies, ("bad_json", None, None)),
        **dict.fromkeys(
            ["null", "7", json.dumps(valid_body), f"[{valid_body}]"],
            ("not_object", None, None),
        ),
        **{
            make_envelope_json(value, "[1]"): ("missing_table_name", None, 1)
            for value in falsy_values
        },
        '{"Table_Name": "jobs", "rows": 1}': ("missing_table_name", None, None),
        **{
            make_envelope_json(1, value): (
                "missing_rows",
                None,
                0 if value == "[]" else None,
            )
            for value in falsy_values
        },
        '{"table_name": "x"}': ("missing_rows", None, None),
        **{
            make_envelope_json(1, value): ("rows_not_list", None, None)
            for value in ('"[1]"', '"0"', "true")
        },
        make_request_body("x", *[1] * 1001): ("too_many_rows", None, 1001),
        **{
            make_request_body(name, 1): ("unknown_table", None, 1)
            for name in ("Jobs", "jobs ", "0", 3, True, ["jobs"])
        },
        make_request_body("jobs", *[None] * 1000): ("ok", "jobs", 1000),
        '\r\n {"rows":[1,2],\n"x":{"rows":[]},"table_\\u006eame":"j\\u006fbs"}\t': (
            "ok",
            "jobs",
            2,
        ),
        '{"table_name": "x", "rows": [], "table_name": "jobs", "rows": [1]}': (
            "ok",
            "jobs",
            1,
        ),
    }
    outcomes = sorted_rows(check_envelopes(requests(spark, expected)))
    assert {
        body: outcome[1:] for body, outcome in zip(expected, outcomes, strict=True)
    } == expected


def test_json_validation_matches_python_on_fuzzed_bodies(spark):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    seeds = [
        make_request_body("jobs", {"job": 'a"é'}),
        '{"rows":[-1.5e2,0,true,null,{}]}',
        "[[],{}]",
        "10",
        '"a"',
    ]
    bodies = generate_mutations(seeds, '{}[]",:\\ \t\n\f\0/u01e.-+', 20_000)
    statuses = sorted_rows(
        check_envelopes(requests(spark, bodies)), "request_id", "status"
    )
    assert [
        body
        for body, (_, status) in zip(bodies, statuses)
        if is_valid_json(body) == (status == "bad_json")
    ] == []


def test_validation_reports_all_reject_reasons_in_order(spark):
    invalid_integers = [
        '"1"',
        "1.0",
        "1e0",
        "true",
        "null",
        "[1]",
        "9223372036854775808",
    ]
    hire_cases = {
        **dict.fromkeys(
            [
                make_hire_json(),
                make_hire_json(name='""'),
                make_hire_json(job_id="-0"),
                make_hire_json(job_id=-(2**63)),
            ]
        ),
        **dict.fromkeys(["[1]", '"{}"', "null", "3"], "not_object"),
        **{
            make_hire_json(job_id=value): "wrong_type:job_id"
            for value in invalid_integers
        },
        **{
            make_hire_json(datetime=value): "wrong_type:datetime;bad_format:datetime"
            for value in ("5", "null")
        },
        make_hire_json(datetime='"2021-02-30"'): "bad_format:datetime",
        make_hire_json(
            **{"id": 1, "é": 1, "Z": "null", "a.b": "{}", "": 1}
        ): "unexpected_keys:,Z,a.b,id,é",
        make_hire_json(**{"\U0001f331": 1, "Ａ": 1}): "unexpected_keys:Ａ,\U0001f331",
        "{}": "missing_keys:datetime,department_id,job_id,name",
        '{"Name": "x", "datetime": "", "job_id": "", "department_id": {}}': (
            "missing_keys:name;unexpected_keys:Name;bad_format:datetime;wrong_type:department_id;wrong_type:job_id"
        ),
    }
    job_cases = {
        '{"job": 5, "job": "x"}': None,
        '{"job": null}': "wrong_type:job",
        '{"job": 5, "x": 1}': "unexpected_keys:x;wrong_type:job",
        '{"department": "x"}': "missing_keys:job;unexpected_keys:department",
    }
    bodies = [
        *[make_body_json(HIRES.name, element) for element in hire_cases],
        *[make_body_json("jobs", element) for element in job_cases],
    ]
    results = sorted_rows(
        validate_requests(requests(spark, bodies)), "request_id", format_reasons()
    )
    assert (
        dict(
            zip(
                [*hire_cases, *job_cases],
                [reasons for _, reasons in results],
                strict=True,
            )
        )
        == hire_cases | job_cases
    )


def test_pathological_body_does_not_affect_other_requests(spark, warehouse):
    # Synthetic edge cases.
    expected = {
        '{"job":' * 990 + "1" + "}" * 990: ("ok", 0, 1),
        "[" * 5000 + "]" * 5000: ("bad_json", 0, 0),
        json.dumps({f"key {i}": 1 for i in range(20_000)}): ("ok", 0, 1),
        r'{"\ud800": 1e999, "\ud801": 2}': ("ok", 0, 1),
        json.dumps({"job": "x" * 5_000_000}): ("failed", 0, 0),
        '{"job": "Fitter"}': ("ok", 1, 0),
    }
    requests_df = requests(
        spark, [make_body_json("jobs", element) for element in expected]
    )
    outcomes = sorted_rows(
        ingest_requests(warehouse, requests_df).outcomes,
        "request_id",
        "status",
        "inserted",
        "rejected",
    )
    assert [outcome[1:] for outcome in outcomes] == list(expected.values())
    assert sorted_rows(
        payload_schema_drift(requests_df).filter("key_name = 'job'"), "json_type"
    ) == [("object",), ("string",)]


def test_only_unpaired_surrogates_are_replaced_in_names(spark):
    requests_df = requests(
        spark,
        [
            make_body_json(
                "jobs", r'{"job": "\ud83c\uDF31 \ud83c \\ud83c \udf31\u00e9"}'
            )
        ],
    )
    assert rows(validate_requests(requests_df), "job") == [
        ("🌱 \ufffd \\ud83c \ufffdé",)
    ]


def test_batch_ingestion_matches_sequential_processing(
    spark, warehouse, many_partitions
):
    rng = random.Random(5)
    expected_tables = {
        table.name: sorted_rows(warehouse.current()[table.name]) for table in TABLES
    }
    request_rows, expected_outcomes = [], []
    # Three requests share each timestamp, so the request id has to break ties.
    arrivals = sorted(zip([i // 3 for i in range(240)], rng.sample(range(1000), 240)))
    for offset_seconds, request_id in arrivals:
        table = rng.choice([*TABLES, HIRES, HIRES])
        elements = [
            {table.name_column: "n" * rng.choice([0, 1, 2, 3, 4, 255, 256])}
            for _ in range(3)
        ]
        if table == HIRES:
            # Use foreign keys near the latest parent id, so their validity depends on request order.
            id_offsets = [-300, -1, 0, 0, 0, 1]
            foreign_keys = {
                field.name: len(expected_tables[field.parent]) + rng.choice(id_offsets)
                for field in HIRES.foreign_keys
            }
            elements = [make_hire(**element, **foreign_keys) for element in elements]
        payload = [
            element if rng.random() < 0.6 else {"wrong": 1} for element in elements
        ]
        request_rows.append(
            (
                request_id,
                START_TIME + timedelta(seconds=offset_seconds),
                make_request_body(table.name, *payload),
            )
        )

        accepted = [element for element in payload if "wrong" not in element]
        should_fail = any(
            len(element[table.name_column]) > 255
            or any(
                not 1 <= element[field.name] <= len(expected_tables[field.parent])
                for field in table.foreign_keys
            )
            for element in accepted
        )
        for element in [] if should_fail else accepted:
            expected_tables[table.name].append(
                (
                    len(expected_tables[table.name]) + 1,
                    *[element[name] for name in table.value_columns],
                )
            )
        expected_outcomes.append(
            (
                request_id,
                "failed" if should_fail else "ok",
                0 if should_fail else len(accepted),
                3 - len(accepted),
            )
        )

    ingest_requests(
        warehouse,
        create_local_df(
            spark, rng.sample(request_rows * 2, 2 * len(request_rows)), REQUEST_SCHEMA
        ),
    )
    tables = warehouse.current()
    assert sorted_rows(
        tables[REQUEST_LOG], "request_id", "status", "inserted", "rejected"
    ) == sorted(expected_outcomes)
    assert {
        name: sorted_rows(tables[name]) for name in expected_tables
    } == expected_tables


def test_failed_request_still_logs_rejects_per_table(spark, warehouse, tmp_path):
    bodies = [
        make_request_body(HIRES.name, make_hire(job_id=9), {"año": [1, {"a": None}]}),
        make_request_body("jobs", {"job": "x"}, None),
        "{",
    ]
    ingest_requests(warehouse, requests(spark, bodies))
    assert warehouse.current()[HIRES.name].isEmpty()
    (hire_reject,) = read_json_lines(
        tmp_path / "warehouse/batch_rejects_hired_employees"
    )
    (job_reject,) = read_json_lines(tmp_path / "warehouse/batch_rejects_jobs")
    assert (hire_reject["row_index"], hire_reject["row_data"]) == (
        1,
        '{"año":[1,{"a":null}]}',
    )
    assert hire_reject["reasons"] == [
        "missing_keys:datetime,department_id,job_id,name",
        "unexpected_keys:año",
    ]
    assert (
        job_reject["row_data"],
        job_reject["reasons"],
        "logged_at" in job_reject,
    ) == ("null", ["not_object"], True)


def test_reject_log_contains_every_rejected_element(spark, data_dir):
    def parse_entries(entries):
        return [(*entry[:-1], json.loads(entry[-1])) for entry in sorted(entries)]

    logged_rejects = rows(queries.batch_rejects(spark, data_dir))
    assert parse_entries(logged_rejects) == parse_entries(
        sql_rows(data_dir, duckdb_sql.REJECTED_ELEMENTS)
    )


def test_repair_applies_only_unambiguous_fixes(spark, warehouse):
    recoverable = [
        make_hire(id=7),
        make_hire(job_id="002"),
        make_hire(name=" Bo ", datetime=" 2021-01-15  "),
    ]
    unrecoverable = [
        make_hire(job_id=" 2"),
        make_hire(job_id=2.0),
        make_hire(job_id="9"),
        make_hire(datetime="\t2021-01-15"),
        make_hire(name=5),
        None,
    ]
    unrecoverable.append(make_hire(id=7, name="x" * 256))
    recovered_df = rejects.repair_rejected_hires(
        warehouse,
        requests(
            spark,
            [make_request_body(HIRES.name, *recoverable, *unrecoverable, make_hire())],
        ),
    )
    assert sorted_rows(recovered_df, "row_index", "name", "datetime", "job_id") == [
        (0, "Ana", "2021-01-15T09:00:00Z", 1),
        (1, "Ana", "2021-01-15T09:00:00Z", 2),
        (2, " Bo ", "2021-01-15", 1),
    ]
    assert warehouse.current()[rejects.UNRECOVERED_HIRES].count() == len(unrecoverable)


def test_schema_drift_distinguishes_integers_from_other_numbers(spark):
    json_types = {
        "1": "integer",
        "1.0": "number",
        "1e0": "number",
        "1" * 50: "number",
        "[]": "array",
        "null": "null",
    }
    drift_df = payload_schema_drift(
        requests(
            spark,
            [
                make_body_json(HIRES.name, f'{{"job_id": {value}}}')
                for value in json_types
            ],
        )
    )
    assert sorted_rows(drift_df, "json_type", "expected", "elements") == [
        ("array", False, 1),
        ("integer", True, 1),
        ("null", False, 1),
        ("number", False, 3),
    ]


def test_resent_batches_are_detected_across_partitions(
    spark, warehouse, many_partitions
):
    bodies = [make_request_body(HIRES.name, make_hire())] * 200 + ["{", "{", None, None]
    resent_df = resent_batches(requests(spark, bodies), warehouse.current())
    assert sorted_rows(resent_df) == [(i, 1, i, 60, 1) for i in range(2, 201)]


def test_lag_quantiles_are_within_rank_tolerance(spark, larger_data_dir):
    exact_lags = dict(sql_rows(larger_data_dir, duckdb_sql.REPORTING_LAGS))
    estimates = rows(queries.approx_reporting_lag(spark, larger_data_dir))
    assert {estimate[:2] for estimate in estimates} == {
        (key, len(lags)) for key, lags in exact_lags.items()
    }
    for department_id, hire_count, *quantiles in estimates:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * hire_count)
            max_rank = math.ceil((probability + 0.005) * hire_count)
            assert (
                quantile in exact_lags[department_id][max(min_rank - 1, 0) : max_rank]
            )


def test_reporting_lag_uses_local_dates_of_valid_hires_in_known_departments(
    spark, warehouse
):
    included = [
        make_hire(datetime="2024-03-09T23:59:59-18:00"),
        make_hire(datetime="2024-03-12"),
        make_hire(datetime="2024-03-10"),
    ]
    excluded = [make_hire(department_id=99), make_hire(datetime=None), None]
    requests_df = requests(
        spark,
        [
            make_request_body(HIRES.name, *included, *excluded),
            make_request_body("jobs", {"job": "x"}),
            None,
        ],
    )
    assert rows(reporting_lag(requests_df.union(requests_df), warehouse.current())) == [
        (1, 3, 0, 1, 1)
    ]


def test_flags_injected_anomalies_but_not_low_weekend_volume(spark):
    rng = random.Random(6)
    valid_body = make_request_body(HIRES.name, make_hire(), make_hire())
    invalid_body = make_request_body(HIRES.name, make_hire(), make_hire(job_id="1"))
    request_rows = []
    for day in range(70):
        received_at = START_TIME + timedelta(days=day)
        baseline_volume = (
            rng.randint(50, 70) if received_at.weekday() < 5 else rng.randint(5, 12)
        )
        volume = {16: 250, 31: 0}.get(day, baseline_volume)
        bodies = [
            invalid_body if rng.random() < (0.9 if day == 45 else 0.05) else valid_body
            for _ in range(volume)
        ]
        bodies = ["{"] * volume if day == 58 else bodies
        # A single large, fully rejected batch is an isolated client error and must not be flagged.
        bodies += [make_request_body(HIRES.name, *[{}] * 1000)] * (day == 9)
        request_rows += [
            (day * 1000 + i, received_at, body) for i, body in enumerate(bodies)
        ]

    anomalies_df = detect_daily_anomalies(
        create_local_df(spark, request_rows, REQUEST_SCHEMA)
    )
    rows_by_day = {
        (row.received_on - START_TIME.date()).days: row
        for row in anomalies_df.collect()
    }
    assert sorted(rows_by_day) == list(range(70))
    findings = {day: row.findings for day, row in rows_by_day.items() if row.unusual}
    assert findings == {16: "flooded", 31: "silent", 45: "broken", 58: "broken"}
    assert (
        rows_by_day[16].requests,
        rows_by_day[45].worst_defect,
        rows_by_day[58].worst_defect,
    ) == (250, "wrong_type:job_id", "refused")


def test_reject_log_preserves_extreme_numeric_values(spark, empty_warehouse):
    elements = [
        '{"job": 1e999}',
        f'{{"job": [-{"7" * 50}, 2.5E-400, 1.5, true], "x": "a \\" 1e5"}}',
        "0." + "3" * 45,
    ]
    requests_df = requests(
        spark, [make_envelope_json('"jobs"', f"[{', '.join(elements)}]")]
    )
    logged_rejects = sorted_rows(
        rejects.quarantine_rejects(empty_warehouse, requests_df),
        "row_index",
        "row_data",
    )
    for (_, row_data), element in zip(logged_rejects, elements, strict=True):
        assert json.loads(row_data, parse_float=Decimal) == json.loads(
            element, parse_float=Decimal
        )


def test_each_request_file_is_ingested_once_and_logged_by_path(
    spark, warehouse, tmp_path
):
    request_lines = [make_request_body("jobs", {"job": "Fitter"}, {"job": 5})]
    for files in (
        {"a b/1.json": request_lines, "empty.json": b""},
        {"_old/2.json": request_lines},
    ):
        ingest_requests(
            warehouse, read_request_files(spark, write_files(tmp_path / "inbox", files))
        )
    tables = warehouse.current()
    assert sorted_rows(tables[REQUEST_LOG], "file_path", "status", "first_id") == [
        ("_old/2.json", "ok", 4),
        ("a b/1.json", "ok", 3),
        ("empty.json", "bad_json", None),
    ]
    assert (tables["jobs"].count(), tables["batch_rejects_jobs"].count()) == (4, 2)


def test_outlier_timestamp_does_not_change_findings_for_other_days(
    spark, larger_data_dir
):
    requests_df = Dataset(spark, larger_data_dir)["batch_requests"]
    outlier_df = create_local_df(
        spark,
        [(-1, datetime(2023, 9, 1), make_request_body("jobs", {"job": "Fitter"}))],
        REQUEST_SCHEMA,
    )
    input_dfs = (requests_df, requests_df.union(outlier_df))
    before, after = (
        set(rows(detect_daily_anomalies(df), "received_on", "findings"))
        for df in input_dfs
    )
    assert before < after and {"flooded", "silent"} <= {
        finding for _, finding in before
    }
