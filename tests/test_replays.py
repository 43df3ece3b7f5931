"""Tests for receipts, recovery and traffic replay. All requests and files are synthetic."""

import random
from collections import Counter
from datetime import timedelta

from hireledger import HIRES, TABLES
from hireledger.plans.backups.recovery import recover
from hireledger.plans.batches.ingest import REQUEST_LOG
from hireledger.plans.batches.receipts import ingest_request_files, read_receipts
from hireledger.plans.reports.replay import (
    ABOVE_MEAN_REPORT,
    BY_QUARTER_REPORT,
    replay_traffic,
)
from hireledger.runtime.literals import create_local_df
from hireledger.sources.csv_files import LandedCsv
from hireledger.sources.snapshots import LandedSnapshots
from hireledger.sources.warehouse import Version
from tests.support import (
    START_TIME,
    make_request_body,
    make_hire,
    make_landed_csv,
    requests,
    sorted_rows,
    store_hires,
    write_files,
)

RECEIPT_COLUMNS = (
    "file_path",
    "run_no",
    "status",
    "inserted",
    "first_id",
    "last_id",
    "rejected_indexes",
)
REPORT_REQUEST_SCHEMA = (
    "request_id long, received_at timestamp_ntz, report_name string, year_text string"
)


def test_request_files_are_processed_once_in_path_order(warehouse, tmp_path):
    # Write the files in reverse so that modification time order differs from path order.
    initial_files = {
        "c/_late.json": make_request_body(HIRES.name, make_hire(job_id=4)),
        "b 50%.json": make_request_body(
            "jobs", {"job": "Fitter"}, *[None] * 10, {"job": "Welder"}
        ),
        "a.json": make_request_body(HIRES.name, make_hire(job_id=4), 7),
        ".empty": "",
    }
    for files in (initial_files, {"0.json": initial_files["a.json"]}):
        inbox = write_files(
            tmp_path / "inbox", {path: text.encode() for path, text in files.items()}
        )
        ingest_request_files(warehouse, inbox)
    tables = warehouse.current()
    assert sorted_rows(read_receipts(tables), *RECEIPT_COLUMNS) == [
        (".empty", 1, "bad_json", 0, None, None, None),
        ("0.json", 2, "ok", 1, 2, 2, "1"),
        ("a.json", 1, "failed", 0, None, None, "1"),
        ("b 50%.json", 1, "ok", 2, 3, 4, "1,2,3,4,5,6,7,8,9,10"),
        ("c/_late.json", 1, "ok", 1, 1, 1, None),
    ]
    rejected_rows = sorted_rows(
        tables["batch_rejects_hired_employees"], "file_path", "row_index", "row_data"
    )
    assert rejected_rows == [("0.json", 1, "7"), ("a.json", 1, "7")]
    assert ingest_request_files(warehouse, inbox).isEmpty()
    assert warehouse.current().number == tables.number


def make_snapshots(spark, timestamps):
    """Build a single-row snapshot of each table, with backup IDs starting at 11."""
    snapshot_rows = [(1, "Sales"), (5, "Analyst"), (9, "Bo", "2020-01-01", 1, 5)]
    catalog = [
        (11 + index, table.name, timestamps[index], table.name)
        for index, table in enumerate(TABLES)
    ]
    records = {
        table.name: create_local_df(
            spark,
            [(*snapshot_rows[index], 11 + index, 1)],
            table.schema.add("backup_id", "long").add("record_no", "long"),
        )
        for index, table in enumerate(TABLES)
    }
    schema = (
        "backup_id long, table_name string, taken_at timestamp_ntz, file_path string"
    )
    return LandedSnapshots(create_local_df(spark, catalog, schema), records)


def test_recovery_replays_only_post_snapshot_input_and_is_idempotent(
    spark, empty_warehouse
):
    # The first file and the first request have the same timestamp as the jobs snapshot.
    snapshot_time = START_TIME + timedelta(days=1)
    snapshots = make_snapshots(spark, [START_TIME, snapshot_time, START_TIME])
    files = {"a/jobs.csv": ["1,Saved"], "b/jobs.csv": ["1,Fitter", "2,"]}
    files["hired_employees.csv"] = ["1,Cy,2021-01-01,1,6"]
    bodies = [
        make_request_body("jobs", {"job": "Saved"}),
        make_request_body("jobs", {"job": "Welder"}, 7),
        make_request_body(HIRES.name, make_hire(job_id=7)),
    ]
    requests_df = requests(spark, bodies).selectExpr(
        "request_id", "received_at + INTERVAL 1439 MINUTES received_at", "body"
    )

    assert (
        recover(
            empty_warehouse,
            snapshots,
            START_TIME,
            make_landed_csv(spark, files),
            requests_df,
        ).rows
        is None
    )
    assert empty_warehouse.current().number == 0
    for _ in range(2):
        recovery = recover(
            empty_warehouse,
            snapshots,
            snapshot_time,
            make_landed_csv(spark, files),
            requests_df,
        )
    expected_jobs = [
        (5, "Analyst", "snapshot", 12),
        (6, "Fitter", "csv", 2),
        (7, "Welder", "api", 2),
    ]
    expected_hires = [(9, 5, "snapshot", 13), (10, 6, "csv", 3), (11, 7, "api", 3)]
    assert sorted_rows(recovery.rows["jobs"]) == expected_jobs
    assert (
        sorted_rows(recovery.rows[HIRES.name], "id", "job_id", "source", "unit_id")
        == expected_hires
    )
    tables = empty_warehouse.current()
    expected_counts = {
        "jobs": 3,
        REQUEST_LOG: 2,
        "csv_files_jobs": 1,
        "csv_rejects_jobs": 1,
        "batch_rejects_jobs": 1,
    }
    assert {name: tables[name].count() for name in expected_counts} == expected_counts


def test_recovery_avoids_max_id_rescans_with_edge_case_files(
    spark, empty_warehouse, monkeypatch
):
    # The departments file fails to load, the jobs file is listed twice, and the hires file has null and blank lines.
    files = {
        "departments.csv": ["1," + "x" * 256],
        "jobs.csv": ["1,Fitter", "1,Welder"],
    }
    files["hired_employees.csv"] = [None, "", "1,Cy,2021-01-01,1,5", "2,,,,"]
    landed = make_landed_csv(spark, files)
    source = LandedCsv(
        landed.listing.union(landed.listing.filter("file_id = 2")), landed.lines
    )
    bodies = [
        make_request_body("departments", {"department": "Legal"}),
        make_request_body("jobs", {"job": "Cook"}),
        make_request_body(HIRES.name, None),
    ]
    requests_df = requests(
        spark, [*bodies, None, make_request_body(HIRES.name, make_hire(job_id=5))]
    )
    original_last_id = Version.last_id
    unscanned_parts = []

    def spy_last_id(version, name):
        unscanned_parts.extend(
            version.parts(name)[version._entries[name].parts_scanned :]
        )
        return original_last_id(version, name)

    monkeypatch.setattr(Version, "last_id", spy_last_id)
    recovery = recover(
        empty_warehouse,
        make_snapshots(spark, [START_TIME] * 3),
        START_TIME,
        source,
        requests_df.union(requests_df),
    )
    assert unscanned_parts == []
    assert sorted_rows(recovery.rows["departments"], "id", "source") == [
        (1, "snapshot"),
        (2, "api"),
    ]
    assert sorted_rows(recovery.rows[HIRES.name], "id", "source") == [
        (9, "snapshot"),
        (10, "csv"),
        (11, "api"),
    ]
    *_, (last_loaded_id, _), last_row = sorted_rows(
        recovery.rows["jobs"], "id", "source"
    )
    assert last_row == (last_loaded_id + 1, "api")
    assert empty_warehouse.current().last_id(HIRES.name) == 11


def test_replayed_responses_match_point_in_time_reports(
    spark, warehouse, checked_plans
):
    rng, years = random.Random(1), (2020, 2021, 2022)
    dept_names = {1: "Sales", 2: "Legal", 3: "Support", 4: "Training", 5: "Sales"}
    # Department 6 does not exist until the first request creates it.
    initial_hires = [
        (rng.choice(years[:2]), rng.choice([1, 1, 2, 5, 6, None]), 1) for _ in range(25)
    ]
    tables = store_hires(
        warehouse,
        [
            (hire_id, "Ana", f"{year}-05-01", *ids)
            for hire_id, (year, *ids) in enumerate(initial_hires)
        ],
    )
    hires = [
        (year, dept_id if dept_id in dept_names else None, job_id, False)
        for year, dept_id, job_id in initial_hires
    ]
    dept_names[6], bodies, report_requests, expected = (
        "Legal",
        [make_request_body("departments", {"department": "Legal"})],
        [],
        [],
    )
    for minute in range(1, 14):
        for report, year in (
            (report, year)
            for report in (BY_QUARTER_REPORT, ABOVE_MEAN_REPORT)
            for year in years
        ):
            year_hires = [row for row in hires if row[0] == year]
            counts = list(
                Counter(
                    (dept_names.get(dept_id), job_id)
                    for _, dept_id, job_id, _ in year_hires
                ).values()
            )
            if report == ABOVE_MEAN_REPORT and year_hires:
                mean = len(year_hires) / len({row[1] for row in year_hires})
                counts = [
                    total
                    for total in Counter(row[1] for row in hires).values()
                    if total > mean
                ]
            expected.append(
                (
                    len(report_requests),
                    "ok",
                    year,
                    len(counts),
                    sum(counts),
                    sum(row[3] for row in year_hires),
                )
            )
            report_requests.append(
                (
                    len(report_requests),
                    START_TIME + timedelta(minutes=minute),
                    report,
                    str(year),
                )
            )
        batch = [
            (rng.choices(years, [1, 8, 1])[0], rng.randint(1, 6), 2)
            for _ in range(minute)
        ]
        rows = [
            make_hire(datetime=f"{year}-01-01", department_id=dept_id, job_id=job_id)
            for year, dept_id, job_id in batch
        ]
        bodies.append(make_request_body(HIRES.name, *rows))
        hires += [(*row, True) for row in batch]
    invalid_requests = [
        (-2, START_TIME, None, "2021"),
        (-1, START_TIME, BY_QUARTER_REPORT, "0"),
    ]
    report_requests_df = create_local_df(
        spark,
        [*report_requests, *report_requests[:5], *invalid_requests],
        REPORT_REQUEST_SCHEMA,
    )
    assert sorted_rows(
        replay_traffic(tables, requests(spark, bodies), report_requests_df)
    ) == [
        (-2, "unknown_report", None, None, None, None),
        (-1, "bad_year", None, None, None, None),
        *expected,
    ]
