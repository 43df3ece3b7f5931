"""Check query results against manually calculated expected rows for a small synthetic dataset."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from hireledger import Dataset
from hireledger.plans.backups import queries as backups
from hireledger.plans.batches import queries as batches
from hireledger.plans.csv_loads import queries as csv_loads
from hireledger.plans.quality import queries as quality
from hireledger.plans.reports import queries as reports
from hireledger.runtime.literals import create_local_df
from tests.support import START_TIME, make_request_body, make_hire, sorted_rows

FILES = {
    "departments.csv": ["1,Sales", "2,NA", "3,Legal"],
    "jobs.csv": ["1,Clerk"],
    "a/hired_employees.csv": [
        "1,Ana,2020-02-01,1,1",
        "",
        "2,Zed,2021-05-05,2,1",
        "3,,2021-05-05,1,1",
    ],
    "b/hired_employees.csv": ["4,Bo,2021-01-01,1,1", "5,Yul,2021-01-01,7.5,8"],
    "Hired-Employees.txt": [],
}
TABLES = {
    "departments": [(1, "Sales"), (2, "SALES ")],
    "jobs": [(1, "Clerk"), (2, "Agent")],
    "hired_employees": [
        (1, "Ana", "2020-02-01", 1, 1),
        (2, "Bo", "2021-01-01", 1, 1),
        (3, "Bo", "2021-03-31T23:00:00Z", 1, 2),
        (4, " ", "2021-04-01", 2, 1),
        (5, None, "2021-12-31", 9, 1),
        (6, "Flo", "2021-02-30", 1, None),
    ],
    "csv_files": [(file_id, path, START_TIME) for file_id, path in enumerate(FILES, 1)],
    "csv_lines": [
        (file_id, *line)
        for file_id, lines in enumerate(FILES.values(), 1)
        for line in enumerate(lines, 1)
    ],
    "batch_requests": [
        (
            1,
            START_TIME,
            make_request_body("jobs", {"job": "Pilot"}, {"job": 5}, {"job": None}, {}),
        ),
        (2, START_TIME, make_request_body("hired_employees", make_hire(job_id=3))),
        (
            3,
            START_TIME,
            make_request_body(
                "hired_employees", make_hire(), make_hire(job_id=4), "text"
            ),
        ),
        (4, START_TIME, "{"),
    ],
    "backup_files": [
        (1, "jobs", START_TIME, "jobs.avro"),
        (2, "hired_employees", START_TIME, "hires.avro"),
    ],
    "backup_departments": [],
    "backup_jobs": [
        (1, 1, 7, "Clerk"),
        (1, 2, 7, "x" * 256),
        (1, 3, None, None),
        (99, 1, None, "Unlisted"),
    ],
    "backup_hires": [(2, 1, 7, "Ana", None, 1, 2**31, None)],
}
END_OF_MARCH = datetime(2021, 3, 31, 23)
APRIL = datetime(2021, 4, 1)
FIRST = datetime(2020, 2, 1)
LAST = datetime(2021, 12, 31)
EXPECTED = {
    reports.hiring_subtotals: [
        ("all", None, None, None, 3, 1, 0, 1, 5),
        ("department", 2020, "Sales", None, 1, 0, 0, 0, 1),
        ("department", 2021, None, None, 0, 0, 0, 1, 1),
        ("department", 2021, "SALES ", None, 0, 1, 0, 0, 1),
        ("department", 2021, "Sales", None, 2, 0, 0, 0, 2),
        ("job", 2020, "Sales", "Clerk", 1, 0, 0, 0, 1),
        ("job", 2021, None, "Clerk", 0, 0, 0, 1, 1),
        ("job", 2021, "SALES ", "Clerk", 0, 1, 0, 0, 1),
        ("job", 2021, "Sales", "Agent", 1, 0, 0, 0, 1),
        ("job", 2021, "Sales", "Clerk", 1, 0, 0, 0, 1),
        ("year", 2020, None, None, 1, 0, 0, 0, 1),
        ("year", 2021, None, None, 2, 1, 0, 1, 4),
    ],
    reports.top_jobs_per_department: [
        (2020, "Sales", 1, "Clerk", 1, 1.0),
        (2021, "SALES ", 1, "Clerk", 1, 1.0),
        (2021, "Sales", 1, "Agent", 1, 0.5),
        (2021, "Sales", 2, "Clerk", 1, 0.5),
    ],
    reports.hiring_growth_by_quarter: [
        (None, 2021, 4, 1, 0, None, 1),
        (1, 2020, 1, 1, 0, None, 1),
        (1, 2021, 1, 2, 1, 1.0, 3),
        (2, 2021, 2, 1, 0, None, 1),
    ],
    reports.mean_hires_per_year: [(2020, 1, 1, 1, 1), (2021, 4, 3, 1, 1)],
    reports.hires_per_department_year: [
        (None, 2021, None, 1, 1),
        (1, 2020, "Sales", 1, 3),
        (1, 2021, "Sales", 2, 3),
        (2, 2021, "SALES ", 1, 1),
    ],
    reports.hires_by_quarter_folded_names: [
        (None, "clerk", 0, 0, 0, 1),
        ("sales", "agent", 1, 0, 0, 0),
        ("sales", "clerk", 1, 1, 0, 0),
    ],
    backups.check_primary_keys: [
        (1, None, "jobs", "null_key", 1, 1, 3),
        (1, 7, "jobs", "repeated", 2, 2, 1),
    ],
    backups.check_foreign_keys: [
        (None, 5, "department_id", 5, 9),
        (2, 1, "job_id", 7, 2**31),
    ],
    backups.check_column_rules: [
        (1, 2, "job", "jobs", "too_long", 256),
        (1, 3, "job", "jobs", "null_value", None),
        (2, 1, "job_id", "hired_employees", "out_of_range", 2**31),
    ],
    quality.profile_stored_columns: [
        ("departments", "department", 2, 0, 2, 0, 5, 6),
        ("departments", "id", 2, 0, 2, 0, 1, 2),
        ("hired_employees", "datetime", 6, 0, 6, 0, 10, 20),
        ("hired_employees", "department_id", 6, 0, 3, 0, 1, 9),
        ("hired_employees", "id", 6, 0, 6, 0, 1, 6),
        ("hired_employees", "job_id", 6, 1, 2, 0, 1, 2),
        ("hired_employees", "name", 6, 1, 4, 1, 1, 3),
        ("jobs", "id", 2, 0, 2, 0, 1, 2),
        ("jobs", "job", 2, 0, 2, 0, 5, 5),
    ],
    quality.audit_hire_dates: [
        ("9999-99-99", False, 1, 6, None, None),
        ("9999-99-99", True, 4, 1, FIRST, LAST),
        ("9999-99-99T99:99:99Z", True, 1, 3, END_OF_MARCH, END_OF_MARCH),
    ],
    quality.dimension_usage: [
        ("departments", 1, "Sales", 4, 1, FIRST, END_OF_MARCH),
        ("departments", 2, "SALES ", 1, 0, APRIL, APRIL),
        ("jobs", 1, "Clerk", 4, 0, FIRST, LAST),
        ("jobs", 2, "Agent", 1, 0, END_OF_MARCH, END_OF_MARCH),
    ],
    quality.intake_row_accounting: [
        ("api", "departments", 0, 0, 0, 0, 0, 0),
        ("api", "hired_employees", 2, 1, 4, 1, 1, 2),
        ("api", "jobs", 1, 0, 4, 1, 3, 0),
        ("csv", "hired_employees", 2, 1, 5, 2, 1, 2),
    ],
    csv_loads.reconcile_csv_with_table: [
        (None, "2021-12-31", 9, 1, 0, 1),
        (" ", "2021-04-01", 2, 1, 0, 1),
        ("Bo", "2021-03-31T23:00:00Z", 1, 2, 0, 1),
        ("Flo", "2021-02-30", 1, None, 0, 1),
        ("Zed", "2021-05-05", 2, 1, 1, 0),
    ],
    csv_loads.migration_id_drift: [
        ("departments", 1, 1, 1, "Sales", 1, "Sales", False, 1),
        ("departments", 1, 2, 2, None, None, "Legal", True, 1),
        ("departments", 1, 3, 3, "Legal", 2, None, True, 0),
        ("jobs", 2, 1, 1, "Clerk", 1, "Clerk", False, 2),
    ],
    csv_loads.csv_refused_rows: [
        (4, 2, "department_id", "not_integer", "7.5"),
        (4, 2, "job_id", "unknown_id", "8"),
    ],
    csv_loads.file_name_match: [
        (1, "departments.csv", "departments", None, 3),
        (2, "jobs.csv", "jobs", None, 1),
        (3, "a/hired_employees.csv", "hired_employees", None, 3),
        (4, "b/hired_employees.csv", "hired_employees", None, 2),
        (5, "Hired-Employees.txt", None, "hired_employees", 0),
    ],
    batches.batch_refused_rows: [(3, 1, "job_id", "unknown_id", "4")],
    batches.reject_reasons_by_day: [
        (date(2024, 3, 10), "hired_employees", "not_object", 1, 1, 0.25),
        (date(2024, 3, 10), "jobs", "missing_keys:job", 1, 1, 0.25),
        (date(2024, 3, 10), "jobs", "wrong_type:job", 2, 1, 0.5),
    ],
}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("example")))
    for table, records in TABLES.items():
        pq.write_table(
            create_local_df(spark, records, dataset.schema(table)).toArrow(),
            dataset.path(table),
        )
    return dataset.root


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, example, query):
    assert sorted_rows(query(spark, example)) == EXPECTED[query]
