import pytest

from hireledger import HIRES, Dataset
from hireledger.plans.reports import queries
from hireledger.plans.reports.departments import (
    departments_above_mean,
    departments_above_own_year_mean,
)
from hireledger.plans.reports.facts import HIRE_FACTS, build_hire_facts
from hireledger.plans.reports.named import (
    process_report_requests,
    run_report,
    load_stored_reports,
)
from hireledger.plans.reports.quarterly import export_quarter_report, hires_by_quarter
from hireledger.plans.reports.refresh import refresh_quarter_report
from hireledger.runtime.literals import create_local_df
from tests.support import make_hires_df, read_json_lines, rows, sorted_rows, store_hires

HIRE_ROWS = [
    (1, "Ana", "2021-01-15T09:00:00Z", 1, 1),
    (2, "Bo", "2021-03-31T23:59:59Z", 1, 1),
    (3, "Cy", "2021-04-01T00:00:00Z", 1, 1),
    (4, "Di", "2021-12-31T23:30:00-05:00", 1, 2),
    (5, "Ed", "2021-07-01", 2, 2),
    (6, "Flo", "2021-08-10 12:00", 2, None),
    (7, "Gus", "2021-10-01T00:00:00Z", 5, 1),
    (8, "Hal", "2021-5-5T5:5:5Z", None, 1),
    (9, "Ivy", "2022-01-01T00:00:00+09:00", 3, 1),
    (10, "Jo", "2022-02-01T00:00:00Z", 3, 1),
    (11, "Kit", "2022-06-01T00:00:00Z", 3, 2),
    (12, "Lu", None, 2, 1),
    (13, "Mo", "2021-02-30", 2, 1),
]
EXPECTED_QUARTERS_2021 = [
    (None, "Analyst", 0, 1, 0, 0),
    ("Legal", None, 0, 0, 1, 0),
    ("Legal", "Engineer", 0, 0, 1, 0),
    ("Sales", "Analyst", 2, 1, 0, 1),
    ("Sales", "Engineer", 0, 0, 0, 1),
]
EXPECTED_ABOVE_MEAN = {
    2021: [(1, "Sales", 4), (3, "Support", 3)],
    2022: [(1, "Sales", 4)],
    2020: [],
    -2021: [],
}


@pytest.fixture
def tables(warehouse):
    return store_hires(warehouse, HIRE_ROWS)


def test_quarter_report_groups_by_name_and_sorts_nulls_first(tables):
    assert rows(hires_by_quarter(tables, 2021)) == EXPECTED_QUARTERS_2021
    assert (
        rows(run_report(tables, "employees-by-quarter", 2021)) == EXPECTED_QUARTERS_2021
    )


def test_above_mean_compares_all_time_totals_with_single_year_mean(tables):
    for year, expected in EXPECTED_ABOVE_MEAN.items():
        assert rows(departments_above_mean(tables, year)) == expected
        assert rows(run_report(tables, "employees-hired", year)) == expected
    assert rows(departments_above_own_year_mean(tables)) == [(2021, 1, "Sales", 4, 2.0)]


@pytest.mark.parametrize("year", [None, 0, "2021", True])
@pytest.mark.parametrize(
    "query", [queries.hires_by_quarter, queries.departments_above_mean]
)
def test_reports_reject_missing_or_invalid_year(spark, data_dir, query, year):
    with pytest.raises(ValueError, match="needs a year"):
        query(spark, data_dir, year)


def test_export_preserves_order_and_nulls(tables, tmp_path, many_partitions):
    export_quarter_report(hires_by_quarter(tables, 2021), str(tmp_path / "report"))
    fields = ["department", "job", "Q1", "Q2", "Q3", "Q4"]
    assert read_json_lines(tmp_path / "report") == [
        dict(zip(fields, row)) for row in EXPECTED_QUARTERS_2021
    ]


@pytest.mark.parametrize(
    "query", [queries.hires_by_quarter, queries.departments_above_mean]
)
def test_exported_rows_match_query_result(
    spark, data_dir, tmp_path, many_partitions, query
):
    report_df = query(spark, data_dir, 2020, str(tmp_path / "report"))
    assert (
        [tuple(record.values()) for record in read_json_lines(tmp_path / "report")]
        == rows(report_df)
        != []
    )


def test_report_requests_get_responses_and_distinct_results_are_exported(
    spark, tables, tmp_path, many_partitions
):
    cases = {
        ("employees-by-quarter", " +2021 "): ("ok", 2021, 5, 8),
        ("employees-by-quarter", "02021"): ("ok", 2021, 5, 8),
        ("employees-hired", "2021"): ("ok", 2021, 2, 7),
        ("employees-hired", "2022"): ("ok", 2022, 1, 4),
        ("employees-hired", "-999999999"): ("ok", -999999999, 0, 0),
        **{
            ("employees-hired", year): ("bad_year", None, None, None)
            for year in ("-0", "2021.0", "\t2021", "", None)
        },
        **{
            (name, "0"): ("unknown_report", None, None, None)
            for name in ("Employees-Hired", "../x", None)
        },
    }
    report_requests = [(request_id, *case) for request_id, case in enumerate(cases)]
    requests_df = create_local_df(
        spark,
        report_requests * 2,
        "request_id long, report_name string, year_text string",
    )
    responses_df = process_report_requests(
        tables, requests_df, str(tmp_path / "answers")
    )
    assert sorted_rows(responses_df) == [
        (request_id, *response) for request_id, response in enumerate(cases.values())
    ]
    exported = read_json_lines(
        tmp_path / "answers/employees-by-quarter/report_year=2021"
    )
    assert [tuple(record.values()) for record in exported] == EXPECTED_QUARTERS_2021
    exported = read_json_lines(tmp_path / "answers/employees-hired/report_year=2022")
    assert exported == [{"id": 1, "department": "Sales", "hired": 4}]


def test_custom_report_loads_from_sql_file(tables, tmp_path):
    (tmp_path / "newcomers.sql").write_text(
        "SELECT hire_year AS report_year, 1 AS hires, struct(name) AS record FROM {hire_facts} ORDER BY 1, record.name"
    )
    assert rows(
        run_report(tables, "newcomers", 2022, load_stored_reports(tmp_path))
    ) == [("Ivy",), ("Jo",), ("Kit",)]
    with pytest.raises(ValueError, match="unknown report"):
        run_report(tables, "newcomers", 2022)


def test_facts_are_partitioned_by_year_and_overwritten_on_rerun(warehouse, tables):
    build_hire_facts(warehouse)
    build_hire_facts(warehouse)
    facts_df = warehouse.current()[HIRE_FACTS]
    assert sorted_rows(facts_df.groupBy("hire_year").count()) == [
        (None, 2),
        (2021, 8),
        (2022, 3),
    ]
    assert all(
        "/hire_year=2022/" in path
        for (path,) in rows(facts_df.filter("hire_year = 2022"), "_metadata.file_path")
    )


def test_refresh_counts_each_hire_once(spark, warehouse, tables):
    def refresh_and_get_totals():
        return rows(
            refresh_quarter_report(warehouse).selectExpr(
                "sum(q1 + q2 + q3 + q4)", "sum(added)"
            )
        )[0]

    assert refresh_and_get_totals() == (11, 11)
    store_hires(
        warehouse, [(14, "Late", "2016-05-01", 1, 1), (15, "Same", "2021-01-01", 1, 1)]
    )
    assert refresh_and_get_totals() == (13, 2)
    assert refresh_and_get_totals() == (13, 0)
    warehouse.write(
        lambda txn: txn.replace(HIRES.name, make_hires_df(spark, HIRE_ROWS[:3]))
    )
    assert refresh_and_get_totals() == (3, 3)


def test_refresh_does_not_backfill_late_arriving_department(spark, warehouse):
    store_hires(warehouse, [(1, "Early", "2021-01-01", 6, 1)])
    refresh_quarter_report(warehouse)
    warehouse.write(
        lambda txn: txn.append(
            "departments", spark.sql("SELECT 6L AS id, 'New' AS department")
        )
    )
    store_hires(warehouse, [(2, "Late", "2021-01-01", 6, 1)])
    assert sorted_rows(
        refresh_quarter_report(warehouse), "department", "q1", "added"
    ) == [(None, 1, 0), ("New", 1, 1)]


def test_year_filter_is_pushed_down_to_parquet_scan(spark, data_dir, capsys):
    hires_by_quarter(Dataset(spark, data_dir), 2021).explain("formatted")
    plan = capsys.readouterr().out
    assert "StringStartsWith(datetime,2021-)" in plan
    assert (
        "ReadSchema: struct<datetime:string,department_id:bigint,job_id:bigint>" in plan
    )
