"""Run stored SQL reports by name and year.

A stored report is a `<name>.sql` file containing one Spark SQL query that covers all years. It returns `report_year`,
`hires` (the row's hire count) and `record` (a struct of the output fields), sorted by year first. It can reference
any relation in `RELATIONS` with a `{name}` placeholder. The year is applied as a DataFrame filter and is never
interpolated into the SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.dates import FIRST_YEAR, LAST_YEAR
from hireledger.operators.shaping import union_all
from hireledger.plans.reports.counting import (
    count_hires_by_quarter,
    require_year,
    sum_columns,
)
from hireledger.plans.reports.departments import (
    filter_above_mean_per_year,
    department_years,
)
from hireledger.plans.reports.facts import hire_facts
from hireledger.plans.reports.quarterly import quarters_by_name
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.scratch import checkpoint
from hireledger.runtime.session import run_concurrently
from hireledger.sources.json_records import write_json_records
from hireledger.tables import HIRES, TableProvider

STORED_REPORTS_DIR = Path(__file__).parent / "stored"

RELATIONS: dict[str, Callable[[TableProvider], DataFrame]] = {
    "hire_facts": hire_facts,
    "department_years": department_years,
    "quarter_report": lambda tables: quarters_by_name(
        count_hires_by_quarter(tables[HIRES.name]), tables
    ),
    "departments_above_mean": lambda tables: filter_above_mean_per_year(
        checkpoint(department_years(tables))
    ),
}


def load_stored_reports(*report_dirs: Path | str) -> dict[str, str]:
    """Load the SQL of the built-in reports and those in `report_dirs`, keyed by report name."""
    paths = (
        path
        for folder in (STORED_REPORTS_DIR, *report_dirs)
        for path in sorted(Path(folder).glob("*.sql"))
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def run_report(
    tables: TableProvider, name: str, year: int, reports: dict[str, str] | None = None
) -> DataFrame:
    """Run a stored report for one year and return its records in order."""
    reports = reports or load_stored_reports()
    if name not in reports:
        raise ValueError(f"unknown report {name!r}; expected one of {sorted(reports)}")
    return _run_report_sql(tables, reports[name], [require_year(year)]).select(
        "record.*"
    )


def process_report_requests(
    tables: TableProvider,
    requests: DataFrame,
    output_dir: str,
    reports: dict[str, str] | None = None,
) -> DataFrame:
    """Process a log of report requests with raw, unvalidated `report_name` and `year_text` values.

    Each report runs once for all of its requested years. Records are written to `<name>/report_year=<year>` under
    `output_dir`; years with no rows produce no partition. Returns each request's `status` (ok, unknown_report or
    bad_year) and, if ok, its `report_year` and the result's `row_count` and `hires`.
    """
    spark, reports = requests.sparkSession, reports or load_stored_reports()
    validated = validate_report_requests(requests, list(reports))
    # Safe to collect: at most one row per stored report, with at most one element per calendar year.
    report_years = (
        validated.filter(F.col("report_year").between(FIRST_YEAR, LAST_YEAR))
        .groupBy("report_name")
        .agg(F.collect_set("report_year"))
        .collect()
    )

    def export_report(name: str, years: list[int]) -> DataFrame:
        results = checkpoint(_run_report_sql(tables, reports[name], years))
        write_json_records(
            results.select("report_year", "record.*"),
            f"{output_dir}/{name}",
            ["report_year"],
        )
        return results.groupBy("report_year").agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            *sum_columns("hires"),
        )

    empty_df = create_local_df(
        spark, [], "report_name string, report_year int, row_count long, hires long"
    )
    summaries = union_all(
        [
            empty_df,
            *run_concurrently(
                spark, *[partial(export_report, *row) for row in report_years]
            ),
        ]
    )
    is_ok = F.col("status") == "ok"
    return (
        validated.distinct()
        .join(F.broadcast(summaries), ["report_name", "report_year"], "left")
        .select(
            "request_id",
            "status",
            "report_year",
            *[
                F.when(is_ok, F.coalesce(name, F.lit(0))).alias(name)
                for name in ("row_count", "hires")
            ],
        )
    )


def validate_report_requests(
    requests: DataFrame, report_names: list[str], *extra_columns: str
) -> DataFrame:
    """Return each request's validation `status` and, if ok, its parsed `report_year`."""
    year = F.when(
        F.col("year_text").rlike(r"^ *[+-]?\d{1,9} *\z"),
        F.col("year_text").try_cast("int"),
    )
    is_known = F.col("report_name").isin(report_names)
    status = (
        F.when(is_known & (year != 0), "ok")
        .when(is_known, "bad_year")
        .otherwise("unknown_report")
    )
    report_year = F.when(status == "ok", year).alias("report_year")
    return requests.select(
        "request_id", "report_name", status.alias("status"), report_year, *extra_columns
    )


def _run_report_sql(tables: TableProvider, sql: str, years: list[int]) -> DataFrame:
    relations = {
        name: build(tables) for name, build in RELATIONS.items() if f"{{{name}}}" in sql
    }
    return (
        tables[HIRES.name]
        .sparkSession.sql(sql, **relations)
        .filter(F.col("report_year").isin(years))
    )
