"""Report entry points for a dataset directory. Any output is written to `output_dir`, or to scratch space if unset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireledger.plans.batches.ingest import ingest_requests
from hireledger.plans.reports import (
    departments,
    facts,
    named,
    quarterly,
    refresh,
    replay,
)
from hireledger.runtime.scratch import checkpoint, new_scratch_path
from hireledger.sources.dataset import Dataset
from hireledger.sources.json_records import write_json_records

REPORT_YEAR = 2021


def hires_by_quarter(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one year's hire counts per department, job and quarter, and export them as JSON records."""
    report = checkpoint(quarterly.hires_by_quarter(Dataset(spark, data_dir), year))
    quarterly.export_quarter_report(report, output_dir or new_scratch_path(spark))
    return report


def departments_above_mean(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the departments whose total hires exceed the mean for `year`, and export them as JSON records."""
    report = departments.departments_above_mean(Dataset(spark, data_dir), year)
    write_json_records(report, output_dir or new_scratch_path(spark))
    return report


def hires_by_quarter_folded_names(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the quarterly report, ignoring case and trailing spaces when grouping by name."""
    return quarterly.hires_by_quarter(Dataset(spark, data_dir), year, fold_names=True)


def hiring_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly report for all years, with department and year subtotals and a grand total."""
    return quarterly.hiring_subtotals(Dataset(spark, data_dir))


def top_jobs_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three jobs by hire count per department and year."""
    return quarterly.top_jobs_per_department(Dataset(spark, data_dir))


def hires_per_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires per department and year, including each department's total."""
    return departments.hires_per_department_year(Dataset(spark, data_dir))


def mean_hires_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's mean hires per department and the number of departments whose total exceeds it."""
    return departments.mean_hires_per_year(Dataset(spark, data_dir))


def departments_above_own_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each year, the departments whose hires in that year exceed that year's mean."""
    return departments.departments_above_own_year_mean(Dataset(spark, data_dir))


def hiring_growth_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly hires per department with a year-over-year comparison and a running total."""
    return departments.hiring_growth_by_quarter(Dataset(spark, data_dir))


def build_hire_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the hires fact table, enriched with dimension names and dates."""
    return facts.build_hire_facts(Dataset(spark, data_dir).fork(output_dir))


def run_named_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the report request log."""
    dataset = Dataset(spark, data_dir)
    return named.process_report_requests(
        dataset, dataset["report_requests"], output_dir or new_scratch_path(spark)
    )


def refresh_quarter_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quarterly report for all years, ingest the batch requests, then refresh the report incrementally."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fork(output_dir)
    refresh.refresh_quarter_report(warehouse)
    ingest_requests(warehouse, dataset["batch_requests"])
    return refresh.refresh_quarter_report(warehouse)


def replay_service_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report request's point-in-time result, given the batch requests that preceded it."""
    dataset = Dataset(spark, data_dir)
    return replay.replay_traffic(
        dataset, dataset["batch_requests"], dataset["report_requests"]
    )
