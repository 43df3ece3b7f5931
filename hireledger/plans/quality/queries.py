"""Run the quality jobs on a dataset directory. Output is written to `output_dir`, or to scratch space by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireledger.plans.csv_loads.records import CsvLoad
from hireledger.plans.quality import accounting, cleanup, linking, names, profile
from hireledger.sources.dataset import Dataset
from hireledger.tables import HIRES, KEY


def profile_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and value ranges for every stored column."""
    return profile.profile_columns(Dataset(spark, data_dir))


def audit_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date formats of the stored hires and flag those that the reports exclude."""
    return profile.audit_hire_dates(Dataset(spark, data_dir)[HIRES.name])


def dimension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how recently each department and job is referenced."""
    return profile.profile_dimension_usage(Dataset(spark, data_dir))


def deduplicate_hires(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove exact duplicate hires and return the remaining rows."""
    return cleanup.deduplicate_hires(Dataset(spark, data_dir).fork(output_dir))


def merge_duplicate_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate departments and jobs and return each hire's resulting foreign keys."""
    hires = cleanup.merge_duplicate_dimensions(
        Dataset(spark, data_dir).fork(output_dir)
    )
    return hires.select(KEY, "department_id", "job_id", "moved")


def link_repeated_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored hire to a group of near-duplicates."""
    return linking.link_repeated_hires(Dataset(spark, data_dir)[HIRES.name])


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names among the hires."""
    return names.estimate_distinct_names(Dataset(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names so frequent that they are likely placeholders."""
    return names.find_frequent_names(Dataset(spark, data_dir)[HIRES.name])


def intake_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts by outcome for hire CSV files and batch requests."""
    dataset = Dataset(spark, data_dir)
    return accounting.intake_row_accounting(
        dataset.csv_source(),
        CsvLoad.into(HIRES.name),
        dataset["batch_requests"],
        dataset,
    )
