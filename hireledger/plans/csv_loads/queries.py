"""CSV jobs that run on a dataset folder's landed files. Output is written to `output_dir` or to scratch space."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.functions.dates import timestamp_ntz_literal
from hireledger.operators.shaping import union_all
from hireledger.plans.csv_loads import merging, migration
from hireledger.plans.csv_loads.overlap import find_overlapping_files
from hireledger.plans.csv_loads.records import (
    STANDARD_LOADS,
    CsvLoad,
    match_files,
    preparse_source,
    read_records,
    find_invalid_values,
)
from hireledger.plans.reports.counting import join_dimension_names
from hireledger.runtime.scratch import checkpoint, new_scratch_path
from hireledger.runtime.session import run_concurrently
from hireledger.sources.csv_files import LandedCsv
from hireledger.sources.dataset import Dataset
from hireledger.sources.sql_database import SqlDatabase
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import DIMENSIONS, HIRES, KEY

HIRE_LOAD = CsvLoad.into(HIRES.name)
HIRE_LOAD_WITH_IDS = CsvLoad.into(HIRES.name, insert_columns=HIRES.columns)


def file_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files each load matches, and which have a similar name but are skipped."""
    return match_files(Dataset(spark, data_dir).csv_source())


def csv_refused_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid values that cause hire files to fail, so the file owners can fix them."""
    dataset = Dataset(spark, data_dir)
    return find_invalid_values(dataset.csv_source(), HIRE_LOAD, dataset)


def upsert_csv_by_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the hire files into the hires table by source id and return the full table."""
    dataset = Dataset(spark, data_dir)
    return merging.upsert_csv(
        dataset.fork(output_dir), dataset.csv_source(), HIRE_LOAD_WITH_IDS
    )


def reconcile_csv_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the files with the stored table and return the missing, extra or duplicated hires."""
    dataset = Dataset(spark, data_dir)
    return merging.reconcile(dataset.csv_source(), HIRE_LOAD, dataset)


def migration_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which department and job ids a migration would change, and how many hires reference each."""
    return migration.preview_id_drift(Dataset(spark, data_dir).csv_source())


def migrate_with_key_remap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate into empty tables with remapped foreign keys and return the hires with department and job names."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark))
    hires = migration.migrate_with_key_remap(
        warehouse, Dataset(spark, data_dir).csv_source()
    )
    return join_dimension_names(hires, warehouse.current()).select(
        *HIRES.columns, "department", "job"
    )


def approx_csv_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of hire files that overlap enough that loading both would create duplicate hires."""
    return find_overlapping_files(
        Dataset(spark, data_dir).csv_source(), HIRE_LOAD.file_name
    )
