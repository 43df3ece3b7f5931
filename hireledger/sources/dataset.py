"""A directory of named Parquet tables: the warehouse tables plus landing tables for files, requests and backups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireledger.runtime.filesystem import escape_glob
from hireledger.runtime.scratch import new_scratch_path
from hireledger.sources.csv_files import LandedCsv
from hireledger.sources.request_files import REQUEST_SCHEMA
from hireledger.sources.snapshots import LandedSnapshots
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, TABLES, Table

_BACKUP_RECORD_BASE_SCHEMA = "backup_id long, record_no long, id long"
# Explicit schemas avoid reading Parquet footers for schema inference.
_SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    "csv_files": "file_id long, file_path string, uploaded_at timestamp_ntz",
    "csv_lines": "file_id long, line_no long, line_text string",
    "batch_requests": REQUEST_SCHEMA,
    "report_requests": "request_id long, received_at timestamp_ntz, report_name string, year_text string",
    "backup_files": "backup_id long, table_name string, taken_at timestamp_ntz, file_path string",
    "backup_departments": f"{_BACKUP_RECORD_BASE_SCHEMA}, department string",
    "backup_jobs": f"{_BACKUP_RECORD_BASE_SCHEMA}, job string",
    "backup_hires": f"{_BACKUP_RECORD_BASE_SCHEMA}, name string, datetime string, department_id long, job_id long, badge string",
}
_BACKUP_TABLE_NAMES = {
    DEPARTMENTS.name: "backup_departments",
    JOBS.name: "backup_jobs",
    HIRES.name: "backup_hires",
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to `<root>/<name>.parquet` as `dataset[name]`."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def schema(self, name: str) -> StructType | str:
        return _SCHEMAS[name]

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self.schema(name))
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(escape_glob(self.path(name)))

    def csv_source(self) -> LandedCsv:
        return LandedCsv(self["csv_files"], self["csv_lines"])

    def snapshots(self) -> LandedSnapshots:
        records = {
            table_name: self[backup_name]
            for table_name, backup_name in _BACKUP_TABLE_NAMES.items()
        }
        return LandedSnapshots(self["backup_files"], records)

    def fork(
        self, root: str | None = None, tables: Sequence[Table] = TABLES
    ) -> Warehouse:
        """Create a warehouse as a shallow clone of `tables`, without copying or modifying the source data.

        It is created at `root`, or in scratch space for a dry run. An existing warehouse is opened unchanged.
        """
        warehouse = Warehouse(self.spark, root or new_scratch_path(self.spark))
        with warehouse.transaction() as txn:
            if txn.number == 0:
                for table in tables:
                    txn.attach(table.name, self.path(table.name), table.schema)
        return warehouse
