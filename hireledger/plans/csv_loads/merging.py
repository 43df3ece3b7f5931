"""CSV upserts and reconciliation. Invalid records are quarantined individually instead of failing their file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.changes import get_latest_per_key, merge
from hireledger.operators.lookups import broadcast_if_small
from hireledger.plans.csv_loads.records import (
    CsvLoad,
    to_log_entries,
    read_records,
    with_rejection_flags,
)
from hireledger.runtime.scratch import materialize
from hireledger.runtime.session import run_concurrently
from hireledger.sources.csv_files import CsvSource
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import KEY, Table, TableProvider


def quarantine_table_name(table: Table) -> str:
    return f"csv_quarantine_{table.name}"


def usable(judged: DataFrame) -> DataFrame:
    """Filter the output of `with_rejection_flags` to records that are neither `rejected` nor `refused`."""
    return judged.filter(~(F.col("rejected") | F.col("refused")))


def quarantine_unusable(
    change: Transaction, files: DataFrame, judged: DataFrame, load: CsvLoad
) -> DataFrame:
    """Quarantine the `rejected` and `refused` records of `files` with their raw text and invalid columns."""
    invalid_records = judged.filter(F.col("rejected") | F.col("refused"))
    return change.log(
        quarantine_table_name(load.table),
        to_log_entries(invalid_records, files, load, "refused_columns"),
    )


def upsert_csv(warehouse: Warehouse, source: CsvSource, load: CsvLoad) -> DataFrame:
    """Upsert re-exported files into the table by source id and return the full table.

    Records are deduplicated by id, keeping the latest by upload time, path and line number. `action` marks each row
    as inserted, updated or unchanged. The upsert is idempotent and never deletes rows.
    """
    table = load.table
    if set(load.insert_columns) != set(table.columns):
        raise ValueError(
            f"an upsert replaces whole rows, so it must insert all of {table.columns}"
        )
    files = source.files_named(load.file_name)
    records = read_records(source, load, files)
    uploads = broadcast_if_small(
        materialize(files.join(source.upload_times(), "file_id"))
    )

    def upsert(change: Transaction) -> DataFrame:
        flagged_records = with_rejection_flags(records, load, change)
        candidates = usable(flagged_records).join(uploads, "file_id")
        latest_records = get_latest_per_key(
            candidates,
            [KEY],
            ["uploaded_at", "file_path", "file_id", "line_no"],
            table.value_columns,
        )
        merged = merge(
            change[table.name],
            latest_records,
            table,
            added="inserted",
            replaced="updated",
        )
        written, _ = run_concurrently(
            change.spark,
            partial(change.replace, table.name, merged),
            partial(quarantine_unusable, change, files, flagged_records, load),
        )
        return written

    return warehouse.write(upsert)


def reconcile(source: CsvSource, load: CsvLoad, tables: TableProvider) -> DataFrame:
    """Return the rows whose `in_files` and `in_table` counts differ, compared on the insert columns.

    Includes every complete, correctly typed record, even if its file would fail to load.
    """
    columns = [field.name for field in load.insert_fields]
    source_rows = (
        read_records(source, load)
        .dropna(subset=columns)
        .select(*columns, F.lit(True).alias("offered"))
    )
    target_rows = tables[load.table.name].select(
        *columns, F.lit(False).alias("offered")
    )
    return (
        source_rows.union(target_rows)
        .groupBy(*columns)
        .agg(
            F.count_if("offered").alias("in_files"),
            F.count_if(~F.col("offered")).alias("in_table"),
        )
        .filter(F.col("in_files") != F.col("in_table"))
    )
