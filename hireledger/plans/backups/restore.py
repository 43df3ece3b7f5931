"""Restore tables from snapshots. Data is validated before writing, and each table is updated atomically."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hireledger.functions.dates import timestamp_ntz_literal
from hireledger.operators.changes import apply_diff, merge
from hireledger.operators.constraints import (
    has_invalid_value,
    is_orphan,
    join_parent_tables,
)
from hireledger.plans.backups.audit import audit_replacement
from hireledger.plans.backups.history import deduplicate_snapshot_records
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.session import run_concurrently
from hireledger.sources.avro import read_avro
from hireledger.sources.snapshots import Snapshots, read_snapshot
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import KEY, TABLES, Table, get_table

logger = logging.getLogger(__name__)

_RESTORE_STATUS = {"empty": "skipped", "refused": "refused", "restorable": "restored"}


@dataclass(frozen=True)
class RestoreOutcome:
    """Result of restoring one table.

    Empty snapshots are skipped. `audit` holds the violation counts that explain a refused restore.
    """

    table_name: str
    status: Literal["restored", "skipped", "refused"]
    inserted: int
    audit: Row


@dataclass(frozen=True)
class SnapshotCandidate:
    """A snapshot evaluated during a point-in-time restore, and whether it was chosen."""

    table_name: str
    backup_id: int
    file_path: str
    taken_at: datetime
    chosen: bool
    audit: Row


def quarantine_log_name(table: Table) -> str:
    return f"restore_quarantine_{table.name}"


def restore_table(
    warehouse: Warehouse, table_name: str, snapshot_path: str, renumber: bool = False
) -> RestoreOutcome:
    """Overwrite a table with the rows of the Avro file or folder at `snapshot_path`.

    Ids are preserved unless `renumber` is set, in which case they are reassigned from 1 in record order.
    """
    table = get_table(table_name)
    snapshot_df = read_snapshot(
        warehouse.spark, snapshot_path, table, numbered=renumber
    )
    if renumber:
        snapshot_df = snapshot_df.withColumn(KEY, F.col("record_no"))
    return warehouse.write(
        lambda txn: _replace_if_valid(txn, table, snapshot_df, unique_ids=renumber)
    )


def restore_newest(
    warehouse: Warehouse, snapshots: Snapshots, tables: Sequence[Table]
) -> list[RestoreOutcome]:
    """Restore each of `tables` independently from its latest snapshot, parent tables first. Ids are preserved."""

    def restore_from_latest(txn: Transaction, table: Table) -> RestoreOutcome:
        return _replace_if_valid(
            txn, table, snapshots.records(table, snapshots.newest(table))
        )

    return [
        warehouse.write(partial(restore_from_latest, table=table))
        for table in TABLES
        if table in tables
    ]


def restore_changes(
    warehouse: Warehouse, table_name: str, backup_folder: str, changes_path: str
) -> RestoreOutcome:
    """Restore a table from an incremental snapshot and its base. `changes_path` is relative to `backup_folder`."""
    spark = warehouse.spark
    table = get_table(table_name)
    schema = table.schema.add("change", "string").add("base_snapshot", "string")
    changes_df = read_avro(spark, [f"{backup_folder}/{changes_path}"], schema)
    first_row = changes_df.select("change", "base_snapshot").first()
    if first_row is None or first_row.change is None:
        raise ValueError(f"{changes_path} is not a snapshot of changes")
    base_df = create_local_df(spark, [], table.schema)
    if first_row.base_snapshot:
        base_df = deduplicate_snapshot_records(
            read_snapshot(
                spark, f"{backup_folder}/{first_row.base_snapshot}", table, True
            ),
            table,
        )
    return warehouse.write(
        lambda txn: _replace_if_valid(
            txn, table, apply_diff(base_df, changes_df, table)
        )
    )


def restore_point_in_time(
    warehouse: Warehouse, snapshots: Snapshots, as_of: datetime
) -> list[SnapshotCandidate]:
    """Restore all three tables from the latest valid snapshots taken at or before `as_of` (UTC), preserving ids.

    The hires' foreign keys must resolve against the chosen departments and jobs snapshots. Snapshots are read newest
    first, stopping at the first valid one. If any table has no valid snapshot, nothing is restored. Returns every
    snapshot that was evaluated.
    """
    return warehouse.write(lambda txn: replace_as_of(txn, snapshots, as_of))


def replace_as_of(
    txn: Transaction, snapshots: Snapshots, as_of: datetime
) -> list[SnapshotCandidate]:
    """Run a point-in-time restore within an existing transaction. See `restore_point_in_time`."""
    staged_dfs = {
        table.name: create_local_df(txn.spark, [], table.schema) for table in TABLES
    }
    candidates: list[SnapshotCandidate] = []
    for table in TABLES:
        eligible_df = snapshots.newest_first(table).filter(
            F.col("taken_at") <= timestamp_ntz_literal(as_of)
        )
        for entry in eligible_df.collect():
            records_df = snapshots.records(
                table, create_local_df(txn.spark, [entry], eligible_df.schema)
            )
            audit = audit_replacement(records_df, table, staged_dfs)
            is_restorable = audit.status == "restorable"
            candidates.append(
                SnapshotCandidate(
                    table.name,
                    entry.backup_id,
                    entry.file_path,
                    entry.taken_at,
                    is_restorable,
                    audit,
                )
            )
            logger.info("%s", candidates[-1])
            if is_restorable:
                staged_dfs[table.name] = records_df
                break
        else:
            logger.warning(
                "no sound snapshot of %s as of %s; nothing restored", table.name, as_of
            )
            return candidates

    write_tasks = [
        partial(txn.replace, table.name, staged_dfs[table.name].select(table.columns))
        for table in TABLES
    ]
    run_concurrently(txn.spark, *write_tasks)
    for candidate in candidates:
        if candidate.chosen:
            txn.note_last_id(candidate.table_name, candidate.audit.last_id)
    return candidates


def merge_newest_snapshot(
    warehouse: Warehouse, snapshots: Snapshots, table: Table
) -> DataFrame:
    """Upsert the latest snapshot into the table by id, keeping rows added since, and return the full table.

    The `action` column marks each row as recovered, reverted or unchanged. Records that violate the table's
    constraints are quarantined individually.
    """
    records_df = snapshots.records(table, snapshots.newest(table), numbered=True)
    is_invalid = has_invalid_value(table.fields) | is_orphan(table.fields)

    def upsert_snapshot(txn: Transaction) -> DataFrame:
        joined_df = join_parent_tables(records_df, table.fields, txn)
        valid_df = deduplicate_snapshot_records(joined_df.filter(~is_invalid), table)
        merged_df = merge(
            txn[table.name], valid_df, table, added="recovered", replaced="reverted"
        )
        written_df, _ = run_concurrently(
            txn.spark,
            partial(txn.replace, table.name, merged_df),
            partial(
                txn.log,
                quarantine_log_name(table),
                joined_df.filter(is_invalid).select(records_df.columns),
            ),
        )
        return written_df

    return warehouse.write(upsert_snapshot)


def _replace_if_valid(
    txn: Transaction, table: Table, df: DataFrame, unique_ids: bool = False
) -> RestoreOutcome:
    audit = audit_replacement(df, table, txn, unique_ids)
    is_restorable = audit.status == "restorable"
    if is_restorable:
        txn.replace(table.name, df.select(table.columns))
    outcome = RestoreOutcome(
        table.name,
        _RESTORE_STATUS[audit.status],
        audit.records if is_restorable else 0,
        audit,
    )
    logger.log(logging.INFO if is_restorable else logging.WARNING, "%s", outcome)
    return outcome
