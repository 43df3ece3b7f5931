"""Backup verification and restore drills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.changes import diff
from hireledger.operators.shaping import union_all
from hireledger.plans.backups.audit import audit_replacement
from hireledger.plans.backups.backup import BackupOutcome, backup_tables
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.session import run_concurrently
from hireledger.sources.snapshots import read_snapshot
from hireledger.sources.warehouse import Version, Warehouse
from hireledger.tables import TABLES, Table, TableProvider, get_table


def read_backup(
    spark: SparkSession, backup_folder: str, outcomes: Sequence[BackupOutcome]
) -> dict[str, DataFrame]:
    """Read the snapshots written by one `backup_tables` run. A table without a snapshot is returned empty."""
    snapshot_dfs = {}
    for outcome in outcomes:
        table = get_table(outcome.table_name)
        if outcome.path:
            snapshot_dfs[table.name] = read_snapshot(
                spark, f"{backup_folder}/{outcome.path}", table
            )
        else:
            snapshot_dfs[table.name] = create_local_df(spark, [], table.schema)
    return snapshot_dfs


def backup_restore_drill(
    tables: TableProvider, backup_folder: str, target: Warehouse
) -> DataFrame:
    """Back up `tables`, restore them into the `target` warehouse without validation, and compare every row.

    Returns one row per table with `stored_rows`, `restored_rows` and `differing_rows`, plus the restored table's
    `null_cells` and `text_chars` as control totals for reconciling with other copies.
    """
    snapshot_dfs = read_backup(
        target.spark, backup_folder, backup_tables(target.spark, tables, backup_folder)
    )
    with target.transaction() as txn:
        run_concurrently(
            target.spark,
            *[partial(txn.replace, name, df) for name, df in snapshot_dfs.items()],
        )
    restored_version = target.current()
    return union_all(
        _compare(tables[table.name], restored_version[table.name], table)
        for table in TABLES
    )


def backup_and_verify(
    version: Version, backup_folder: str, taken_at: datetime | None = None
) -> DataFrame:
    """Back up and verify one warehouse version while loads and streams may still be appending.

    Writers are not blocked, and no snapshot contains a partially loaded file or request. Each table's snapshot is
    audited against the other two from the same run. It is `usable` if its row count matches the version's and it
    has no constraint violations.
    """
    spark = version.spark
    outcomes = backup_tables(spark, version, backup_folder, taken_at)
    snapshot_dfs = read_backup(spark, backup_folder, outcomes)

    def verify_snapshot(outcome: BackupOutcome) -> tuple:
        name = outcome.table_name
        audit = audit_replacement(snapshot_dfs[name], get_table(name), snapshot_dfs)
        stored_rows = version[name].count()
        is_usable = audit.status != "refused" and audit.records == stored_rows
        violation_counts = (audit.bad_keys, audit.bad_values, audit.orphans)
        return (
            version.number,
            name,
            outcome.path,
            stored_rows,
            audit.records,
            *violation_counts,
            is_usable,
        )

    return create_local_df(
        spark,
        run_concurrently(
            spark, *[partial(verify_snapshot, outcome) for outcome in outcomes]
        ),
        "version long, table_name string, snapshot_path string, stored_rows long, saved_rows long,"
        " bad_keys long, bad_values long, orphans long, usable boolean",
    )


def _compare(stored_df: DataFrame, restored_df: DataFrame, table: Table) -> DataFrame:
    null_cells = sum(F.count_if(F.col(name).isNull()) for name in table.columns)
    text_chars = sum(
        F.coalesce(F.sum(F.length(field.name)), F.lit(0))
        for field in table.fields
        if not field.is_integer
    )
    metrics_df = restored_df.agg(
        F.count("*").alias("restored_rows"),
        null_cells.alias("null_cells"),
        text_chars.alias("text_chars"),
    )
    return metrics_df.select(
        F.lit(table.name).alias("table_name"),
        stored_df.agg(F.count("*")).scalar().alias("stored_rows"),
        "restored_rows",
        diff(stored_df, restored_df, table)
        .agg(F.count("*"))
        .scalar()
        .alias("differing_rows"),
        "null_cells",
        "text_chars",
    )
