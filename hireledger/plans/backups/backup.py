"""Full and incremental table backups as timestamped Avro snapshots."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampNTZType, TimestampType

from hireledger.functions.conditions import any_of
from hireledger.functions.dates import epoch_millis
from hireledger.operators.changes import diff
from hireledger.plans.backups.history import deduplicate_snapshot_records
from hireledger.runtime.filesystem import Folder, generate_unique_name
from hireledger.runtime.scratch import materialize
from hireledger.runtime.session import run_concurrently
from hireledger.sources.avro import write_avro
from hireledger.sources.snapshots import Snapshots, snapshot_path
from hireledger.tables import TABLES, Table, TableProvider

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackupOutcome:
    """Result of backing up one table.

    `path` is relative to the backup folder. Empty tables are skipped. `error` holds the reason for a failure.
    """

    table_name: str
    status: Literal["written", "skipped", "failed"]
    rows: int = 0
    path: str | None = None
    error: str | None = None


def backup_tables(
    spark: SparkSession,
    tables: TableProvider,
    backup_folder: str,
    taken_at: datetime | None = None,
) -> list[BackupOutcome]:
    """Back up the three stored tables with a shared UTC timestamp. A failure in one does not stop the others.

    If `tables` is a warehouse version, the snapshots are mutually consistent even under concurrent appends.
    """
    taken_at = taken_at or datetime.now(timezone.utc)

    def try_export_table(table: Table) -> BackupOutcome:
        try:
            return export_table(
                tables[table.name].to(table.schema), table, backup_folder, taken_at
            )
        except Exception as error:
            logger.exception("backup of %s failed", table.name)
            return BackupOutcome(table.name, "failed", error=str(error))

    return run_concurrently(
        spark, *[partial(try_export_table, table) for table in TABLES]
    )


def export_table(
    df: DataFrame,
    table: Table | str,
    backup_folder: str,
    taken_at: datetime | None = None,
) -> BackupOutcome:
    """Write `df` as a snapshot of `table`, which is either a stored table or the name of any other table.

    The snapshot is written to a hidden staging path and renamed when complete, so a partial snapshot is never
    restored. An existing snapshot with the same name is moved to `_replaced`.
    """
    table_name = table.name if isinstance(table, Table) else table
    converted_df = to_backup_types(df, flag="_undecodable")
    if df.isEmpty():
        outcome = BackupOutcome(table_name, "skipped")
    elif not converted_df.filter("_undecodable").isEmpty():
        outcome = BackupOutcome(
            table_name, "failed", error="a binary value is not valid UTF-8"
        )
    else:
        folder = Folder(df.sparkSession, backup_folder)
        staging_name = generate_unique_name()
        observation = Observation()
        observed_df = converted_df.drop("_undecodable").observe(
            observation, F.count("*").alias("rows")
        )
        write_avro(observed_df, folder.path(f"_drafts/{staging_name}"), table)
        path = snapshot_path(table_name, taken_at or datetime.now(timezone.utc))
        if folder.exists(path):
            folder.move(path, f"_replaced/{staging_name}/{path}")
        folder.move(f"_drafts/{staging_name}", path)
        outcome = BackupOutcome(table_name, "written", observation.get["rows"], path)
    logger.log(
        logging.INFO if outcome.status == "written" else logging.WARNING, "%s", outcome
    )
    return outcome


def to_backup_types(df: DataFrame, flag: str = "undecodable") -> DataFrame:
    """Convert `df` to the backup format: lowercase column names, binary as UTF-8, timestamps as epoch milliseconds.

    Invalid UTF-8 is never repaired: the value becomes null and the row's `flag` column is set to true.
    """
    columns, invalid_utf8_conditions = [], []
    for index, field in enumerate(df.schema):
        column = df[index]
        if isinstance(field.dataType, BinaryType):
            invalid_utf8_conditions.append(~F.is_valid_utf8(column.cast("string")))
            column = F.try_validate_utf8(column.cast("string"))
        elif isinstance(field.dataType, TimestampNTZType):
            column = epoch_millis(column)
        elif isinstance(field.dataType, TimestampType):
            column = F.call_function("div", F.unix_micros(column), F.lit(1000))
        columns.append(column.alias(field.name.lower()))
    return df.select(*columns, any_of(invalid_utf8_conditions).alias(flag))


def backup_changes(
    tables: TableProvider,
    snapshots: Snapshots,
    table: Table,
    backup_folder: str,
    taken_at: datetime | None = None,
) -> tuple[DataFrame, BackupOutcome]:
    """Write the changes since the table's latest snapshot as an incremental snapshot named `<table>_changes`.

    Returns the changes (see `diff`) and the outcome. Each written record references its `base_snapshot`, which is
    null if the table had no snapshot. Nothing is written if there are no changes.
    """
    base_snapshot_df = snapshots.newest(table)
    base_df = deduplicate_snapshot_records(
        snapshots.records(table, base_snapshot_df, numbered=True), table
    )
    changes_df = materialize(diff(base_df, tables[table.name], table))
    records_df = changes_df.withColumn(
        "base_snapshot", base_snapshot_df.select("file_path").scalar()
    )
    return changes_df, export_table(
        records_df, f"{table.name}_changes", backup_folder, taken_at
    )
