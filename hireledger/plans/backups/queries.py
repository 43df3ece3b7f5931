"""Entry points for running backup jobs on a dataset folder. Output goes to `output_dir`, or scratch space if unset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.shaping import stack_tables
from hireledger.plans.backups import audit, backup, drill
from hireledger.plans.backups.history import build_row_history
from hireledger.plans.backups.restore import merge_newest_snapshot
from hireledger.runtime.scratch import new_scratch_path
from hireledger.sources.dataset import Dataset
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRES


def backup_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the three stored tables and return the rows read back from the snapshots."""
    folder = output_dir or new_scratch_path(spark)
    outcomes = backup.backup_tables(spark, Dataset(spark, data_dir), folder)
    snapshot_dfs = drill.read_backup(spark, folder, outcomes)
    paths = {
        outcome.table_name: F.lit(outcome.path).cast("string") for outcome in outcomes
    }
    return stack_tables(
        lambda table: snapshot_dfs[table.name].withColumn(
            "snapshot_path", paths[table.name]
        ),
        "snapshot_path",
    )


def backup_convert_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the hire notes if all binary values are valid UTF-8, and return the converted notes either way."""
    notes_df = Dataset(spark, data_dir)["hire_notes"]
    backup.export_table(notes_df, "hire_notes", output_dir or new_scratch_path(spark))
    return backup.to_backup_types(notes_df)


def incremental_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up and return the hires that changed since the latest snapshot."""
    dataset = Dataset(spark, data_dir)
    changes_df, _ = backup.backup_changes(
        dataset, dataset.snapshots(), HIRES, output_dir or new_scratch_path(spark)
    )
    return changes_df


def backup_restore_drill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the stored tables, restore them into a separate warehouse, and compare with the originals."""
    folder = output_dir or new_scratch_path(spark)
    target = Warehouse(spark, f"{folder}/restored")
    return drill.backup_restore_drill(
        Dataset(spark, data_dir), f"{folder}/backups", target
    )


def merge_snapshot_into_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest hires snapshot into the stored hires by id, and return the full table."""
    dataset = Dataset(spark, data_dir)
    return merge_newest_snapshot(dataset.fork(output_dir), dataset.snapshots(), HIRES)


def hire_history_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each hire's version history from the snapshots."""
    return build_row_history(Dataset(spark, data_dir).snapshots(), HIRES)


def audit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a restore of every snapshot."""
    dataset = Dataset(spark, data_dir)
    return audit.audit_snapshots(dataset.snapshots(), dataset)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids in each snapshot."""
    return audit.check_primary_keys(Dataset(spark, data_dir).snapshots())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and backed-up hires that reference a nonexistent department or job."""
    dataset = Dataset(spark, data_dir)
    return audit.check_foreign_keys(dataset.snapshots(), dataset)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null names, strings over the length limit and out-of-range integers in the snapshots."""
    return audit.check_column_constraints(Dataset(spark, data_dir).snapshots())
