"""Conform historical snapshots to the current schema and build row version history from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.operators.changes import get_latest_per_key
from hireledger.operators.lookups import broadcast_if_small
from hireledger.runtime.scratch import materialize
from hireledger.sources.snapshots import Snapshots
from hireledger.tables import KEY, Table


def deduplicate_snapshot_records(
    records_df: DataFrame, table: Table, *partition_cols: str
) -> DataFrame:
    """Drop null ids and keep the record with the highest `record_no` for each id within `partition_cols`."""
    return get_latest_per_key(
        records_df.dropna(subset=KEY),
        [*partition_cols, KEY],
        ["record_no"],
        table.value_columns,
    )


def conform_snapshots(snapshots: Snapshots, table: Table) -> DataFrame:
    """Return the records of all the table's snapshots in the current schema, unvalidated and without the id column."""
    records_df = snapshots.records(table, numbered=True).join(
        broadcast_if_small(snapshots.of(table)), "backup_id"
    )
    return records_df.select("backup_id", "record_no", "taken_at", *table.value_columns)


def build_row_history(snapshots: Snapshots, table: Table) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of consecutive snapshots in which a row is unchanged.

    `valid_from` is the timestamp of the version's first snapshot. `valid_to` is the timestamp of the snapshot after
    its last, or null if there is none. A version also ends when its id is missing from a snapshot. Empty snapshots
    are ignored, since an empty table is never backed up.
    """
    records_df = snapshots.records(table, numbered=True)
    snapshot_window = Window.partitionBy("table_name").orderBy("taken_at", "backup_id")
    timeline_df = materialize(
        snapshots.of(table)
        .join(records_df.select("backup_id").distinct(), "backup_id")
        .select(
            "backup_id",
            "taken_at",
            F.row_number().over(snapshot_window).alias("step"),
            F.lead("taken_at").over(snapshot_window).alias("next_taken_at"),
        )
    )
    # After `deduplicate_snapshot_records`, each id has at most one row per snapshot, so window partitions are small.
    key_window = Window.partitionBy(KEY).orderBy("step")
    values = F.struct(*table.value_columns)
    is_same_version = (F.lag("step").over(key_window) == F.col("step") - 1) & F.lag(
        values
    ).over(key_window).eqNullSafe(values)
    return (
        deduplicate_snapshot_records(records_df, table, "backup_id")
        .join(broadcast_if_small(timeline_df), "backup_id")
        .withColumn("starts", ~is_same_version.eqNullSafe(True))
        .withColumn("version_no", F.count_if("starts").over(key_window).cast("int"))
        .groupBy(KEY, "version_no", *table.value_columns)
        .agg(
            F.min("taken_at").alias("valid_from"),
            F.max_by("next_taken_at", "step").alias("valid_to"),
        )
    )
