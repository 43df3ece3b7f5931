"""Diff and merge two versions of a table by id. Comparisons are null-safe, and strings must match exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.text import concat_matching_names
from hireledger.tables import KEY, Table


def get_latest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return `value_columns` from the latest row per key. Uses an aggregate so that hot keys are reduced map-side."""
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        df.groupBy(*key_columns)
        .agg(latest.alias("last"))
        .select(*key_columns, "last.*")
    )


def diff(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per changed id, with its `change` type (insert, update or delete) and its new values.

    For updates, `changed_columns` lists the columns that differ.
    """
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in table.value_columns}
    )
    return (
        _full_join_on_key(old_df, new_df, table)
        .filter(~before.eqNullSafe(after))
        .select(
            KEY,
            change_type.alias("change"),
            "after.*",
            F.when(change_type == "update", changed_columns).alias("changed_columns"),
        )
    )


def apply_diff(old_df: DataFrame, changes_df: DataFrame, table: Table) -> DataFrame:
    """Apply the changes produced by `diff` to `old_df` and return the resulting table."""
    unchanged_df = old_df.join(changes_df.select(KEY), KEY, "left_anti").select(
        table.columns
    )
    return unchanged_df.unionByName(
        changes_df.filter(F.col("change") != "delete").select(table.columns)
    )


def merge(
    target_df: DataFrame, source_df: DataFrame, table: Table, added: str, replaced: str
) -> DataFrame:
    """Upsert `source_df` into `target_df` by id and return all resulting rows. Ids must be unique on both sides.

    The `action` column holds the `added` label for inserts, the `replaced` label for updates, or "unchanged".
    """
    before, after = F.col("before"), F.col("after")
    action = (
        F.when(before.isNull(), added)
        .when(after.isNull() | before.eqNullSafe(after), "unchanged")
        .otherwise(replaced)
    )
    return (
        _full_join_on_key(target_df, source_df, table)
        .select(KEY, F.coalesce(after, before).alias("merged"), action.alias("action"))
        .select(KEY, "merged.*", "action")
    )


def _full_join_on_key(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    values = F.struct(*table.value_columns)
    return old_df.select(KEY, values.alias("before")).join(
        new_df.select(KEY, values.alias("after")), KEY, "full"
    )
