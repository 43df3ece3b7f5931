"""Remove duplicates left by repeated loads. Each job commits its tables together with a mapping of removed ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.text import fold_label
from hireledger.operators.lookups import broadcast_if_small, join_salted
from hireledger.runtime.scratch import materialize
from hireledger.runtime.session import run_concurrently
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import DIMENSIONS, HIRES, KEY, Table, get_foreign_key_column


def removed_ids_table_name(table: Table) -> str:
    """Return the name of the table that maps each `removed_id` of `table` to its `kept_id`."""
    return f"removed_{table.name}"


def deduplicate_hires(warehouse: Warehouse) -> DataFrame:
    """Deduplicate hires on all non-key columns, keeping the lowest id, and return them with their `copies` count.

    Hires with a null name or date are too incomplete to be treated as duplicates.
    """
    value_columns = HIRES.value_columns
    incomplete_row_id = F.when(
        F.col("name").isNull() | F.col("datetime").isNull(), F.col(KEY)
    )

    def deduplicate(change: Transaction) -> DataFrame:
        hires = change[HIRES.name]
        groups = hires.groupBy(*value_columns, incomplete_row_id).agg(
            F.min(KEY).alias(KEY), F.count("*").alias("copies")
        )
        deduplicated = change.replace(
            HIRES.name, groups.select(*HIRES.columns, "copies")
        )
        dedup_key = F.struct(*value_columns).alias("content")
        duplicate_groups = materialize(
            deduplicated.filter(F.col("copies") > 1).select(dedup_key, KEY, "copies")
        )
        _write_removed_ids(
            change, HIRES, hires.select(dedup_key, KEY), duplicate_groups
        )
        return deduplicated

    return warehouse.write(deduplicate)


def merge_duplicate_dimensions(warehouse: Warehouse) -> DataFrame:
    """Deduplicate departments and jobs by name, ignoring case and trailing spaces and keeping the lowest id.

    Returns the hires with their foreign keys remapped to the retained ids. `moved` flags the hires that changed.
    """

    def merge(change: Transaction) -> DataFrame:
        id_maps = run_concurrently(
            change.spark,
            *[partial(_deduplicate_dimension, change, table) for table in DIMENSIONS],
        )
        hires = change[HIRES.name].withColumn("moved", F.lit(False))
        for table, id_map in zip(DIMENSIONS, id_maps):
            column = get_foreign_key_column(table)
            updates = {
                column: F.coalesce("kept_id", column),
                "moved": F.col("moved") | F.col("kept_id").isNotNull(),
            }
            hires = hires.join(
                broadcast_if_small(id_map), F.col(column) == F.col("removed_id"), "left"
            )
            hires = hires.withColumns(updates).drop("removed_id", "kept_id")
        return change.replace(HIRES.name, hires)

    return warehouse.write(merge)


def _deduplicate_dimension(change: Transaction, table: Table) -> DataFrame:
    """Overwrite a dimension with its deduplicated rows and return the mapping of removed ids."""
    name_column = table.name_column
    df = change[table.name].withColumn("content", fold_label(name_column))
    deduplicated = df.groupBy("content").agg(
        F.min(KEY).alias(KEY),
        F.min_by(name_column, KEY).alias(name_column),
        F.count("*").alias("copies"),
    )
    return _write_removed_ids(
        change, table, df, change.replace(table.name, deduplicated)
    )


def _write_removed_ids(
    change: Transaction, table: Table, df: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Append and return a mapping from each id removed from `df` to the `deduplicated` id with the same `content`."""
    matched = join_salted(
        df.select("content", F.col(KEY).alias("removed_id")),
        deduplicated.select("content", F.col(KEY).alias("kept_id"), "copies"),
        ["content"],
        size="copies",
        spread_by="removed_id",
    )
    removed = matched.filter(F.col("removed_id") != F.col("kept_id"))
    return change.append(
        removed_ids_table_name(table), removed.select("removed_id", "kept_id")
    )
