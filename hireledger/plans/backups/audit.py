"""Validate snapshots against table constraints to find out which are restorable before a restore is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hireledger.operators import constraints
from hireledger.operators.shaping import union_all
from hireledger.sources.snapshots import Snapshots
from hireledger.tables import (
    DIMENSIONS,
    HIRES,
    KEY,
    TABLES,
    Field,
    Table,
    TableProvider,
    get_foreign_key_column,
)

_COUNT_COLUMNS = ["records", "bad_keys", "bad_values", "orphans"]


def audit_snapshots(snapshots: Snapshots, tables: TableProvider) -> DataFrame:
    """Check whether each snapshot could replace its table, preserving ids and leaving the other tables unchanged.

    Counts all `records`, those with a null or duplicate id (`bad_keys`), those with a length or NOT NULL violation
    (`bad_values`), and the hires that would violate a foreign key (`orphans`).
    `status` is empty, refused or restorable.
    """
    return union_all(
        _with_audit_status(
            snapshots.of(table)
            .select("backup_id", "table_name")
            .join(
                _count_defects(snapshots.records(table), table, tables, "backup_id"),
                "backup_id",
                "left",
            ),
            table,
            tables,
        ).drop("last_id")
        for table in TABLES
    )


def audit_replacement(
    df: DataFrame, table: Table, tables: TableProvider, unique_ids: bool = False
) -> Row:
    """Audit `df` as a replacement for `table`, returning the `audit_snapshots` counts and status, plus `last_id`.

    Set `unique_ids` when the ids were just generated, to skip the shuffle that checks for duplicates.
    """
    return _with_audit_status(
        _count_defects(df, table, tables, unique_ids=unique_ids), table, tables
    ).first()


def check_primary_keys(snapshots: Snapshots) -> DataFrame:
    """Find null and duplicate ids within each snapshot."""
    violations_df = union_all(
        constraints.find_primary_key_violations(
            snapshots.records(table, numbered=True),
            "backup_id",
            table.value_columns,
            "record_no",
        ).withColumn("table_name", F.lit(table.name))
        for table in TABLES
    )
    first_record_no = F.col("first_position").alias("first_record_no")
    return violations_df.select(
        "backup_id",
        KEY,
        "table_name",
        "problem",
        "records",
        "variants",
        first_record_no,
    )


def check_foreign_keys(snapshots: Snapshots, tables: TableProvider) -> DataFrame:
    """Find department and job ids that are referenced by current or backed-up hires but missing from `tables`.

    `row_no` is the record number within snapshot `backup_id`. For a current hire, which has neither, it is the id.
    """
    backup_df = snapshots.records(HIRES, numbered=True).withColumnRenamed(
        "record_no", "row_no"
    )
    hires_df = union_all(
        [backup_df, tables[HIRES.name].withColumn("row_no", F.col(KEY))]
    )
    checks = {
        field.name: {
            "problem": F.when(constraints.violates_foreign_key(field), "unknown_id"),
            "missing_id": F.col(field.name),
        }
        for field in HIRES.foreign_keys
    }
    joined_df = constraints.join_parent_tables(hires_df, HIRES.foreign_keys, tables)
    orphans_df = constraints.explode_violations(
        joined_df, ["backup_id", "row_no", KEY], checks
    )
    return orphans_df.select("backup_id", "row_no", "column_name", KEY, "missing_id")


def check_column_constraints(snapshots: Snapshots) -> DataFrame:
    """Find backed-up values that a database with 32-bit ids would reject. `measure` is the length or integer value."""
    violations_df = union_all(
        constraints.explode_violations(
            snapshots.records(table, numbered=True),
            ["backup_id", "record_no"],
            {field.name: _column_violation(field) for field in table.fields},
        ).withColumn("table_name", F.lit(table.name))
        for table in TABLES
    )
    return violations_df.select(
        "backup_id", "record_no", "column_name", "table_name", "problem", "measure"
    )


def _column_violation(field: Field) -> dict[str, Column]:
    if field.is_integer:
        return {
            "problem": F.when(constraints.exceeds_32_bits(field), "out_of_range"),
            "measure": F.col(field.name),
        }
    return {
        "problem": constraints.value_violation(field),
        "measure": F.length(field.name).cast("long"),
    }


def _count_defects(
    df: DataFrame,
    table: Table,
    tables: TableProvider,
    *group_by: str,
    unique_ids: bool = False,
) -> DataFrame:
    """Count constraint violations in a single pass, aggregating by id and then by group."""
    fields = table.value_fields
    count_exprs = {
        "records": F.lit(1),
        "bad_values": constraints.has_invalid_value(fields).cast("int"),
        "orphans": constraints.is_orphan(fields).cast("int"),
    }
    per_id_df = constraints.join_parent_tables(df, fields, tables).withColumns(
        count_exprs
    )
    if not unique_ids:
        per_id_df = per_id_df.groupBy(*group_by, KEY).agg(
            *[F.sum(name).alias(name) for name in count_exprs]
        )
    per_id_df = per_id_df.withColumn(
        "bad_keys",
        F.when(F.col(KEY).isNull() | (F.col("records") > 1), F.col("records")),
    )
    agg_exprs = [
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.max(KEY).alias("last_id"),
    ]
    if table in DIMENSIONS:
        per_id_df = per_id_df.join(_count_references(table, tables), KEY, "left")
        agg_exprs.append(F.sum("citations").alias("citations"))
    return per_id_df.groupBy(*group_by).agg(*agg_exprs)


def _with_audit_status(
    counts_df: DataFrame, table: Table, tables: TableProvider
) -> DataFrame:
    if table in DIMENSIONS:
        # Replacing a dimension orphans every hire that references an id missing from the replacement.
        total_references = (
            _count_references(table, tables).agg(F.sum("citations")).scalar()
        )
        counts_df = counts_df.withColumn(
            "orphans", total_references - F.coalesce("citations", F.lit(0))
        ).drop("citations")
    n_violations = F.col("bad_keys") + F.col("bad_values") + F.col("orphans")
    status = (
        F.when(F.col("records") == 0, "empty")
        .when(n_violations > 0, "refused")
        .otherwise("restorable")
    )
    return counts_df.fillna(0, _COUNT_COLUMNS).withColumn("status", status)


def _count_references(dimension: Table, tables: TableProvider) -> DataFrame:
    references_df = (
        tables[HIRES.name]
        .select(F.col(get_foreign_key_column(dimension)).alias(KEY))
        .filter(F.col(KEY).isNotNull())
    )
    return references_df.groupBy(KEY).agg(F.count("*").alias("citations"))
