"""Pre-write validation of the constraints that a SQL database would enforce on insert."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.conditions import any_of
from hireledger.operators.lookups import broadcast_if_small, join_salted
from hireledger.runtime.scratch import materialize
from hireledger.tables import KEY, Field, TableProvider


def is_too_long(field: Field) -> Column:
    """Check whether the value exceeds the field's maximum length in code points, including trailing spaces."""
    return (
        F.lit(False)
        if field.max_length is None
        else F.length(field.name) > field.max_length
    )


def value_violation(field: Field) -> Column:
    """Return `too_long` or `null_value` for a length or NOT NULL violation, or null if the value is valid."""
    violation = F.when(is_too_long(field), "too_long")
    return (
        violation
        if field.nullable
        else violation.when(F.col(field.name).isNull(), "null_value")
    )


def has_invalid_value(fields: Iterable[Field]) -> Column:
    return any_of(value_violation(field).isNotNull() for field in fields)


def exceeds_32_bits(field: Field) -> Column:
    return ~F.col(field.name).between(-(2**31), 2**31 - 1)


def join_parent_tables(
    df: DataFrame, fields: Iterable[Field], tables: TableProvider
) -> DataFrame:
    """Left join each foreign key in `fields` to its parent table, adding the columns `violates_foreign_key` needs."""
    for field in fields:
        if field.parent:
            parent_keys_df = tables[field.parent].select(
                F.col(KEY).alias(_match_column_name(field))
            )
            df = df.join(
                broadcast_if_small(parent_keys_df),
                F.col(field.name) == F.col(_match_column_name(field)),
                "left",
            )
    return df


def violates_foreign_key(field: Field) -> Column:
    """Check whether a non-null foreign key is missing from its parent table. Call `join_parent_tables` first."""
    return F.col(field.name).isNotNull() & F.col(_match_column_name(field)).isNull()


def is_orphan(fields: Iterable[Field]) -> Column:
    """Check whether any foreign key in `fields` is violated. Call `join_parent_tables` first."""
    return any_of(violates_foreign_key(field) for field in fields if field.parent)


def explode_violations(
    df: DataFrame,
    keep_columns: Sequence[str],
    checks: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Return one row per input row and invalid column, with `keep_columns`, `column_name` and the check's columns.

    `checks` maps each column name to a `problem` expression (null when valid) and any additional detail columns.
    """
    check_structs = [
        F.struct(
            F.lit(column_name).alias("column_name"),
            *[value.alias(name) for name, value in check.items()],
        )
        for column_name, check in checks.items()
    ]
    return (
        df.filter(any_of(check["problem"].isNotNull() for check in checks.values()))
        .select(*keep_columns, F.inline(F.array(*check_structs)))
        .filter(F.col("problem").isNotNull())
    )


def find_primary_key_violations(
    df: DataFrame, group_col: str, value_columns: Sequence[str], position_col: str
) -> DataFrame:
    """Find null and duplicate ids within each `group_col` group.

    Each result has the `problem`, the row count (`records`), the number of distinct `value_columns` combinations
    (`variants`) and the `first_position`. Detection shuffles only ids; values are then shuffled just for the few
    violating rows.
    """
    # Wrap the join key in a struct so that null ids match each other.
    keyed_df = df.withColumn("_key", F.struct(group_col, KEY))
    invalid_keys_df = (
        df.groupBy(group_col, KEY)
        .count()
        .filter((F.col("count") > 1) | F.col(KEY).isNull())
    )
    invalid_keys_df = materialize(
        invalid_keys_df.select(F.struct(group_col, KEY).alias("_key"), "count")
    )
    return (
        join_salted(
            keyed_df,
            invalid_keys_df,
            ["_key"],
            size="count",
            spread_by=position_col,
            how="left_semi",
        )
        .groupBy(group_col, KEY, *value_columns)
        .agg(F.count("*").alias("records"), F.min(position_col).alias("first_position"))
        .groupBy(group_col, KEY)
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("variants"),
            F.min("first_position").alias("first_position"),
        )
        .withColumn(
            "problem", F.when(F.col(KEY).isNull(), "null_key").otherwise("repeated")
        )
    )


def _match_column_name(field: Field) -> str:
    return f"_found_{field.name}"
