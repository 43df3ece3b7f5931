"""DataFrame reshaping helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.tables import DIMENSIONS, HIRES, TABLES, Table, get_foreign_key_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like `withColumn`, but evaluate an expensive `expression`, such as a parse, only once per row.

    Spark inlines a projected expression into every filter that references it. Generator output is not inlined,
    so exploding a single-element array prevents repeated evaluation.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def foreign_key_map() -> Column:
    """Map each dimension's name to the hire's foreign key. Explode the map to process both dimensions in one pass."""
    return F.create_map(
        *[
            arg
            for table in DIMENSIONS
            for arg in (F.lit(table.name), get_foreign_key_column(table))
        ]
    )


def stack_tables(
    get_table_df: Callable[[Table], DataFrame], *extra_columns: str
) -> DataFrame:
    """Union the three tables using the hires schema. `name` holds the department, job or person name."""
    stacked_df = union_all(
        get_table_df(table)
        .withColumnRenamed(table.name_column, "name")
        .withColumn("table_name", F.lit(table.name))
        for table in TABLES
    )
    return stacked_df.select("table_name", *HIRES.columns, *extra_columns)
