"""Shared report helpers: year validation, date filtering, hire counts and dimension name lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.dates import parse_date_text, starts_with_year
from hireledger.operators.lookups import broadcast_if_small
from hireledger.operators.shaping import with_column_once
from hireledger.tables import DIMENSIONS, KEY, TableProvider, get_foreign_key_column

QUARTERS = ("q1", "q2", "q3", "q4")


def require_year(year: int | None) -> int:
    if not isinstance(year, int) or isinstance(year, bool) or year == 0:
        raise ValueError(f"a report needs a year other than 0, got {year!r}")
    return year


def filter_dated_hires(hires: DataFrame, year: int | None = None) -> DataFrame:
    """Filter to hires with a valid date, optionally in `year`, and add `hire_year` and `hire_quarter`."""
    if year is not None:
        hires = hires.filter(starts_with_year(F.col("datetime"), year))
    return (
        with_column_once(hires, "hired_at", parse_date_text("datetime"))
        .filter(F.col("hired_at").isNotNull())
        .withColumns(
            {"hire_year": F.year("hired_at"), "hire_quarter": F.quarter("hired_at")}
        )
    )


def count_hires_by_quarter(hires: DataFrame, year: int | None = None) -> DataFrame:
    """Count hires in `q1` to `q4` per year, department id and job id, for batch or streaming input.

    The id is the primary key, so a row count gives the number of distinct hires without the cost of a distinct count.
    """
    counts = [
        F.count_if(F.col("hire_quarter") == quarter).alias(name)
        for quarter, name in enumerate(QUARTERS, 1)
    ]
    return (
        filter_dated_hires(hires, year)
        .groupBy("hire_year", "department_id", "job_id")
        .agg(*counts)
    )


def count_hires_by_year(hires: DataFrame) -> DataFrame:
    """Count hires as `hired` per department id and year, for batch or streaming input."""
    return (
        filter_dated_hires(hires)
        .groupBy("department_id", "hire_year")
        .agg(F.count("*").alias("hired"))
    )


def join_dimension_names(
    df: DataFrame, tables: TableProvider, how: str = "left"
) -> DataFrame:
    """Add the `department` and `job` names. With a left join, they are null for a null or unmatched id."""
    for dimension in DIMENSIONS:
        join_key = get_foreign_key_column(dimension)
        df = df.join(
            broadcast_if_small(tables[dimension.name].withColumnRenamed(KEY, join_key)),
            join_key,
            how,
        )
    return df


def sum_quarters() -> Column:
    """Return the sum of the four quarter columns."""
    return F.expr(" + ".join(QUARTERS))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column name and defaulting to 0 for empty input."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]
