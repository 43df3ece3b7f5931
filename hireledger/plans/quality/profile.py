"""Profiling statistics for the stored tables, used to validate a migration or a restore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.dates import mask_date_digits, parse_date_text
from hireledger.operators.shaping import foreign_key_map, union_all
from hireledger.runtime.literals import create_local_df
from hireledger.tables import DIMENSIONS, HIRES, KEY, TABLES, Field, TableProvider


def profile_columns(tables: TableProvider) -> DataFrame:
    """Compute exact row, null, distinct and blank counts and the min and max value or length for each column.

    Each table is scanned once. Counting per value first lets map-side aggregation collapse heavily skewed values.
    """
    columns = [(table, field) for table in TABLES for field in table.fields]
    unpivoted = union_all(
        tables[table.name].select(
            F.inline(
                F.array(
                    *[
                        _build_cell_struct(columns.index((table, field)), field)
                        for field in table.fields
                    ]
                )
            )
        )
        for table in TABLES
    )
    value_or_length = F.coalesce("number", F.length("text"))
    stats = (
        unpivoted.groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(value_or_length.isNull(), F.col("count"))).alias("null_count"),
            F.count(value_or_length).alias("distinct_count"),
            F.sum(F.when(F.trim("text") == "", F.col("count"))).alias("blank_count"),
            F.min(value_or_length).alias("low"),
            F.max(value_or_length).alias("high"),
        )
    )
    column_metadata = create_local_df(
        unpivoted.sparkSession,
        [
            (index, table.name, field.name)
            for index, (table, field) in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string",
    )
    profile = column_metadata.join(stats, "column_no", "left").drop("column_no")
    return profile.fillna(
        0, ["row_count", "null_count", "distinct_count", "blank_count"]
    )


def audit_hire_dates(hires: DataFrame) -> DataFrame:
    """Summarize hires by date format and validity. The reports exclude hires whose date cannot be parsed."""
    return (
        hires.withColumn("hired_at", parse_date_text("datetime"))
        .groupBy(
            mask_date_digits("datetime").alias("layout"),
            F.col("hired_at").isNotNull().alias("is_valid"),
        )
        .agg(
            F.count("*").alias("hires"),
            F.min(KEY).alias("first_id"),
            F.min("hired_at").alias("earliest"),
            F.max("hired_at").alias("latest"),
        )
    )


def profile_dimension_usage(tables: TableProvider) -> DataFrame:
    """Return total and undated hire counts and first and last hire times per department and job, even if unused."""
    usage = (
        tables[HIRES.name]
        .withColumn("hired_at", parse_date_text("datetime"))
        .select("hired_at", F.explode(foreign_key_map()).alias("table_name", KEY))
        .groupBy("table_name", KEY)
        .agg(
            F.count("*").alias("hires"),
            F.count_if(F.col("hired_at").isNull()).alias("undated"),
            F.min("hired_at").alias("first_hired"),
            F.max("hired_at").alias("last_hired"),
        )
    )
    dimensions = union_all(
        tables[table.name].select(
            F.lit(table.name).alias("table_name"),
            KEY,
            F.col(table.name_column).alias("name"),
        )
        for table in DIMENSIONS
    )
    return dimensions.join(usage, ["table_name", KEY], "left").fillna(
        0, ["hires", "undated"]
    )


def _build_cell_struct(column_index: int, field: Field) -> Column:
    value, null = F.col(field.name), F.lit(None)
    number, text = (value, null) if field.is_integer else (null, value)
    return F.struct(
        F.lit(column_index).alias("column_no"),
        number.cast("long").alias("number"),
        text.cast("string").alias("text"),
    )
