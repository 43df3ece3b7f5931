"""Reports grouped by department name and job name. IDs that share a name are aggregated together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.text import fold_label
from hireledger.plans.reports.counting import (
    QUARTERS,
    count_hires_by_quarter,
    require_year,
    sum_columns,
    join_dimension_names,
    sum_quarters,
)
from hireledger.runtime.scratch import checkpoint
from hireledger.sources.json_records import write_json_records
from hireledger.tables import DIMENSIONS, HIRES, TableProvider


def quarters_by_name(counts: DataFrame, tables: TableProvider) -> DataFrame:
    """Aggregate the output of `count_hires_by_quarter` by year, department name and job name."""
    return (
        join_dimension_names(counts, tables)
        .groupBy("hire_year", "department", "job")
        .agg(*sum_columns(*QUARTERS))
    )


def hires_by_quarter(
    tables: TableProvider, year: int, fold_names: bool = False
) -> DataFrame:
    """Count one year's hires per department, job and quarter, sorted by department and job with nulls first.

    Names are compared exactly by default. Set `fold_names` to ignore case and trailing spaces, as many databases do.
    """
    counts = count_hires_by_quarter(tables[HIRES.name], require_year(year))
    if fold_names:
        tables = {
            table.name: tables[table.name].withColumn(
                table.name_column, fold_label(table.name_column)
            )
            for table in DIMENSIONS
        }
    return (
        quarters_by_name(counts, tables).drop("hire_year").orderBy("department", "job")
    )


def export_quarter_report(report: DataFrame, path: str) -> None:
    """Write the report as JSON records with the fields downstream consumers expect: department, job and Q1 to Q4."""
    write_json_records(
        report.withColumnsRenamed({name: name.upper() for name in QUARTERS}), path
    )


def hiring_subtotals(tables: TableProvider) -> DataFrame:
    """Return the quarterly report for all years, with subtotals. `grain` is job, department, year or all."""
    report = checkpoint(
        quarters_by_name(count_hires_by_quarter(tables[HIRES.name]), tables)
    )
    grain = (
        F.when(F.grouping("job") == 0, "job")
        .when(F.grouping("department") == 0, "department")
        .otherwise("year")
    )
    group_keys = ["hire_year", "department", "job"]
    subtotals = report.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(grain.alias("grain"), *sum_columns(*QUARTERS))
    # Use a global aggregate because a rollup returns no grand total for empty input.
    grand_total = report.agg(F.lit("all").alias("grain"), *sum_columns(*QUARTERS))
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *group_keys, *QUARTERS, sum_quarters().alias("hired")
    )


def top_jobs_per_department(tables: TableProvider, top_n: int = 3) -> DataFrame:
    """Return the top jobs by hire count per department and year, with their `share` of hires. Break ties by name."""
    job_counts = (
        join_dimension_names(
            count_hires_by_quarter(tables[HIRES.name]), tables, "inner"
        )
        .groupBy("hire_year", "department", "job")
        .agg(F.sum(sum_quarters()).alias("hired"))
    )
    # Each window partition has one row per job name, regardless of the department's hire count.
    window = Window.partitionBy("hire_year", "department")
    return job_counts.select(
        "hire_year",
        "department",
        F.row_number().over(window.orderBy(F.desc("hired"), "job")).alias("place"),
        "job",
        "hired",
        (F.col("hired") / F.sum("hired").over(window)).alias("share"),
    ).filter(F.col("place") <= top_n)
