"""Reports by department id. Same-named departments stay separate; null and unmatched ids are grouped under null."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.plans.reports.counting import (
    filter_dated_hires,
    require_year,
    sum_columns,
    count_hires_by_year,
)
from hireledger.runtime.scratch import checkpoint
from hireledger.tables import DEPARTMENTS, HIRES, KEY, TableProvider


def aggregate_by_department(
    counts: DataFrame, tables: TableProvider, *periods: str
) -> DataFrame:
    """Join `counts` to the departments table and sum `hired` per department `id`, name and period."""
    joined = counts.join(
        tables[DEPARTMENTS.name], F.col("department_id") == F.col(KEY), "left"
    )
    return joined.groupBy(KEY, *periods, "department").agg(*sum_columns("hired"))


def department_years(tables: TableProvider) -> DataFrame:
    """Return `hired` per department and year. Reports checkpoint this small result to scan the hires only once."""
    return aggregate_by_department(
        count_hires_by_year(tables[HIRES.name]), tables, "hire_year"
    )


def hires_per_department_year(tables: TableProvider) -> DataFrame:
    """Return each department's hire count per year, with its total over all years."""
    return department_years(tables).withColumn(
        "hired_all_years", F.sum("hired").over(Window.partitionBy(KEY))
    )


def departments_above_mean(tables: TableProvider, year: int) -> DataFrame:
    """Return departments whose all-time hire count exceeds the mean per hiring department in `year`.

    `year` only determines the mean. Use `departments_above_own_year_mean` to compare within a single year.
    """
    require_year(year)
    return filter_above_mean(department_years(tables), year)


def filter_above_mean(yearly_counts: DataFrame, year: int) -> DataFrame:
    """`departments_above_mean` from rows like those of `department_years`, most hires first."""
    hired_in_year = F.sum(F.when(F.col("hire_year") == year, F.col("hired")))
    totals = checkpoint(
        yearly_counts.groupBy(KEY, "department").agg(
            *sum_columns("hired"), hired_in_year.alias("in_year")
        )
    )
    mean = totals.agg(F.try_divide(F.sum("in_year"), F.count("in_year"))).scalar()
    return (
        totals.filter(F.col("hired") > mean)
        .drop("in_year")
        .orderBy(F.desc("hired"), KEY)
    )


def filter_above_mean_per_year(yearly_counts: DataFrame) -> DataFrame:
    """Compute `filter_above_mean` for every `hire_year` at once.

    There is at most one mean per calendar year, so the means are collected into one array to avoid a nested-loop join.
    """
    means = (
        compute_yearly_means(yearly_counts)
        .agg(F.collect_list(F.struct("hire_year", "mean_hired")))
        .scalar()
    )
    totals = (
        yearly_counts.groupBy(KEY, "department")
        .agg(*sum_columns("hired"))
        .withColumn("means", means)
    )
    exceeded_means = F.filter(
        "means", lambda year_mean: year_mean["mean_hired"] < F.col("hired")
    )
    return totals.select(
        F.explode(exceeded_means["hire_year"]).alias("hire_year"),
        KEY,
        "department",
        "hired",
    )


def compute_yearly_means(yearly_counts: DataFrame) -> DataFrame:
    """Return each year's total hires, number of hiring departments and mean hires per department, rounded down."""
    return (
        yearly_counts.groupBy("hire_year")
        .agg(*sum_columns("hired"), F.count("*").alias("hiring_groups"))
        .withColumn("mean_hired", F.expr("hired div hiring_groups"))
    )


def mean_hires_per_year(tables: TableProvider) -> DataFrame:
    """For every year, the mean that `departments_above_mean` compares with and how many departments pass it."""
    yearly_counts = checkpoint(department_years(tables))
    above_mean = (
        filter_above_mean_per_year(yearly_counts)
        .groupBy("hire_year")
        .agg(F.count("*").alias("groups_above"))
    )
    return (
        compute_yearly_means(yearly_counts)
        .join(above_mean, "hire_year", "left")
        .fillna({"groups_above": 0})
    )


def departments_above_own_year_mean(tables: TableProvider) -> DataFrame:
    """For each year, return the departments whose hires in that year exceed that year's mean."""
    yearly_counts = checkpoint(department_years(tables))
    means = yearly_counts.groupBy("hire_year").agg(
        (F.sum("hired") / F.count("*")).alias("mean_hired")
    )
    return (
        yearly_counts.join(means, "hire_year")
        .filter(F.col("hired") > F.col("mean_hired"))
        .select("hire_year", KEY, "department", "hired", "mean_hired")
    )


def hires_per_department_quarter(tables: TableProvider) -> DataFrame:
    """Return `hired` per `department_id`, year and quarter, omitting quarters with no hires."""
    periods = ("hire_year", "hire_quarter")
    counts = (
        filter_dated_hires(tables[HIRES.name])
        .groupBy("department_id", *periods)
        .agg(F.count("*").alias("hired"))
    )
    return aggregate_by_department(counts, tables, *periods).select(
        F.col(KEY).alias("department_id"), *periods, "hired"
    )


def hiring_growth_by_quarter(tables: TableProvider) -> DataFrame:
    """Return each department's quarterly hires with year-over-year growth and a running total."""
    # Use a range frame because `lag` would pick the wrong row when a quarter has no hires.
    quarter_window = Window.partitionBy("department_id").orderBy(
        F.col("hire_year") * 4 + F.col("hire_quarter")
    )
    prior_year_hires = F.coalesce(
        F.sum("hired").over(quarter_window.rangeBetween(-4, -4)), F.lit(0)
    )
    return (
        hires_per_department_quarter(tables)
        .withColumn("year_before", prior_year_hires)
        .withColumn(
            "growth", F.try_divide(F.col("hired") - F.col("year_before"), "year_before")
        )
        .withColumn("hired_to_date", F.sum("hired").over(quarter_window))
    )
