"""Approximate statistics on hire names. Each task builds fixed-size sketches, so raw names are never shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.text import fold_person_name
from hireledger.plans.reports.counting import filter_dated_hires
from hireledger.tables import DEPARTMENTS, HIRES, KEY, TableProvider

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# Per-task sketches are merged in this many groups before the final merge, so no single task has to merge them all.
_MERGE_GROUPS = 64


def estimate_distinct_names(tables: TableProvider) -> DataFrame:
    """Count `hires` with a name and valid date and estimate `distinct_names` per department and year, with totals.

    `grain` is department_year, department, year or all. Totals merge the per-group HyperLogLog sketches, so a name
    that occurs in several groups is counted once.
    """
    sketches = (
        filter_dated_hires(tables[HIRES.name].filter(F.trim("name") != ""))
        .groupBy("department_id", "hire_year")
        .agg(
            F.count("*").alias("hires"),
            F.hll_sketch_agg(fold_person_name("name"), _HLL_BITS).alias("names"),
        )
        .join(tables[DEPARTMENTS.name], F.col("department_id") == F.col(KEY), "left")
        .withColumn("department_id", F.col(KEY))
    )
    grain = F.lit(["department_year", "department", "year", "all"])[
        F.grouping_id().cast("int")
    ]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("names"))
    return (
        sketches.cube("department_id", "hire_year")
        .agg(
            grain.alias("grain"),
            F.sum("hires").alias("hires"),
            estimate.alias("estimate"),
        )
        .select(
            "grain",
            "department_id",
            "hire_year",
            "hires",
            F.least("estimate", "hires").alias("distinct_names"),
        )
    )


def find_frequent_names(hires: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return normalized names that make up at least `min_share` of the `total` named hires (mostly placeholders).

    The error in `hires` is at most 10% of that threshold, and names up to 20% below it may also be returned.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    # A frequent-items sketch that tracks k names has an error of at most 3.5 / k of the total.
    max_tracked = int(35 / min_share)
    share_threshold = 0.9 * min_share
    merge_aggs = [
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    ]
    return (
        hires.filter(F.col("name").isNotNull())
        .select(
            fold_person_name("name").alias("name"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches to merge.
        .groupBy(F.lit("all"))
        .agg(*merge_aggs)
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")),
            "total",
        )
        .toDF("name", "hires", "total")
        .filter(F.col("hires") >= share_threshold * F.col("total"))
    )
