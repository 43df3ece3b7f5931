"""Incremental refresh of the materialized quarterly report for all years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.plans.reports.counting import (
    QUARTERS,
    count_hires_by_quarter,
    sum_columns,
    join_dimension_names,
    sum_quarters,
)
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import HIRES

QUARTER_REPORT = "quarter_report"


def refresh_quarter_report(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh and return the `quarter_report` table. `added` counts the hires merged by this run.

    The report is committed atomically with the list of processed hires table parts, so reruns and restarts never
    double-count. If the hires table has since been overwritten, for example by a restore, the report is rebuilt.
    Hires keep the dimension names resolved when they were counted, even if an unmatched ID is assigned later.
    """
    return warehouse.write(_merge_new_hires)


def _merge_new_hires(change: Transaction) -> DataFrame:
    parts = change.parts(HIRES.name)
    processed_parts = change.marks.get(QUARTER_REPORT, [])
    if parts[: len(processed_parts)] != processed_parts:
        processed_parts = []
    counts = count_hires_by_quarter(
        change.read_parts(HIRES.name, parts[len(processed_parts) :])
    ).withColumn("added", sum_quarters())
    group_keys = ["hire_year", "department", "job"]
    report_rows = join_dimension_names(counts, change).select(
        *group_keys, *QUARTERS, "added"
    )
    if processed_parts:
        report_rows = report_rows.unionByName(
            change[QUARTER_REPORT].withColumn("added", F.lit(0))
        )
    change.marks[QUARTER_REPORT] = parts
    return change.replace(
        QUARTER_REPORT,
        report_rows.groupBy(*group_keys).agg(*sum_columns(*QUARTERS, "added")),
    )
