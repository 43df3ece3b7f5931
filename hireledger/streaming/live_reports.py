"""Reports and monitors that are republished after every micro-batch.

The streaming state holds one count per report cell, so it grows with the number of departments, jobs and time
periods rather than with the number of input rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hireledger.plans.batches.monitoring import intake_by_hour
from hireledger.plans.reports.counting import (
    count_hires_by_quarter,
    require_year,
    count_hires_by_year,
)
from hireledger.plans.reports.departments import (
    filter_above_mean,
    aggregate_by_department,
)
from hireledger.plans.reports.quarterly import quarters_by_name
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.streaming.commits import commit_each_batch
from hireledger.streaming.intake import deduplicate_requests
from hireledger.tables import TableProvider

LIVE_QUARTER_REPORT = "live_hires_by_quarter"
INTAKE_MONITOR = "live_intake_by_hour"


def live_above_mean_table_name(year: int) -> str:
    return f"live_departments_above_mean_{year}"


def publish_quarter_report(
    hires: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_hires_by_quarter`, the quarterly report for all years, from a stream of hires."""
    return _publish(
        count_hires_by_quarter(hires),
        warehouse,
        LIVE_QUARTER_REPORT,
        quarters_by_name,
        interval,
    )


def publish_above_mean(
    hires: DataFrame, warehouse: Warehouse, year: int, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of departments with above-mean hires in `year`, removing any that no longer qualify."""
    table_name = live_above_mean_table_name(require_year(year))

    def build_report(counts: DataFrame, tables: TableProvider) -> DataFrame:
        return filter_above_mean(
            aggregate_by_department(counts, tables, "hire_year"), year
        )

    return _publish(
        count_hires_by_year(hires), warehouse, table_name, build_report, interval
    )


def publish_intake_monitor(
    requests: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_intake_by_hour` from a stream of requests. Late requests update the hour they belong to."""
    hourly_counts = intake_by_hour(deduplicate_requests(requests))
    return _publish(
        hourly_counts, warehouse, INTAKE_MONITOR, lambda counts, _: counts, interval
    )


def _publish(
    counts: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    build_report: Callable[[DataFrame, TableProvider], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    def overwrite_report(txn: Transaction, all_counts: DataFrame) -> None:
        txn.replace(table_name, build_report(all_counts, txn))

    return commit_each_batch(
        counts,
        warehouse,
        table_name,
        overwrite_report,
        interval=interval,
        output_mode="complete",
    )
