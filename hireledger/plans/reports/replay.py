"""Reconstruct point-in-time results for report requests interleaved with batch writes.

Results are derived from running totals instead of running a report per request. Each hire is tagged with its
append timestamp `at`, which is null for hires in the initial data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.as_of import count_above_threshold_as_of, totals_as_of
from hireledger.operators.shaping import union_all
from hireledger.plans.batches.ingest import ingest_requests
from hireledger.plans.reports.counting import filter_dated_hires, join_dimension_names
from hireledger.plans.reports.departments import aggregate_by_department
from hireledger.plans.reports.named import validate_report_requests
from hireledger.runtime.scratch import materialize, new_scratch_path
from hireledger.runtime.session import run_concurrently
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import DIMENSIONS, HIRES, KEY, TableProvider

BY_QUARTER_REPORT = "employees-by-quarter"
ABOVE_MEAN_REPORT = "employees-hired"


def replay_traffic(
    tables: TableProvider, batch_requests: DataFrame, report_requests: DataFrame
) -> DataFrame:
    """Evaluate each report request against `tables` plus the rows appended by batch requests as of its timestamp.

    Returns the columns of `process_report_requests` for the two built-in reports, plus `appended`, the number of
    hires appended so far for the report year. Batches are applied first on timestamp ties. An initial hire's unmatched
    department or job stays unmatched, even if a request later creates that ID. `tables` is not modified.
    """
    validated = validate_report_requests(
        report_requests, [BY_QUARTER_REPORT, ABOVE_MEAN_REPORT], "received_at"
    )
    validated = materialize(
        validated.distinct().withColumnsRenamed(
            {"received_at": "at", "report_year": "hire_year"}
        )
    )
    is_ok = F.col("status") == "ok"
    department_job_counts, department_counts = _count_hires_over_time(
        tables, batch_requests
    )

    hire_columns = F.col("hired").alias("hires"), F.when(
        F.isnotnull("at"), F.col("hired")
    ).alias("appended")
    deltas = [
        department_counts.select("hire_year", "at", *hire_columns),
        _get_first_hire_times(department_job_counts, "department", "job").withColumn(
            "row_count", F.lit(1)
        ),
        _get_first_hire_times(department_counts, KEY).withColumn(
            "hiring_departments", F.lit(1)
        ),
    ]
    measures = ["hires", "appended", "row_count", "hiring_departments"]
    totals = materialize(
        totals_as_of(
            validated.filter(is_ok), union_all(deltas), ["hire_year"], measures
        )
    )

    # The mean is undefined for a year with no hires, and both reports return zero counts.
    needs_mean = (F.col("report_name") == ABOVE_MEAN_REPORT) & (F.col("hires") > 0)
    threshold = F.expr("hires DIV hiring_departments").alias("threshold")
    with_mean = totals.filter(needs_mean).select(
        "request_id", "status", "hire_year", "at", "appended", threshold
    )
    above_mean = count_above_threshold_as_of(
        with_mean, department_counts.withColumnRenamed("hired", "amount"), KEY
    )
    results = [
        above_mean.withColumns(
            {"row_count": F.col("counters"), "hires": F.col("total")}
        ),
        totals.filter(~needs_mean),
        validated.filter(~is_ok),
    ]
    report_year = F.col("hire_year").alias("report_year")
    return union_all(results).select(
        "request_id", "status", report_year, "row_count", "hires", "appended"
    )


def _count_hires_over_time(
    tables: TableProvider, batch_requests: DataFrame
) -> list[DataFrame]:
    """Count hires per year and append timestamp at two grains: department and job name, and department ID."""
    spark = batch_requests.sparkSession
    # Copy only the dimension tables, since no batch request depends on existing hires.
    staging = Warehouse(spark, new_scratch_path(spark))
    with staging.transaction() as txn:
        for table in DIMENSIONS:
            txn.replace(table.name, tables[table.name])
    ingested = ingest_requests(staging, batch_requests)
    request_times = ingested.outcomes.select(
        "request_id", F.col("received_at").alias("at")
    )

    def count_hires(hires: DataFrame) -> DataFrame:
        grouped = filter_dated_hires(hires).groupBy(
            "hire_year", "at", "department_id", "job_id"
        )
        return materialize(grouped.agg(F.count("*").alias("hired")))

    counts = [
        (
            count_hires(
                tables[HIRES.name].withColumn("at", F.lit(None).cast("timestamp_ntz"))
            ),
            tables,
        ),
        (
            count_hires(ingested.rows[HIRES.name].join(request_times, "request_id")),
            staging.current(),
        ),
    ]
    department_job_counts = union_all(
        join_dimension_names(df, dims) for df, dims in counts
    )
    department_counts = union_all(
        aggregate_by_department(df, dims, "hire_year", "at") for df, dims in counts
    )
    return run_concurrently(
        spark,
        partial(materialize, department_job_counts),
        partial(materialize, department_counts),
    )


def _get_first_hire_times(counts: DataFrame, *group_keys: str) -> DataFrame:
    """Return the earliest append timestamp `at` per group and year, or null if the group has initial hires."""
    first_hire_at = F.when(~F.bool_or(F.isnull("at")), F.min("at"))
    return (
        counts.groupBy("hire_year", *group_keys)
        .agg(first_hire_at.alias("at"))
        .select("hire_year", "at")
    )
