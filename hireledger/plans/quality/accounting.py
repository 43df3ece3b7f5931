"""Reconcile ingestion row counts: every input row is inserted, rejected or rolled back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.shaping import union_all
from hireledger.plans.batches.outcomes import dry_run_requests
from hireledger.plans.csv_loads.records import CsvLoad
from hireledger.plans.csv_loads.screening import screen_files
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.session import run_concurrently
from hireledger.sources.csv_files import CsvSource
from hireledger.tables import TABLES, TableProvider


def intake_row_accounting(
    source: CsvSource, load: CsvLoad, requests: DataFrame, tables: TableProvider
) -> DataFrame:
    """Dry-run CSV and API loads against `tables` and count units (files or requests) and rows per channel and table."""
    spark = requests.sparkSession
    csv_validation, request_outcomes = run_concurrently(
        spark,
        partial(screen_files, source, load, tables),
        partial(dry_run_requests, requests, tables),
    )
    file_outcomes = csv_validation.outcomes.withColumns(
        {
            "channel": F.lit("csv"),
            "table_name": F.lit(load.table.name),
            "offered": F.col("records"),
        }
    )
    totals = (
        union_all([file_outcomes, request_outcomes.withColumn("channel", F.lit("api"))])
        .groupBy("channel", "table_name")
        .agg(
            F.count("*").alias("units"),
            F.count_if(F.col("status") == "failed").alias("failed_units"),
            *[
                F.sum(name).alias(name)
                for name in ("offered", "inserted", "rejected", "rolled_back")
            ],
        )
    )
    expected_keys = [
        ("csv", load.table.name),
        *[("api", table.name) for table in TABLES],
    ]
    expected_keys_df = create_local_df(
        spark, expected_keys, "channel string, table_name string"
    )
    return expected_keys_df.join(totals, ["channel", "table_name"], "left").fillna(0)
