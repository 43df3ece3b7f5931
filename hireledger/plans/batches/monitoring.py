"""Ingestion monitoring: reject reasons, schema drift, reporting lag and resent batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.conditions import any_of
from hireledger.functions.dates import parse_date_text, seconds_between
from hireledger.functions.json_values import json_type
from hireledger.functions.text import digest
from hireledger.operators.lookups import join_salted
from hireledger.operators.numbering import number_rows
from hireledger.plans.batches.envelopes import deduplicate_requests, parse_envelopes
from hireledger.plans.batches.outcomes import dry_run_requests
from hireledger.plans.batches.validation import (
    explode_elements,
    validate_elements,
    validate_requests,
)
from hireledger.runtime.scratch import checkpoint, materialize
from hireledger.runtime.session import run_concurrently
from hireledger.tables import DEPARTMENTS, HIRES, KEY, TABLES, TableProvider


def reject_reasons_by_day(requests: DataFrame) -> DataFrame:
    """Count affected `elements` and `requests` by day, table and reason, with the `share` of that day's elements."""
    day_and_table = ["received_on", "table_name"]
    # Also count every element under a null reason to get the daily total in the same pass.
    counts = checkpoint(
        validate_requests(requests)
        .withColumn("received_on", F.col("received_at").cast("date"))
        .withColumn(
            "reason", F.explode(F.array_append("reasons", F.lit(None).cast("string")))
        )
        .groupBy(*day_and_table, "reason")
        .agg(
            F.count("*").alias("elements"),
            F.count_distinct("request_id").alias("requests"),
        )
    )
    totals = counts.filter(F.col("reason").isNull()).select(
        *day_and_table, F.col("elements").alias("judged")
    )
    return (
        counts.filter(F.col("reason").isNotNull())
        .join(totals, day_and_table)
        .withColumn("share", F.col("elements") / F.col("judged"))
        .drop("judged")
    )


def payload_schema_drift(requests: DataFrame) -> DataFrame:
    """Return counts, first and last seen times, and an `expected` flag per table, top-level key and JSON type."""
    is_expected = any_of(
        (F.col("table_name") == table.name)
        & (F.col("key_name") == field.name)
        & (F.col("json_type") == ("integer" if field.is_integer else "string"))
        for table in TABLES
        for field in table.value_fields
    )
    return (
        explode_elements(parse_envelopes(deduplicate_requests(requests)))
        .select(
            "request_id",
            "received_at",
            "table_name",
            F.explode("fields").alias("key_name", "value"),
        )
        .withColumn("json_type", json_type(F.col("value")))
        .groupBy("table_name", "key_name", "json_type")
        .agg(
            is_expected.alias("expected"),
            F.count("*").alias("elements"),
            F.count_distinct("request_id").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def intake_by_hour(requests: DataFrame) -> DataFrame:
    """Count requests, refused requests, and accepted and rejected elements per clock hour.

    Expects deduplicated requests or a stream.
    """
    accepted_count = F.count_if("accepted")
    rejected_count = F.count_if(~F.col("accepted"))
    return (
        validate_elements(parse_envelopes(requests))
        .groupBy(F.window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count_if(F.coalesce("row_index", F.lit(0)) == 0).alias("requests"),
            F.count_if(F.col("row_index").isNull()).alias("refused"),
            accepted_count.alias("accepted"),
            rejected_count.alias("rejected"),
            F.try_divide(rejected_count, accepted_count + rejected_count).alias(
                "reject_rate"
            ),
        )
    )


def reporting_lag(requests: DataFrame, tables: TableProvider) -> DataFrame:
    """Estimate per-department quantiles of the days from hire date to request date (negative if reported early).

    The quantiles come from mergeable sketches, with a rank error of at most 0.01% of the department's hires.
    """
    lag_days = F.datediff(
        F.col("received_at").cast("date"), parse_date_text("datetime").cast("date")
    )
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return (
        validate_requests(requests, HIRES)
        .filter("accepted")
        .groupBy("department_id")
        .agg(
            F.count("*").alias("hires"),
            F.percentile_approx(lag_days, list(quantiles.values()), 10_000).alias(
                "lags"
            ),
        )
        .join(
            tables[DEPARTMENTS.name], F.col("department_id") == F.col(KEY), "left_semi"
        )
        .select(
            "department_id",
            "hires",
            *[F.col("lags")[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def resent_batches(requests: DataFrame, tables: TableProvider) -> DataFrame:
    """Return requests with valid envelopes that repeat an earlier body under a new id, with their `inserted` counts."""
    resends, outcomes = run_concurrently(
        requests.sparkSession,
        partial(_find_resent_requests, requests),
        partial(dry_run_requests, requests, tables),
    )
    return resends.join(
        outcomes.dropna(subset="table_name").select("request_id", "inserted"),
        "request_id",
    )


def _find_resent_requests(requests: DataFrame) -> DataFrame:
    """Return each resend of a body with its first request id, `attempt` number and time since the previous attempt.

    One body may dominate the log, so a window partitioned by body would be skewed. Instead, requests with a repeated
    body get a global row number, ordered by body and time, which determines the attempt number and previous attempt.
    """
    join_on_body = partial(
        join_salted, on=["body"], size="count", spread_by="request_id"
    )
    hashed = materialize(
        deduplicate_requests(
            requests.dropna(subset="body").withColumn("body", digest("body"))
        )
    )
    duplicates = materialize(hashed.groupBy("body").count().filter(F.col("count") > 1))
    ranked = number_rows(
        join_on_body(hashed, duplicates, how="left_semi"),
        ["body", "received_at", "request_id"],
        "place",
    )
    first_attempt = F.min(F.struct("place", "request_id"))
    first_attempts = ranked.groupBy("body").agg(
        F.count("*").alias("count"), first_attempt.alias("first")
    )
    previous = ranked.select(
        (F.col("place") + 1).alias("place"),
        "body",
        F.col("received_at").alias("previous_at"),
    )
    return join_on_body(
        ranked.join(previous, ["place", "body"]), materialize(first_attempts)
    ).select(
        "request_id",
        F.col("first.request_id").alias("first_request_id"),
        (F.col("place") - F.col("first.place") + 1).alias("attempt"),
        seconds_between(F.col("previous_at"), F.col("received_at"))
        .cast("long")
        .alias("gap_seconds"),
    )
