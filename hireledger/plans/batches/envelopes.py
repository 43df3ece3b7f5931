"""Request envelope parsing and validation, applied before row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions import json_values
from hireledger.functions.conditions import any_of, case_when
from hireledger.operators.shaping import with_column_once
from hireledger.tables import TABLES

# Larger batches are rejected entirely, never truncated.
MAX_BATCH_ROWS = 1000


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. Redeliveries match on every column, so deduplication starts map-side."""
    return requests.select(*request_key_columns(requests), "body").distinct()


def request_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a request. Only file-based requests have a `file_path`."""
    return [
        name
        for name in ("request_id", "received_at", "file_path")
        if name in df.columns
    ]


def with_file_path(df: DataFrame) -> DataFrame:
    """Add a null `file_path` column if it is missing, so requests from any source can share one log."""
    return (
        df
        if "file_path" in df.columns
        else df.withColumn("file_path", F.lit(None).cast("string"))
    )


def parse_envelopes(requests: DataFrame, max_rows: int = MAX_BATCH_ROWS) -> DataFrame:
    """Parse each `body` of a batch or streaming DataFrame once and replace it with the envelope columns.

    `status` is `ok` or the first validation failure. `table_name` and `rows` (the elements) are null unless
    the status is `ok`. `row_count` is set whenever the body has an array of rows. `exact_rows` holds the
    elements as text if `rows` may have lost numeric precision.
    """
    json_values.allow_duplicate_json_keys(requests.sparkSession)
    body = F.col("body")
    parsed = F.col("parsed")
    target = F.col("target")
    rows = F.col("rows")

    def get_field(name: str, data_type: str):
        return F.try_variant_get(parsed, f"{json_values.ROOT_PATH}.{name}", data_type)

    is_json = json_values.is_single_json_value(parsed, body)
    table_name = json_values.as_string(target)
    status = case_when(
        [
            (~is_json, "bad_json"),
            (~body.rlike(r"^\s*\{"), "not_object"),
            (json_values.is_empty(target), "missing_table_name"),
            (
                F.coalesce(
                    F.array_size(rows) == 0,
                    json_values.is_empty(get_field("rows", "variant")),
                ),
                "missing_rows",
            ),
            (rows.isNull(), "rows_not_list"),
            (F.array_size(rows) > max_rows, "too_many_rows"),
            (
                ~any_of([table_name.isin([table.name for table in TABLES])]),
                "unknown_table",
            ),
        ]
    ).otherwise("ok")

    envelopes = with_column_once(requests, "parsed", json_values.parse_strict(body))
    envelopes = with_column_once(
        envelopes, "rows", F.when(is_json, get_field("rows", "array<variant>"))
    )
    envelopes = with_column_once(
        envelopes.withColumn("target", get_field("table_name", "variant")),
        "status",
        status,
    )
    is_ok = F.col("status") == "ok"
    return envelopes.select(
        *[column for column in requests.columns if column != "body"],
        "status",
        F.when(is_ok, table_name).alias("table_name"),
        F.array_size(rows).cast("long").alias("row_count"),
        F.when(is_ok, rows).alias("rows"),
        F.when(
            is_ok,
            json_values.extract_lossless_elements(
                body, f"{json_values.ROOT_PATH}.rows"
            ),
        ).alias("exact_rows"),
    )


def check_envelopes(requests: DataFrame, max_rows: int = MAX_BATCH_ROWS) -> DataFrame:
    """Return each request's `status`, target table and row count, without shuffling request bodies."""
    return (
        parse_envelopes(requests, max_rows)
        .select("request_id", "status", "table_name", "row_count")
        .distinct()
    )
