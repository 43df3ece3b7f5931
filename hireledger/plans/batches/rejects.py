"""Per-table logging of rejected elements, and recovery of those that can be repaired unambiguously."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions import json_values
from hireledger.functions.conditions import any_of
from hireledger.functions.dates import parse_date_text
from hireledger.operators.constraints import (
    has_invalid_value,
    is_orphan,
    join_parent_tables,
)
from hireledger.operators.shaping import union_all
from hireledger.plans.batches.envelopes import with_file_path
from hireledger.plans.batches.validation import validate_requests, get_raw_value
from hireledger.runtime.scratch import materialize
from hireledger.runtime.session import run_concurrently
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import HIRES, TABLES, Field, Table

RECOVERED_HIRES = "recovered_hires"
UNRECOVERED_HIRES = "unrecovered_hires"

_REJECT_COLUMNS = (
    "request_id",
    "row_index",
    "table_name",
    "received_at",
    "reasons",
    "row_data",
)


def reject_log(table: Table) -> str:
    return f"batch_rejects_{table.name}"


def rejected_row_data() -> Column:
    """Serialize a rejected element to JSON (null if accepted). Preserves numeric values, but may reorder keys."""
    return F.when(~F.col("accepted"), F.coalesce("exact_element", F.to_json("element")))


def log_rejects(change: Transaction, elements: DataFrame) -> DataFrame:
    """Append rejected elements and their `row_data` to the per-table reject logs, and return the written records."""

    def log_table_rejects(table: Table) -> DataFrame:
        rejects = elements.filter(
            (F.col("table_name") == table.name) & ~F.col("accepted")
        )
        return change.log(
            reject_log(table),
            with_file_path(rejects).select(*_REJECT_COLUMNS, "file_path"),
        )

    return union_all(
        run_concurrently(
            change.spark, *[partial(log_table_rejects, table) for table in TABLES]
        )
    )


def quarantine_rejects(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Log the rejects from raw requests without ingesting any rows, and return the written records."""
    rejects = (
        validate_requests(requests)
        .filter(~F.col("accepted"))
        .withColumn("row_data", rejected_row_data())
    )
    staged = materialize(rejects.select(*_REJECT_COLUMNS, "accepted"))
    return warehouse.write(lambda change: log_rejects(change, staged))


def repair_rejected_hires(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Recover the rejected hires whose only defects are extra keys, ids sent as digit strings or padded dates.

    Rows that are valid after repair are written to `recovered_hires`, ready to append, and returned. The rest stay
    quarantined in the `unrecovered_hires` log. The hires table is not modified.
    """
    fields = HIRES.value_fields
    repaired = (
        validate_requests(requests, HIRES)
        .filter(~F.col("accepted"))
        .withColumn("row_data", rejected_row_data())
        .select(
            *_REJECT_COLUMNS,
            *[_repair_field(field).alias(field.name) for field in fields],
        )
    )
    is_unrecoverable = (
        any_of(F.col(field.name).isNull() for field in fields)
        | has_invalid_value(fields)
        | is_orphan(fields)
    )

    def write_repair_results(change: Transaction) -> DataFrame:
        validated = materialize(
            join_parent_tables(repaired, fields, change).withColumn(
                "is_lost", is_unrecoverable
            )
        )
        change.log(
            UNRECOVERED_HIRES, validated.filter("is_lost").select(*_REJECT_COLUMNS)
        )
        recovered = validated.filter(~F.col("is_lost")).select(
            "request_id", "row_index", *HIRES.value_columns
        )
        return change.append(RECOVERED_HIRES, recovered)

    return warehouse.write(write_repair_results)


def _repair_field(field: Field) -> Column:
    """Return the field's repaired value, or null if it cannot be repaired."""
    value = F.col(field.name)
    if field.is_integer:
        text = json_values.as_string(get_raw_value(field))
        return F.coalesce(
            value, F.when(text.rlike(r"^\d{1,18}\z"), text.try_cast("long"))
        )
    if field.kind == "date_text":
        return F.when(parse_date_text(F.trim(value)).isNotNull(), F.trim(value))
    return value
