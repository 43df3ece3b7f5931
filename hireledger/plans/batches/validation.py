"""Validation of request elements against the target table's schema, reporting all rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions import json_values
from hireledger.functions.conditions import any_of, case_when
from hireledger.functions.dates import parse_date_text
from hireledger.operators.shaping import with_column_once
from hireledger.plans.batches.envelopes import deduplicate_requests, parse_envelopes
from hireledger.tables import TABLES, Field, Table

VALUE_FIELDS = tuple(field for table in TABLES for field in table.value_fields)


def explode_elements(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into one row per `element`, with a zero-based `row_index` and, for objects, `fields`.

    A request with an invalid envelope keeps one row with a null `row_index`, so a single pass covers every request.
    """
    elements = envelopes.select(
        "*", F.posexplode_outer("rows").alias("row_index", "element")
    ).drop("rows")
    elements = elements.withColumn(
        "exact_element", F.get("exact_rows", "row_index")
    ).drop("exact_rows")
    return with_column_once(
        elements, "fields", json_values.object_fields(F.col("element"))
    )


def validate_elements(envelopes: DataFrame) -> DataFrame:
    """Explode and validate the elements of all three tables in one pass over a batch or streaming DataFrame.

    Adds a `reasons` array, `accepted` (true if there are no reasons), and a column for each field of any table,
    which is null unless the value has the expected type. No types are coerced. Length and foreign key constraints
    are not checked here: violations fail the whole request when it is applied.
    """
    typed = explode_elements(envelopes).withColumns(
        {field.name: get_typed_value(field) for field in VALUE_FIELDS}
    )
    reasons = case_when(
        [
            (
                F.col("row_index").isNotNull() & F.col("fields").isNull(),
                F.array(F.lit("not_object")),
            ),
            *[
                (F.col("table_name") == table.name, _build_rejection_reasons(table))
                for table in TABLES
            ],
        ]
    )
    return with_column_once(typed, "reasons", reasons).withColumn(
        "accepted", F.array_size("reasons") == 0
    )


def validate_requests(requests: DataFrame, *tables: Table) -> DataFrame:
    """Validate the elements of requests that have a valid envelope and target one of `tables` (default: all)."""
    envelopes = parse_envelopes(deduplicate_requests(requests))
    return validate_elements(
        envelopes.filter(
            F.col("table_name").isin([table.name for table in tables or TABLES])
        )
    )


def get_raw_value(field: Field) -> Column:
    """Return the element's value for `field` as a variant, or null if the key is absent."""
    return F.try_element_at("fields", F.lit(field.name))


def get_typed_value(field: Field) -> Column:
    return (json_values.as_integer if field.is_integer else json_values.as_string)(
        get_raw_value(field)
    )


def format_reasons() -> Column:
    """Join the rejection reasons with semicolons, or return null if there are none."""
    return F.when(F.array_size("reasons") > 0, F.array_join("reasons", ";"))


def _build_rejection_reasons(table: Table) -> Column:
    """Build the reasons array: missing keys, unexpected keys, then type and format errors in column order."""
    checks = []
    for field in table.value_fields:
        checks.append((field, "wrong_type", F.col(field.name).isNull()))
        if field.kind == "date_text":
            checks.append((field, "bad_format", parse_date_text(field.name).isNull()))

    expected_keys = F.lit(table.value_columns)
    actual_keys = F.map_keys("fields")
    reasons = F.array(
        _format_key_error("missing_keys", F.array_except(expected_keys, actual_keys)),
        _format_key_error(
            "unexpected_keys", F.array_except(actual_keys, expected_keys)
        ),
        *[
            F.when(get_raw_value(field).isNotNull() & failed, f"{code}:{field.name}")
            for field, code, failed in checks
        ],
    )
    # Fast path: most elements are valid, and this check is much cheaper than comparing key sets.
    is_valid = (F.size("fields") == len(table.value_fields)) & ~any_of(
        failed for _, _, failed in checks
    )
    return F.when(is_valid, F.array()).otherwise(F.array_compact(reasons))


def _format_key_error(code: str, keys: Column) -> Column:
    return F.when(
        F.array_size(keys) > 0,
        F.concat(F.lit(f"{code}:"), F.array_join(F.sort_array(keys), ",")),
    )
