"""Request outcomes, computed in parallel with the same result as applying the requests sequentially.

The only dependency between requests is that a hire may reference a department or job added by an earlier
request. Dimension rows get consecutive ids and have no dependencies of their own, so a running total gives
the ids that exist when each request is applied, and no sequential processing is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.conditions import any_of, case_when
from hireledger.operators.constraints import (
    is_orphan,
    is_too_long,
    violates_foreign_key,
    explode_violations,
    join_parent_tables,
)
from hireledger.operators.numbering import (
    materialize_range_partitions,
    with_partitioned_prefix_sums,
)
from hireledger.plans.batches.envelopes import (
    deduplicate_requests,
    parse_envelopes,
    request_key_columns,
)
from hireledger.plans.batches.rejects import rejected_row_data
from hireledger.plans.batches.validation import VALUE_FIELDS, validate_elements
from hireledger.runtime.scratch import checkpoint, materialize
from hireledger.tables import (
    DIMENSIONS,
    HIRES,
    KEY,
    TABLES,
    Field,
    Table,
    TableProvider,
)

ARRIVAL_ORDER = ("received_at", "request_id")


def prepare_ingest_elements(requests: DataFrame) -> DataFrame:
    """Validate deduplicated requests (batch or streaming), keeping typed values if accepted, else the raw element."""
    return validate_elements(parse_envelopes(requests)).select(
        *request_key_columns(requests),
        *("status", "table_name", "row_index", "accepted", "reasons"),
        *[
            F.when(F.col("accepted"), F.col(field.name)).alias(field.name)
            for field in VALUE_FIELDS
        ],
        rejected_row_data().alias("row_data"),
    )


def dry_run_requests(requests: DataFrame, tables: TableProvider) -> DataFrame:
    """Return the outcome each raw request would have if applied to `tables` in arrival order.

    `status` is the envelope error if there is one, `failed` if an accepted row violates a length or foreign key
    constraint, and otherwise `ok`. Of the rows `offered`, accepted rows count as `inserted` or `rolled_back` and
    the rest as `rejected`. Foreign keys may also reference ids added by earlier requests in the input.
    """
    request_stats = _sorted_request_stats(
        prepare_ingest_elements(deduplicate_requests(requests)), tables, ARRIVAL_ORDER
    )
    return _compute_outcomes(
        request_stats, _max_dimension_ids(tables), ARRIVAL_ORDER, cite_new_ids=True
    ).drop("_range")


def compute_outcomes_with_ids(
    elements: DataFrame,
    parent_tables: TableProvider,
    last_ids: Mapping[Table, int],
    order_by: Sequence[str],
    cite_new_ids: bool,
) -> DataFrame:
    """Compute outcomes as in `dry_run_requests` and allocate each request's `first_id`, continuing from `last_ids`.

    Hires may reference ids in `parent_tables` and, with `cite_new_ids`, ids added by requests earlier in `order_by`.
    """
    id_offsets = {
        table: F.lit(last_id).cast("long") for table, last_id in last_ids.items()
    }
    outcomes = _compute_outcomes(
        _sorted_request_stats(elements, parent_tables, order_by),
        id_offsets,
        order_by,
        cite_new_ids,
    )
    first_id = case_when(
        (
            F.col("table_name") == table.name,
            id_offsets[table] + F.col(f"{table.name}_before") + 1,
        )
        for table in TABLES
    )
    return _with_prior_row_counts(outcomes, TABLES, F.col("inserted"), order_by).select(
        *outcomes.drop("_range").columns,
        F.when(F.col("inserted") > 0, first_id).alias("first_id"),
    )


def find_constraint_violations(requests: DataFrame, tables: TableProvider) -> DataFrame:
    """Return the `problem` and `bad_value` for each value in an accepted row that makes its request fail."""
    elements = materialize(
        prepare_ingest_elements(deduplicate_requests(requests))
        .filter("accepted")
        .drop("reasons", "row_data")
    )
    request_stats = _sorted_request_stats(elements, tables, ARRIVAL_ORDER)
    new_ids = _with_new_id_ranges(
        request_stats, _max_dimension_ids(tables), ARRIVAL_ORDER
    ).select("request_id", "new_ids")
    violations = {}
    for field in VALUE_FIELDS:
        problem = F.when(is_too_long(field), "too_long")
        if field.parent:
            problem = F.when(
                violates_foreign_key(field) & ~_is_new_id(field, F.col(field.name)),
                "unknown_id",
            )
        violations[field.name] = {
            "problem": problem,
            "bad_value": F.col(field.name).cast("string"),
        }
    candidates = join_parent_tables(elements, VALUE_FIELDS, tables).filter(
        _any_field_too_long() | is_orphan(VALUE_FIELDS)
    )
    return explode_violations(
        candidates.join(new_ids, "request_id"), ["request_id", "row_index"], violations
    )


def _compute_outcomes(
    request_stats: DataFrame,
    last_ids: Mapping[Table, Column],
    order_by: Sequence[str],
    cite_new_ids: bool,
) -> DataFrame:
    """Derive each request's status and row counts from `_sorted_request_stats`, preserving its `_range`."""
    if cite_new_ids:
        request_stats = _with_new_id_ranges(request_stats, last_ids, order_by)
        has_orphans = any_of(
            ~_is_new_id(field, F.col(f"{bound}_unknown_{field.name}"))
            for field in HIRES.foreign_keys
            for bound in ("lowest", "highest")
        )
    else:
        has_orphans = any_of(
            F.col(f"lowest_unknown_{field.name}").isNotNull()
            for field in HIRES.foreign_keys
        )

    failed = F.col("too_long") | has_orphans
    return request_stats.select(
        *request_key_columns(request_stats),
        "table_name",
        F.when(failed, "failed").otherwise(F.col("status")).alias("status"),
        "offered",
        F.when(failed, 0).otherwise(F.col("accepted")).alias("inserted"),
        "rejected",
        F.when(failed, F.col("accepted")).otherwise(0).alias("rolled_back"),
        "_range",
    )


def _with_prior_row_counts(
    requests: DataFrame,
    tables: Sequence[Table],
    row_count: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add `<table>_before` to sorted requests: the sum of `row_count` over earlier requests for that table."""
    weights = {
        f"{table.name}_before": F.when(
            F.col("table_name") == table.name, row_count
        ).otherwise(0)
        for table in tables
    }
    return with_partitioned_prefix_sums(requests, order_by, weights)


def _sorted_request_stats(
    elements: DataFrame, tables: TableProvider, order_by: Sequence[str]
) -> DataFrame:
    # Checkpoint first so that computing the range partition bounds does not rerun the aggregation.
    return materialize_range_partitions(
        checkpoint(_aggregate_request_stats(elements, tables)), order_by
    )


def _aggregate_request_stats(elements: DataFrame, tables: TableProvider) -> DataFrame:
    """Return one row per request with its row counts and the min and max foreign key values missing from `tables`."""
    unknown_id_bounds = []
    for field in HIRES.foreign_keys:
        unknown_id = F.when(violates_foreign_key(field), F.col(field.name))
        unknown_id_bounds.append(
            F.min(unknown_id).alias(f"lowest_unknown_{field.name}")
        )
        unknown_id_bounds.append(
            F.max(unknown_id).alias(f"highest_unknown_{field.name}")
        )
    return (
        join_parent_tables(elements, VALUE_FIELDS, tables)
        .groupBy(*request_key_columns(elements), "table_name", "status")
        .agg(
            F.count("row_index").alias("offered"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.bool_or(_any_field_too_long()).alias("too_long"),
            *unknown_id_bounds,
        )
    )


def _max_dimension_ids(tables: TableProvider) -> dict[Table, Column]:
    return {
        table: tables[table.name].agg(F.coalesce(F.max(KEY), F.lit(0))).scalar()
        for table in DIMENSIONS
    }


def _with_new_id_ranges(
    request_stats: DataFrame, last_ids: Mapping[Table, Column], order_by: Sequence[str]
) -> DataFrame:
    """Add `new_ids`: the `first` and `last` id that earlier requests added to each dimension."""
    inserted_count = F.when(F.col("too_long"), 0).otherwise(F.col("accepted"))
    id_ranges = []
    for table in DIMENSIONS:
        last_id = last_ids[table]
        id_range = F.struct(
            (last_id + 1).alias("first"),
            (last_id + F.col(f"{table.name}_before")).alias("last"),
        )
        id_ranges.append(id_range.alias(table.name))
    return _with_prior_row_counts(
        request_stats, DIMENSIONS, inserted_count, order_by
    ).withColumn("new_ids", F.struct(*id_ranges))


def _is_new_id(field: Field, referenced_id: Column) -> Column:
    id_range = F.col("new_ids")[field.parent]
    return referenced_id.between(id_range["first"], id_range["last"])


def _any_field_too_long() -> Column:
    return any_of(is_too_long(field) for field in VALUE_FIELDS)
