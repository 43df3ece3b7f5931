"""Batch ingestion: append valid rows to the warehouse tables, atomically per request."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.lookups import filter_by_keys
from hireledger.operators.numbering import assign_ids
from hireledger.plans.batches.envelopes import deduplicate_requests, with_file_path
from hireledger.plans.batches.outcomes import (
    ARRIVAL_ORDER,
    prepare_ingest_elements,
    compute_outcomes_with_ids,
)
from hireledger.plans.batches.rejects import log_rejects
from hireledger.runtime.scratch import materialize
from hireledger.runtime.session import run_concurrently
from hireledger.sources.warehouse import Transaction, Version, Warehouse
from hireledger.tables import TABLES, Table, TableProvider

REQUEST_LOG = "request_outcomes"


@dataclass(frozen=True)
class IngestResult:
    """Ingestion output: one outcome per request, and each table's new rows with `request_id` and `row_index`."""

    outcomes: DataFrame
    rows: Mapping[str, DataFrame]


def ingest_requests(warehouse: Warehouse, requests: DataFrame) -> IngestResult:
    """Apply each raw request atomically, ordered by `received_at` and `request_id`, in a single commit.

    Accepted rows are appended with consecutive ids and rejected rows go to the per-table reject logs. Each
    request's outcome goes to the `request_outcomes` table, with its `file_path` if `requests` has one. Request
    ids that already have an outcome are skipped, so the job is idempotent.
    """
    return warehouse.write(
        lambda txn: append_requests(txn, get_unprocessed_elements(txn, requests))
    )


def get_unprocessed_elements(tables: Version, requests: DataFrame) -> DataFrame:
    """Materialize `prepare_ingest_elements` for the deduplicated requests that have no outcome yet.

    Duplicates are combined before the shuffle, so a heavily redelivered request causes no skew. Only ids are read
    from the log. Output is partitioned by table and `accepted`, so each append and reject log reads only its own files.
    """
    unprocessed = deduplicate_requests(requests)
    if REQUEST_LOG in tables:
        processed_ids = filter_by_keys(
            tables[REQUEST_LOG].select("request_id"), requests, "request_id"
        )
        unprocessed = unprocessed.join(processed_ids, "request_id", "left_anti")
    return materialize(
        prepare_ingest_elements(unprocessed), partition_by=("table_name", "accepted")
    )


def append_requests(
    txn: Transaction,
    elements: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    citable: TableProvider | None = None,
) -> IngestResult:
    """Write the rows, rejects and outcomes of materialized `elements`. Each request's row ids start at its `first_id`.

    Foreign keys are checked only against `citable` if given, otherwise against stored rows and earlier requests' rows.
    """
    last_ids = dict(
        zip(
            TABLES,
            run_concurrently(
                txn.spark, *[partial(txn.last_id, table.name) for table in TABLES]
            ),
        )
    )
    outcomes = compute_outcomes_with_ids(
        elements, citable or txn, last_ids, order_by, cite_new_ids=citable is None
    )
    logged_outcomes = txn.append(
        REQUEST_LOG,
        with_file_path(outcomes).withColumn("applied_at", F.current_timestamp()),
    )

    def append_rows(table: Table) -> DataFrame:
        is_target_table = F.col("table_name") == table.name
        id_blocks = logged_outcomes.filter(
            is_target_table & F.col("first_id").isNotNull()
        )
        rows = assign_ids(
            elements.filter(is_target_table & F.col("accepted")),
            id_blocks,
            ["request_id"],
            "row_index",
        )
        return txn.append(
            table.name, rows.select(*table.columns, "request_id", "row_index")
        )

    *appended_dfs, _ = run_concurrently(
        txn.spark,
        *[partial(append_rows, table) for table in TABLES],
        partial(log_rejects, txn, elements),
    )
    return IngestResult(
        logged_outcomes, {table.name: df for table, df in zip(TABLES, appended_dfs)}
    )
