"""Exactly-once ingestion of request files from an inbox, with receipts that senders look up by file path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.plans.batches.ingest import append_requests, get_unprocessed_elements
from hireledger.runtime.literals import create_local_df
from hireledger.sources.request_files import read_request_files
from hireledger.sources.warehouse import Transaction, Version, Warehouse

RECEIPT_LOG = "request_receipts"

_PATH_ORDER = ("file_path",)
_RECEIPT_SCHEMA = (
    "request_id long, file_path string, run_no int, table_name string, status string, inserted long, rejected long,"
    " first_id long, last_id long, rejected_indexes string, answered_at timestamp"
)


def read_receipts(tables: Version) -> DataFrame:
    """Return all receipts written so far.

    `first_id` and `last_id` give the id range assigned to the file's rows, and `rejected_indexes` is a comma-separated
    list of the zero-based indexes of its rejected rows. Each is null if there are no such rows.
    """
    return tables.get(RECEIPT_LOG, _RECEIPT_SCHEMA)


def ingest_request_files(warehouse: Warehouse, inbox_dir: str) -> DataFrame:
    """Ingest the unprocessed files under `inbox_dir` in path order and return their receipts.

    Files are validated as in `ingest_requests`; refused and empty files also get a receipt. Rows, rejects and
    receipts commit atomically, so a rerun or restart never applies a file twice. Runs that process at least
    one file are numbered from 1.
    """

    def process_files(txn: Transaction) -> DataFrame:
        elements = get_unprocessed_elements(
            txn, read_request_files(txn.spark, inbox_dir, skip=read_receipts(txn))
        )
        if elements.isEmpty():
            return create_local_df(txn.spark, [], _RECEIPT_SCHEMA)
        outcomes = append_requests(txn, elements, _PATH_ORDER).outcomes
        txn.marks[RECEIPT_LOG] = txn.marks.get(RECEIPT_LOG, 0) + 1
        return txn.append(
            RECEIPT_LOG, _build_receipts(outcomes, elements, txn.marks[RECEIPT_LOG])
        )

    return warehouse.write(process_files)


def _build_receipts(outcomes: DataFrame, elements: DataFrame, run_no: int) -> DataFrame:
    # The collected list is bounded by the per-request row limit.
    rejected_indexes = F.array_join(
        F.sort_array(F.collect_list("row_index")), ","
    ).alias("rejected_indexes")
    rejects = (
        elements.filter(~F.col("accepted")).groupBy("request_id").agg(rejected_indexes)
    )
    return outcomes.join(rejects, "request_id", "left").select(
        "request_id",
        "file_path",
        F.lit(run_no).alias("run_no"),
        *("table_name", "status", "inserted", "rejected", "first_id"),
        (F.col("first_id") + F.col("inserted") - 1).alias("last_id"),
        "rejected_indexes",
        F.col("applied_at").alias("answered_at"),
    )
