"""Streaming ingestion of requests and CSV files into the stored tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireledger.plans.batches.ingest import append_requests, get_unprocessed_elements
from hireledger.plans.csv_loads.loader import append_files, loaded_files
from hireledger.plans.csv_loads.records import CsvLoad
from hireledger.runtime.filesystem import Folder
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.scratch import materialize, scratch_scope
from hireledger.sources.csv_files import CsvFolder, stream_file_arrivals
from hireledger.sources.warehouse import Transaction, Version, Warehouse
from hireledger.streaming.commits import commit_each_batch

_HIDDEN_PATH_PATTERN = r"(^|/)[_.]"


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `request_id`, no matter how late duplicates arrive. The state store holds only ids.

    The first pass is salted by input partition to limit skew when one request has many duplicates.
    """
    salted_df = requests_df.withColumn("salt", F.spark_partition_id()).dropDuplicates(
        ["request_id", "salt"]
    )
    return salted_df.drop("salt").dropDuplicates(["request_id"])


def ingest_request_stream(
    requests_df: DataFrame,
    warehouse: Warehouse,
    *,
    cite_new_ids: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Process each incoming request exactly once, writing rows, rejects and outcomes as `ingest_requests` does.

    Hires may reference only the departments and jobs that existed when the stream first ran, so outcomes do not
    depend on arrival order. `cite_new_ids` drops that guarantee and allows references to any id stored so far.
    """

    def ingest_batch(txn: Transaction, batch_df: DataFrame) -> None:
        first_version = txn.marks.setdefault("request_stream_first_version", txn.number)
        reference_tables = None if cite_new_ids else warehouse.version(first_version)
        append_requests(
            txn, get_unprocessed_elements(txn, batch_df), citable=reference_tables
        )

    return commit_each_batch(
        requests_df, warehouse, "requests", ingest_batch, interval=interval
    )


def load_csv_stream(
    folder: str,
    warehouse: Warehouse,
    load: CsvLoad,
    *,
    interval: str | None = None,
    **csv_options: bool,
) -> StreamingQuery:
    """Load each matching file that arrives under `folder` exactly once, as `load_csv` does.

    `csv_options` are passed to `CsvFolder`. Spark's file source ignores hidden paths (any segment starting with
    `_` or `.`), so those are listed separately at startup and on every micro-batch.
    """
    spark = warehouse.spark
    watched_folder = Folder(warehouse.spark, folder)
    is_hidden = F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)

    def find_new_hidden_files(source: CsvFolder, version: Version) -> DataFrame:
        files_df = source.files_named(load.file_name).filter(is_hidden)
        return files_df.join(loaded_files(version, load.table), "file_id", "left_anti")

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        source = CsvFolder(spark, folder, **csv_options)
        new_file_ids_df = batch_df.select(source.id_of(F.col("uri")).alias("file_id"))
        files_df = (
            source.files_named(load.file_name)
            .filter(~is_hidden)
            .join(new_file_ids_df, "file_id", "left_semi")
        )
        files_df = materialize(files_df.union(find_new_hidden_files(source, txn)))
        if not files_df.isEmpty():
            append_files(txn, source, load, files_df)

    if not find_new_hidden_files(
        CsvFolder(spark, folder, **csv_options), warehouse.current()
    ).isEmpty():
        with scratch_scope(spark):
            warehouse.write(
                lambda txn: load_batch(txn, create_local_df(spark, [], "uri string"))
            )
    name = f"csv_{load.table.name}_{hashlib.sha256(f'{watched_folder.root} {load.file_name}'.encode()).hexdigest()[:16]}"
    return commit_each_batch(
        stream_file_arrivals(spark, watched_folder),
        warehouse,
        name,
        load_batch,
        interval=interval,
    )
