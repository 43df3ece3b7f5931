"""Read a landing folder as a stream and commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hireledger.runtime.filesystem import WATCH_OPTIONS, escape_glob
from hireledger.runtime.scratch import materialize, scratch_scope
from hireledger.sources.warehouse import Transaction, Warehouse


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, reading about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **WATCH_OPTIONS
    )
    return reader.parquet(escape_glob(folder))


def commit_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    *,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch in its own transaction.

    Spark replays the last batch if it stopped before checkpointing it. The batch id is committed atomically with
    the batch's writes, so a replay is detected and skipped.
    """
    spark = warehouse.spark
    checkpoint = f"_streams/{stream_name}"

    def process_batch_once(txn: Transaction, df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(warehouse.folder.read_text(f"{checkpoint}/metadata"))[
            "id"
        ]
        last_commit = txn.marks.get(checkpoint, {"query_id": query_id, "batch_no": -1})
        if last_commit["query_id"] != query_id:
            raise RuntimeError(
                f"{checkpoint} was reset; going on would apply its input a second time"
            )
        if batch_id > last_commit["batch_no"]:
            process_batch(txn, df)
            txn.merge_small_parts()
            txn.marks[checkpoint] = {"query_id": query_id, "batch_no": batch_id}

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Even a replayed batch must be evaluated once to update the state store. Reading it back in the
            # warehouse's session restores adaptive query execution, which is disabled in a stateful stream's session.
            materialized_df = materialize(batch_df, spark)
            warehouse.write(
                lambda txn: process_batch_once(txn, materialized_df, batch_id)
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    return writer.start(checkpointLocation=warehouse.folder.path(checkpoint))
