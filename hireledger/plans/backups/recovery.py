"""Disaster recovery: restore the latest valid snapshots, then replay the files and requests that arrived later."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.dates import timestamp_ntz_literal
from hireledger.operators.shaping import union_all
from hireledger.plans.backups.restore import SnapshotCandidate, replace_as_of
from hireledger.plans.batches import ingest, rejects
from hireledger.plans.csv_loads import loader
from hireledger.plans.csv_loads.records import CsvLoad
from hireledger.runtime.scratch import materialize
from hireledger.runtime.session import run_concurrently
from hireledger.sources.csv_files import CsvSource
from hireledger.sources.snapshots import Snapshots
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import DIMENSIONS, HIRES, KEY, TABLES, Table


@dataclass(frozen=True)
class RecoveryResult:
    """The snapshots evaluated during recovery and the outcome of each replayed file and request.

    `rows` holds each rebuilt table with two lineage columns: `source` (snapshot, csv or api) and `unit_id`, the id of
    the originating snapshot, file or request. All fields except `candidates` are None if nothing could be restored.
    """

    candidates: list[SnapshotCandidate]
    file_outcomes: DataFrame | None = None
    request_outcomes: DataFrame | None = None
    rows: Mapping[str, DataFrame] | None = None


def recover(
    warehouse: Warehouse,
    snapshots: Snapshots,
    as_of: datetime,
    source: CsvSource,
    requests_df: DataFrame,
) -> RecoveryResult:
    """Run a point-in-time restore (see `restore_point_in_time`) and replay later inputs in a single commit.

    First, each table replays the files uploaded after its own snapshot, parent tables first. Then the requests
    received after the latest of the three snapshots are replayed. New ids continue from the restored ids. Existing
    log entries for these files and requests are replaced, so rerunning a recovery duplicates no rows or log entries.
    """

    def restore_and_replay(txn: Transaction) -> RecoveryResult:
        candidates = replace_as_of(txn, snapshots, as_of)
        chosen_snapshots = {
            candidate.table_name: candidate
            for candidate in candidates
            if candidate.chosen
        }
        if len(chosen_snapshots) < len(TABLES):
            return RecoveryResult(candidates)
        restored_dfs = {name: txn[name] for name in chosen_snapshots}
        snapshot_times = {
            name: candidate.taken_at for name, candidate in chosen_snapshots.items()
        }
        load_results = _replay_files(txn, source, snapshot_times)
        ingest_result = _replay_requests(
            txn,
            requests_df.filter(
                F.col("received_at")
                > timestamp_ntz_literal(max(snapshot_times.values()))
            ),
        )

        def build_lineage(table: Table) -> DataFrame:
            backup_id = F.lit(chosen_snapshots[table.name].backup_id).cast("long")
            source_dfs = [
                _with_lineage("snapshot", backup_id, restored_dfs[table.name], table),
                _with_lineage(
                    "csv", F.col("file_id"), load_results[table.name].rows, table
                ),
                _with_lineage(
                    "api", F.col("request_id"), ingest_result.rows[table.name], table
                ),
            ]
            return union_all(source_dfs)

        file_outcomes_df = union_all(
            result.outcomes.withColumn("table_name", F.lit(name))
            for name, result in load_results.items()
        )
        return RecoveryResult(
            candidates,
            file_outcomes_df,
            ingest_result.outcomes,
            {table.name: build_lineage(table) for table in TABLES},
        )

    return warehouse.write(restore_and_replay)


def _replay_files(
    txn: Transaction, source: CsvSource, snapshot_times: Mapping[str, datetime]
) -> dict[str, loader.Loaded]:
    load_configs = {table: CsvLoad.into(table.name) for table in TABLES}

    def find_files_to_replay(table: Table) -> DataFrame:
        new_uploads_df = source.upload_times().filter(
            F.col("uploaded_at") > timestamp_ntz_literal(snapshot_times[table.name])
        )
        return materialize(
            source.files_named(load_configs[table].file_name).join(
                new_uploads_df, "file_id", "left_semi"
            )
        )

    files_by_table = {table: find_files_to_replay(table) for table in TABLES}
    parsed = source.parsed(
        max(len(table.columns) for table in TABLES), *files_by_table.values()
    )

    def replay_table(table: Table) -> loader.Loaded:
        for log_name in (loader.file_log(table), loader.reject_log(table)):
            _delete_log_entries(txn, log_name, files_by_table[table].select("file_id"))
        last_restored_id = txn.last_id(table.name)
        result = loader.append_files(
            txn, parsed, load_configs[table], files_by_table[table]
        )
        if inserted_count := result.totals.rows_inserted:
            # The insert count gives a lower bound on the max id, so the scan can skip lower ids.
            # The actual max can be higher if a file is listed twice.
            max_id = (
                result.rows.filter(F.col(KEY) >= last_restored_id + inserted_count)
                .agg(F.max(KEY))
                .first()[0]
            )
            if max_id is not None:
                txn.note_last_id(table.name, max_id)
        return result

    dimension_results = run_concurrently(
        txn.spark, *[partial(replay_table, table) for table in DIMENSIONS]
    )
    return {
        table.name: result
        for table, result in zip(TABLES, [*dimension_results, replay_table(HIRES)])
    }


def _replay_requests(txn: Transaction, requests_df: DataFrame) -> ingest.IngestResult:
    for log_name in (ingest.REQUEST_LOG, *map(rejects.reject_log, TABLES)):
        _delete_log_entries(txn, log_name, requests_df.select("request_id"))
    return ingest.append_requests(
        txn, ingest.get_unprocessed_elements(txn, requests_df)
    )


def _delete_log_entries(txn: Transaction, log_name: str, ids_df: DataFrame) -> None:
    """Delete the log entries for the given file or request ids, since the restore rolled back their writes."""
    if log_name in txn:
        log_df = txn[log_name]
        txn.replace(
            log_name,
            log_df.join(ids_df.distinct(), ids_df.columns, "left_anti").select(
                log_df.columns
            ),
        )


def _with_lineage(
    source: str, unit_id: Column, df: DataFrame, table: Table
) -> DataFrame:
    return df.select(
        *table.columns, F.lit(source).alias("source"), unit_id.alias("unit_id")
    )
