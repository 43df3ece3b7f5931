"""Command-line interface for routine jobs: `python -m hireledger <command> --help`.

Each command prints its result as JSON lines and exits with status 1 if a file, request, backup or restore fails.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hireledger.plans.backups.backup import backup_tables
from hireledger.plans.backups.restore import restore_point_in_time, restore_table
from hireledger.plans.batches.ingest import ingest_requests
from hireledger.plans.csv_loads.loader import Loaded, load_csv
from hireledger.plans.csv_loads.migration import migrate
from hireledger.plans.csv_loads.records import CsvLoad
from hireledger.plans.reports.named import run_report, load_stored_reports
from hireledger.runtime.session import build_session
from hireledger.sources.csv_files import CsvFolder
from hireledger.sources.json_records import write_json_records
from hireledger.sources.request_files import read_request_files, stream_request_files
from hireledger.sources.snapshots import AvroSnapshots
from hireledger.sources.warehouse import Warehouse
from hireledger.streaming.intake import ingest_request_stream, load_csv_stream
from hireledger.tables import TABLES


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hireledger").setLevel(logging.INFO)
    try:
        succeeded = args.run(Warehouse(spark or build_session(), args.warehouse), args)
    except ValueError as error:
        parser.error(str(error))
    return 0 if succeeded else 1


def _run_migrate(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load departments, jobs and hires from a folder of CSV files."""
    return _print_load_results(
        migrate(warehouse, CsvFolder(warehouse.spark, args.folder))
    )


def _run_load_csv(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Append the matching CSV files in a folder to one table."""
    load = CsvLoad.into(
        args.table, args.file_name, args.file_columns, args.insert_columns
    )
    read_options = {"multi_line": args.multi_line, "part_folders": args.part_folders}
    if args.watch:
        load_csv_stream(
            args.folder, warehouse, load, interval=args.watch, **read_options
        ).awaitTermination()
        return True
    source = CsvFolder(warehouse.spark, args.folder, **read_options)
    return _print_load_results({load: load_csv(warehouse, source, load)})


def _run_ingest(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Ingest a folder of JSON batch requests, one per file."""
    if args.watch:
        requests = stream_request_files(warehouse.spark, args.folder)
        ingest_request_stream(
            requests, warehouse, cite_new_ids=True, interval=args.watch
        ).awaitTermination()
        return True
    outcomes = ingest_requests(
        warehouse, read_request_files(warehouse.spark, args.folder)
    ).outcomes
    aggregations = [
        F.count("*").alias("requests"),
        *[F.sum(name).alias(name) for name in ("inserted", "rejected")],
    ]
    status_totals = outcomes.groupBy("status").agg(*aggregations).collect()
    for totals in sorted(status_totals):
        _print_json(**totals.asDict())
    return all(totals.status == "ok" for totals in status_totals)


def _run_backup(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Back up all three tables to Avro snapshots in a folder."""
    outcomes = backup_tables(warehouse.spark, warehouse.current(), args.folder)
    for outcome in outcomes:
        _print_json(**asdict(outcome))
    return all(outcome.status != "failed" for outcome in outcomes)


def _run_restore(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Overwrite one table with an Avro snapshot."""
    outcome = restore_table(warehouse, args.table, args.snapshot, args.renumber)
    _print_json(
        status=outcome.status, inserted=outcome.inserted, audit=outcome.audit.asDict()
    )
    return outcome.status != "refused"


def _run_restore_as_of(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Restore all three tables from the latest valid snapshots in a folder as of a given time."""
    candidates = restore_point_in_time(
        warehouse, AvroSnapshots(warehouse.spark, args.folder), args.time
    )
    for candidate in candidates:
        _print_json(
            file_path=candidate.file_path,
            chosen=candidate.chosen,
            audit=candidate.audit.asDict(),
        )
    return sum(candidate.chosen for candidate in candidates) == len(TABLES)


def _run_report(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a stored report for one year and write it to a new folder as JSON records."""
    report = run_report(
        warehouse.current(),
        args.name,
        args.year,
        load_stored_reports(*args.sql_folders),
    )
    write_json_records(report, args.folder)
    _print_json(report=args.name, year=args.year, folder=args.folder)
    return True


def _print_load_results(results: dict[CsvLoad, Loaded]) -> bool:
    for load, result in results.items():
        _print_json(table_name=load.table.name, **result.totals.asDict())
    return not any(result.totals.files_failed for result in results.values())


def _print_json(**fields: object) -> None:
    print(json.dumps(fields, ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hireledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Warehouse, argparse.Namespace], bool]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.set_defaults(run=handler)
        return subparser

    watch_options = {
        "metavar": "INTERVAL",
        "help": "keep running and take each new file once, for example every '1 minute'",
    }

    add_command("migrate", _run_migrate).add_argument("folder")

    load = add_command("load-csv", _run_load_csv)
    load.add_argument("folder")
    load.add_argument("table")
    load.add_argument(
        "--file-name",
        help="text that a file's path must contain (default: <table>.csv)",
    )
    load.add_argument(
        "--file-columns",
        nargs="+",
        help="the fields of a line (default: the table's columns)",
    )
    load.add_argument(
        "--insert-columns",
        nargs="+",
        help="the fields to store; list id to keep the source ids",
    )
    load.add_argument(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )
    load.add_argument(
        "--part-folders",
        action="store_true",
        help="read a folder of part-<n> files as one file",
    )
    load.add_argument("--watch", **watch_options)

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument("folder")
    ingest.add_argument("--watch", **watch_options)

    add_command("backup", _run_backup).add_argument("folder")

    restore = add_command("restore", _run_restore)
    restore.add_argument("table")
    restore.add_argument("snapshot")
    restore.add_argument(
        "--renumber", action="store_true", help="give the rows new ids from 1"
    )

    restore_as_of = add_command("restore-as-of", _run_restore_as_of)
    restore_as_of.add_argument("folder")
    restore_as_of.add_argument(
        "time",
        type=datetime.fromisoformat,
        help="ISO time, in UTC unless it has an offset",
    )

    report = add_command("report", _run_report)
    report.add_argument("name")
    report.add_argument("year", type=int)
    report.add_argument("folder")
    report.add_argument(
        "--sql-folders",
        nargs="+",
        default=[],
        help="local folders with further stored reports",
    )
    return parser
