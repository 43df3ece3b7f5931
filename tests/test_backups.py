import json
import re
from datetime import datetime, timezone

import pytest

from hireledger import DEPARTMENTS, HIRES, JOBS, TABLES, Dataset, Warehouse
from hireledger.plans.backups import duckdb_sql, queries, restore
from hireledger.plans.backups.audit import audit_snapshots
from hireledger.plans.backups.backup import backup_changes, backup_tables, export_table
from hireledger.plans.backups.history import conform_snapshots, build_row_history
from hireledger.runtime.literals import create_local_df
from hireledger.sources.avro import AVRO_FORMAT
from hireledger.sources.snapshots import AvroSnapshots, snapshot_path
from tests.support import (
    assert_matches_sql,
    make_hires_df,
    rows,
    sorted_rows,
    store_hires,
)

HIRE_ROWS = [
    (1, " Zoë 🌱 ", "junk", 1, 1),
    (5, "", None, None, 2),
    (2**40, None, "2021-01-15", 5, None),
]


def day(day_of_month):
    return datetime(2024, 1, day_of_month, 2, 0, 5)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "backups")


@pytest.fixture
def save(spark, folder):
    """Provide a function that writes arbitrary records as a table's snapshot for a given day and returns its path."""

    def write_snapshot(table, day_of_month, records, schema=None):
        path = f"{folder}/{snapshot_path(table.name, day(day_of_month))}"
        create_local_df(spark, records, schema or table.schema).write.format(
            AVRO_FORMAT
        ).save(path)
        return path

    return write_snapshot


def test_backup_and_restore_round_trip(spark, warehouse, folder, tmp_path):
    original_tables = store_hires(warehouse, HIRE_ROWS)
    results = backup_tables(spark, original_tables, folder, day(7))
    assert [(result.status, result.rows) for result in results] == [
        ("written", 5),
        ("written", 2),
        ("written", 3),
    ]
    assert results[1].path == "migration_tables/jobs/jobs_2024_01_07_02_00_05.avro"

    target_warehouse = Warehouse(spark, str(tmp_path / "copy"))
    for result in [*results, results[0]]:
        assert (
            restore.restore_table(
                target_warehouse, result.table_name, f"{folder}/{result.path}"
            ).inserted
            == result.rows
        )
    for table in TABLES:
        assert sorted_rows(target_warehouse.current()[table.name]) == sorted_rows(
            original_tables[table.name]
        )


def test_snapshots_use_declared_avro_schema(spark, folder, tmp_path):
    result = export_table(make_hires_df(spark, HIRE_ROWS), HIRES, folder)
    header = (
        next((tmp_path / "backups" / result.path).glob("part-*"))
        .read_bytes()
        .decode("latin-1")
    )
    schema, _ = json.JSONDecoder().raw_decode(header, header.index('{"type"'))
    assert (schema["name"], schema["namespace"]) == (
        "HiredEmployee",
        "migration_tables",
    )
    assert [field["type"] for field in schema["fields"]] == [
        "long",
        *[["null", "string"]] * 2,
        *[["null", "long"]] * 2,
    ]


def test_backup_query_returns_all_stored_rows(spark, data_dir):
    backup_df = queries.backup_tables(spark, data_dir)
    assert_matches_sql(
        backup_df.drop("snapshot_path"), data_dir, duckdb_sql.BACKED_UP_ROWS
    )
    for name, path in set(rows(backup_df, "table_name", "snapshot_path")):
        assert re.fullmatch(
            rf"migration_tables/{name}/{name}_\d{{4}}(_\d\d){{5}}\.avro", path
        )


def test_empty_or_failed_table_writes_no_snapshot_and_does_not_block_others(
    spark, folder
):
    tables = {
        DEPARTMENTS.name: create_local_df(spark, [(1, None)], DEPARTMENTS.schema),
        JOBS.name: create_local_df(spark, [], JOBS.schema),
        HIRES.name: make_hires_df(spark, HIRE_ROWS),
    }
    assert [result.status for result in backup_tables(spark, tables, folder)] == [
        "failed",
        "skipped",
        "written",
    ]
    assert rows(AvroSnapshots(spark, folder).catalog, "table_name") == [(HIRES.name,)]


def test_export_overwrites_only_snapshot_with_same_name(spark, folder):
    for day_of_month, records in [(1, HIRE_ROWS), (2, HIRE_ROWS), (2, HIRE_ROWS[:1])]:
        export_table(make_hires_df(spark, records), HIRES, folder, day(day_of_month))
    row_counts_df = (
        conform_snapshots(AvroSnapshots(spark, folder), HIRES)
        .groupBy("taken_at")
        .count()
    )
    assert sorted_rows(row_counts_df) == [(day(1), 3), (day(2), 1)]


def test_generic_export_converts_column_types_and_rejects_invalid_utf8(spark, folder):
    schema = "Payload binary, Seen timestamp, Noted timestamp_ntz"
    valid_row = (
        "é�".encode(),
        datetime(2021, 1, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59),
    )
    result = export_table(
        create_local_df(spark, [valid_row, (None, None, None)], schema), "notes", folder
    )
    backup_df = spark.read.format(AVRO_FORMAT).load(f"{folder}/{result.path}")
    assert backup_df.columns == ["payload", "seen", "noted"]
    assert sorted_rows(backup_df) == [(None, None, None), ("é�", 1609459200000, -1000)]

    # Synthetic invalid UTF-8: a truncated sequence and an encoded surrogate.
    for payload in (b"\xc3", b"\xed\xa0\x80"):
        result = export_table(
            create_local_df(spark, [valid_row, (payload, None, None)], schema),
            "notes",
            folder,
        )
        assert (result.status, result.path) == ("failed", None)


def test_restores_single_file_with_older_schema_and_reassigns_ids(
    spark, warehouse, tmp_path
):
    records = [(2, "b", 9), (1, "a", None), (2, "c", 9)]
    create_local_df(spark, records, "job_id int, badge string, id int").coalesce(
        1
    ).write.save(f"{tmp_path}/old", AVRO_FORMAT)
    result = restore.restore_table(
        warehouse, HIRES.name, str(next(tmp_path.glob("old/part-*"))), renumber=True
    )
    assert (result.status, result.inserted) == ("restored", 3)
    restored_rows = sorted_rows(warehouse.current()[HIRES.name], "id", "name", "job_id")
    assert restored_rows == [(1, None, 2), (2, None, 1), (3, None, 2)]


@pytest.mark.parametrize(
    ("table", "records", "status", "defect"),
    [
        (HIRES, [], "skipped", None),
        (HIRES, [(1, "a", None, 99, 1), (2, "b", None, 1, 1)], "refused", "orphans"),
        (HIRES, [(1, "a", "x" * 101, 1, 1)], "refused", "bad_values"),
        (HIRES, [(None, "a", None, 1, 1)], "refused", "bad_keys"),
        (JOBS, [(1, "Analyst")], "refused", "orphans"),
        (JOBS, [(1, "Analyst"), (2, None)], "refused", "bad_values"),
    ],
)
def test_invalid_snapshot_leaves_warehouse_unchanged(
    warehouse, save, table, records, status, defect
):
    initial_version = store_hires(warehouse, HIRE_ROWS)
    result = restore.restore_table(warehouse, table.name, save(table, 1, records))
    assert (result.status, result.inserted, warehouse.current().number) == (
        status,
        0,
        initial_version.number,
    )
    assert defect is None or result.audit[defect] == 1


def test_restore_rejects_unknown_table(empty_warehouse):
    with pytest.raises(ValueError, match="unknown table"):
        restore.restore_table(empty_warehouse, "staff", "anywhere")


def test_point_in_time_restore_skips_invalid_snapshots_and_is_atomic(
    spark, warehouse, save, folder
):
    save(DEPARTMENTS, 1, [(1, "Old")])
    save(DEPARTMENTS, 2, [(1, "Twice"), (1, "Twice"), (2, "New")])
    save(JOBS, 1, [(1, "Fitter")])
    save(JOBS, 4, [(1, "Too Late")])
    save(HIRES, 2, [(7, "Fits", None, 1, 1)])
    save(HIRES, 3, [(7, "Needs New", None, 2, 1)])
    snapshots = AvroSnapshots(spark, folder)
    initial_version = warehouse.current()
    status_counts_df = (
        audit_snapshots(snapshots, initial_version).groupBy("status").count()
    )
    assert sorted_rows(status_counts_df) == [("refused", 1), ("restorable", 5)]

    restore.restore_point_in_time(warehouse, snapshots, day(1))
    assert warehouse.current().number == initial_version.number

    candidates = restore.restore_point_in_time(warehouse, snapshots, day(3))
    assert [candidate.chosen for candidate in candidates] == [
        False,
        True,
        True,
        False,
        True,
    ]
    restored_rows = [
        rows(warehouse.current()[table.name], "id", table.name_column)
        for table in TABLES
    ]
    assert restored_rows == [[(1, "Old")], [(1, "Fitter")], [(7, "Fits")]]


def test_differential_backup_restores_with_its_base_snapshot(
    spark, warehouse, save, folder
):
    tables = store_hires(warehouse, HIRE_ROWS)

    def back_up_and_restore(day_of_month):
        changes_df, result = backup_changes(
            tables, AvroSnapshots(spark, folder), HIRES, folder, day(day_of_month)
        )
        warehouse.write(lambda txn: txn.replace(HIRES.name, make_hires_df(spark, [])))
        restore.restore_changes(warehouse, HIRES.name, folder, result.path)
        assert sorted_rows(warehouse.current()[HIRES.name]) == HIRE_ROWS
        return [
            change_type for _, change_type in sorted_rows(changes_df, "id", "change")
        ]

    assert back_up_and_restore(1) == ["insert"] * 3
    save(
        HIRES,
        2,
        [
            (1, "Superseded", None, 1, 1),
            HIRE_ROWS[0],
            (3, "Left", None, 1, 1),
            (5, None, None, None, 2),
        ],
    )
    assert back_up_and_restore(3) == ["delete", "update", "insert"]
    save(HIRES, 4, HIRE_ROWS)
    assert (
        backup_changes(tables, AvroSnapshots(spark, folder), HIRES, folder)[1].status
        == "skipped"
    )


def test_snapshot_merge_keeps_newer_hires_and_quarantines_invalid_records(
    spark, warehouse, save, folder
):
    store_hires(warehouse, HIRE_ROWS)
    invalid_rows = [(1, "Orphan", None, 99, 1), (None, "No Id", None, 1, 1)]
    save(HIRES, 1, [(1, None, None, 1, 1), *invalid_rows, (3, "Back", None, 1, 1)])
    merged_df = restore.merge_newest_snapshot(
        warehouse, AvroSnapshots(spark, folder), HIRES
    )
    actions = sorted_rows(merged_df, "id", "action")
    assert actions == [
        (1, "reverted"),
        (3, "recovered"),
        (5, "unchanged"),
        (2**40, "unchanged"),
    ]
    assert sorted_rows(
        warehouse.current()[restore.quarantine_log_name(HIRES)], "name"
    ) == [("No Id",), ("Orphan",)]


def test_history_closes_version_for_missing_row_but_ignores_empty_snapshot(
    spark, save, folder
):
    ana = (1, "Ana", None, None, None)
    bo = (2, "Bo", None, None, None)
    for day_of_month, records in enumerate(
        [[ana, bo], [], [ana, bo], [bo], [ana, (2, "bo", None, None, None)]], 1
    ):
        save(HIRES, day_of_month, records)
    history_df = build_row_history(AvroSnapshots(spark, folder), HIRES)
    assert sorted_rows(
        history_df, "id", "version_no", "name", "valid_from", "valid_to"
    ) == [
        (1, 1, "Ana", day(1), day(4)),
        (1, 2, "Ana", day(5), None),
        (2, 1, "Bo", day(1), day(5)),
        (2, 2, "bo", day(5), None),
    ]


def test_restore_newest_does_not_fall_back_to_older_snapshots(
    spark, warehouse, folder, save
):
    def restore_jobs():
        (result,) = restore.restore_newest(
            warehouse, AvroSnapshots(spark, folder), [JOBS]
        )
        return (
            result.status,
            result.inserted,
            sorted_rows(warehouse.current()[JOBS.name]),
        )

    store_hires(warehouse, HIRE_ROWS)
    valid_rows = [(1, "Clerk"), (2, "Fitter"), (7, "Pilot")]
    save(JOBS, 2, valid_rows)
    save(JOBS, 1, valid_rows[:2])
    assert restore_jobs() == restore_jobs() == ("restored", 3, valid_rows)
    save(JOBS, 3, [])
    assert restore_jobs() == ("skipped", 0, valid_rows)
    save(JOBS, 4, [(1, "Without job 2, which a hire cites")])
    assert restore_jobs() == ("refused", 0, valid_rows)


def test_latest_snapshot_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    snapshots = Dataset(spark, data_dir).snapshots()
    snapshots.records(HIRES, snapshots.newest(HIRES)).explain("formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(backup_id", capsys.readouterr().out)
