import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from hireledger import HIRES, Warehouse
from hireledger.runtime import filesystem
from hireledger.runtime.scratch import materialize, scratch_scope
from hireledger.runtime.session import run_concurrently
from hireledger.sources.warehouse import WriteConflict
from tests.support import make_hires_df, sorted_rows, store_hires

ANA = (1, "Ana", None, 1, 1)
BO = (2, "Bo", None, 1, 1)


def test_new_warehouse_has_empty_base_tables(empty_warehouse):
    tables = empty_warehouse.current()
    assert tables["jobs"].dtypes == [("id", "bigint"), ("job", "string")]
    assert tables[HIRES.name].count() == tables.last_id(HIRES.name) == 0


def test_aborted_transaction_leaves_tables_unchanged(spark, warehouse):
    before = store_hires(warehouse, [ANA])
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        txn.replace(HIRES.name, make_hires_df(spark, [BO]))
        txn.replace("jobs", txn["jobs"].limit(0))
        raise KeyboardInterrupt
    assert warehouse.current().number == before.number
    assert sorted_rows(warehouse.current()[HIRES.name]) == [ANA]


def test_previous_version_is_unchanged_after_replace(spark, warehouse):
    before = store_hires(warehouse, [ANA])
    warehouse.write(lambda txn: txn.replace(HIRES.name, make_hires_df(spark, [BO])))
    assert sorted_rows(before[HIRES.name]) == [ANA]
    assert sorted_rows(warehouse.current()[HIRES.name]) == [BO]


def test_last_id_tracks_max_id_across_appends_and_replaces(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(HIRES.name, make_hires_df(spark, [(9, *ANA[1:])]))
        assert txn.last_id(HIRES.name) == 9
    assert store_hires(warehouse, [BO]).last_id(HIRES.name) == 9
    warehouse.write(
        lambda txn: txn.replace(HIRES.name, make_hires_df(spark, [(-4, *ANA[1:])]))
    )
    assert warehouse.current().last_id(HIRES.name) == -4


def test_empty_append_does_not_create_version(warehouse):
    before = store_hires(warehouse, [ANA])
    assert store_hires(warehouse, []).number == before.number


def test_concurrent_writes_to_base_tables_conflict(spark, warehouse):
    with pytest.raises(WriteConflict), warehouse.transaction() as txn:
        txn.replace("jobs", txn["jobs"].limit(0))
        store_hires(warehouse, [ANA])
    assert warehouse.current()["jobs"].count() == 2


def test_concurrent_report_and_load_do_not_conflict(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("report", spark.range(3))
        txn.marks["report"] = "done"
        store_hires(warehouse, [ANA])
        store_hires(warehouse, [BO])
    tables = warehouse.current()
    assert (tables["report"].count(), tables.marks) == (3, {"report": "done"})
    assert sorted_rows(tables[HIRES.name]) == [ANA, BO]


def test_concurrent_writers_get_unique_ids(spark, warehouse):
    def append_hire(txn):
        txn.append(
            HIRES.name, make_hires_df(spark, [(txn.last_id(HIRES.name) + 1, *ANA[1:])])
        )

    run_concurrently(
        spark, *[lambda: Warehouse(spark, warehouse.folder.root).write(append_hire)] * 6
    )
    assert sorted_rows(warehouse.current()[HIRES.name], "id") == [
        (hire_id,) for hire_id in range(1, 7)
    ]


def test_compaction_preserves_rows_and_formats(spark, warehouse):
    for record in (ANA, BO):
        store_hires(warehouse, [record])
        warehouse.write(lambda txn: txn.log("notes", spark.range(2)))
    warehouse.compact(HIRES.name)
    warehouse.compact("notes")
    warehouse.write(lambda txn: txn.log("notes", spark.range(1)))
    tables = warehouse.current()
    assert (len(tables.parts(HIRES.name)), sorted_rows(tables[HIRES.name])) == (
        1,
        [ANA, BO],
    )
    assert tables["notes"].count() == 5


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    store_hires(warehouse, [ANA])
    copy = Warehouse(
        spark, shutil.copytree(tmp_path / "warehouse", tmp_path / "copy [1] 50%")
    )
    assert sorted_rows(copy.current()[HIRES.name]) == [ANA]
    assert all("/copy" in path for path in copy.current()[HIRES.name].inputFiles())


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(1)))
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_small_parts_are_compacted_at_threshold(spark, empty_warehouse, monkeypatch):
    monkeypatch.setattr("hireledger.sources.warehouse.SMALL_PARTS_PER_MERGE", 3)
    for _ in range(6):
        with empty_warehouse.transaction() as txn:
            txn.append(
                "jobs",
                spark.sql(f"SELECT {txn.last_id('jobs') + 1}L AS id, 'Fitter' AS job"),
            )
            txn.merge_small_parts()
        assert len(empty_warehouse.current().parts("jobs")) < 3
    assert sorted(row.id for row in empty_warehouse.current()["jobs"].collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_hadoop_paths_are_translated_for_pyarrow(monkeypatch):
    monkeypatch.setattr(
        filesystem, "FileSystem", SimpleNamespace(from_uri=lambda uri: (None, uri))
    )
    paths = [
        "/a b",
        "file:/a b",
        "file:///a b",
        "s3a://bucket/a b",
        "hdfs://host:8020/50%",
    ]
    expected = ["/a b", "/a b", "/a b", "s3://bucket/a%20b", "hdfs://host:8020/50%25"]
    assert [filesystem.resolve_arrow_path(path)[1] for path in paths] == expected
