import pytest
from pyspark.sql import DataFrameWriter

from hireledger.plans.backups.backup import backup_tables
from hireledger.plans.backups.drill import read_backup
from hireledger.sources.sql_database import SqlDatabase
from tests.support import make_hires_df, sorted_rows

STORED_ROWS = [
    (-1, "", None, None, None),
    (2, "Zoë 🌱  ", "junk", 2**40, 1),
    (3, "🌱" * 255, "x" * 100, 1, 1),
]
ADDITIONAL_ROWS = [
    (2**40, "Ana", "2021-01-15", 1, 1),
    (2**40 + 1, "Ana", "2021-01-15", 1, 2),
]


@pytest.fixture
def database(spark, settings, tmp_path):
    # Use a dummy password; the embedded database does not check credentials.
    prefix = "spark.hireledger.jdbc"
    settings(
        {
            f"{prefix}.url": f"jdbc:derby:{tmp_path}/db;create=true",
            f"{prefix}.password": "made-up",
        }
    )
    database = SqlDatabase.from_settings(spark)
    database.replace("hires", make_hires_df(spark, STORED_ROWS))
    return database


def test_replace_then_append_is_idempotent(spark, database):
    for _ in range(2):
        database.replace("hires", make_hires_df(spark, STORED_ROWS))
        database.append("hires", make_hires_df(spark, ADDITIONAL_ROWS))
    assert sorted_rows(database["hires"]) == STORED_ROWS + ADDITIONAL_ROWS
    assert database["hires"].rdd.getNumPartitions() > 1
    assert database.options["password"] == "made-up" not in repr(database)


def test_partial_append_rolls_back_on_constraint_violation(spark, database):
    database.execute('ALTER TABLE hires ADD CHECK ("job_id" < 2)')
    with pytest.raises(Exception, match="check constraint"):
        database.append("hires", make_hires_df(spark, ADDITIONAL_ROWS))
    assert sorted_rows(database["hires"]) == STORED_ROWS


def test_rows_inserted_by_retried_task_are_deduplicated(spark, database, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer, **options):
        monkeypatch.setattr(DataFrameWriter, "save", original_save)
        original_save(writer, **options)
        original_save(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    database.append("hires", make_hires_df(spark, ADDITIONAL_ROWS))
    assert sorted_rows(database["hires"]) == STORED_ROWS + ADDITIONAL_ROWS


def test_appended_ids_must_exceed_existing_ids(spark, database):
    with pytest.raises(ValueError, match="do not follow"):
        database.append("hires", make_hires_df(spark, STORED_ROWS[-1:]))


def test_externally_created_tables_can_be_backed_up(spark, database, tmp_path):
    database.execute(
        "CREATE TABLE jobs (ID INT PRIMARY KEY, JOB VARCHAR(255) NOT NULL)"
    )
    database.execute("INSERT INTO jobs VALUES (1, 'Analyst'), (7, 'Fitter')")
    results = backup_tables(spark, database, str(tmp_path / "backups"))
    assert [result.status for result in results] == ["failed", "written", "failed"]
    backup_rows = sorted_rows(
        read_backup(spark, str(tmp_path / "backups"), results)["jobs"]
    )
    assert backup_rows == [(1, "Analyst"), (7, "Fitter")]
