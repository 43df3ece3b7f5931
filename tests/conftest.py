from __future__ import annotations

import os
import re

import pytest

from hireledger import Warehouse, build_session

pytest.register_assert_rewrite("tests.support")

# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Window .*\n(?:.*Sort .*\n)?.*SinglePartition"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Allow one retry per task, so that tests can inject a task failure.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            # Results must not depend on the session time zone, so run the tests in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Simulate large-scale execution on small data: many input splits, many shuffle partitions and salted joins."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "256k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )


@pytest.fixture
def checked_plans(spark, monkeypatch):
    """Fail if a DataFrame with an unscalable physical plan is written, checkpointed or collected to Arrow."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().simpleString()
            assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
    )
    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )


@pytest.fixture
def empty_warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(spark, empty_warehouse):
    """Return a warehouse seeded with departments 1 to 5 (two named Sales), jobs 1 and 2, and no hires."""
    departments = (
        "(1L, 'Sales'), (2L, 'Legal'), (3L, 'Support'), (4L, 'Training'), (5L, 'Sales')"
    )
    with empty_warehouse.transaction() as txn:
        txn.replace(
            "departments",
            spark.sql(f"VALUES {departments}").toDF("id", "department").coalesce(1),
        )
        txn.replace(
            "jobs",
            spark.sql("VALUES (1L, 'Analyst'), (2L, 'Engineer')")
            .toDF("id", "job")
            .coalesce(1),
        )
    return empty_warehouse
