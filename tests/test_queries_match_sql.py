"""Compare every query that has a SQL equivalent with DuckDB on sample data, an edge-case variant and empty tables."""

import pytest

from hireledger.plans.backups import duckdb_sql as backups_sql
from hireledger.plans.backups import queries as backups
from hireledger.plans.batches import duckdb_sql as batches_sql
from hireledger.plans.batches import queries as batches
from hireledger.plans.csv_loads import duckdb_sql as csv_loads_sql
from hireledger.plans.csv_loads import queries as csv_loads
from hireledger.plans.models import queries as models
from hireledger.plans.quality import duckdb_sql as quality_sql
from hireledger.plans.quality import queries as quality
from hireledger.plans.reports import duckdb_sql as reports_sql
from hireledger.plans.reports import queries as reports
from tests.datasets import write_variant
from tests.support import assert_matches_sql, sql_rows

PACKAGES = [
    (reports, reports_sql),
    (csv_loads, csv_loads_sql),
    (batches, batches_sql),
    (backups, backups_sql),
    (quality, quality_sql),
]
# Each reference SQL constant is named after its query, in uppercase.
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in PACKAGES
    for name, query in vars(query_module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]

APPROXIMATE_QUERIES = [
    csv_loads.approx_csv_file_overlap,
    batches.approx_reporting_lag,
    batches.unusual_intake_days,
    quality.approx_distinct_names,
    quality.approx_frequent_names,
    models.forecast_department_hires,
    models.suggest_missing_department,
]


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "given":
        return data_dir
    return write_variant(
        request.param, data_dir, tmp_path_factory.mktemp(request.param)
    )


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql_with_scalable_plans(
    spark, folder, query, sql, checked_plans
):
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_approximate_query_has_scalable_plans_and_returns_rows_unless_input_is_empty(
    spark, folder, query, checked_plans
):
    has_hires = bool(sql_rows(folder, "SELECT id FROM hired_employees"))
    assert (query(spark, folder).toArrow().num_rows > 0) == has_hires


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT row_number() OVER (ORDER BY id) FROM range(9)",
        "SELECT * FROM range(9), range(9)",
    ],
)
def test_plan_check_rejects_unscalable_plans(spark, sql, checked_plans):
    with pytest.raises(AssertionError):
        spark.sql(sql).toArrow()
