import math
import os

import pytest
from pyspark.sql import functions as F

from hireledger import DEPARTMENTS, HIRES, Dataset
from hireledger.plans.models import queries
from hireledger.plans.models.forecast import (
    forecast_department_hires,
    compute_forecast_errors,
)
from hireledger.plans.models.suggestions import (
    compute_holdout_accuracy,
    suggest_departments,
)
from tests.support import rows, sorted_rows, store_hires


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def any_data_dir(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_forecast_outperforms_prior_year_baseline(spark, any_data_dir):
    forecasts_df = queries.forecast_department_hires(spark, any_data_dir)
    assert (
        forecasts_df.count()
        == 4 * Dataset(spark, any_data_dir)[DEPARTMENTS.name].count()
    )
    assert all(
        math.isfinite(value) and value >= 0
        for (value,) in rows(forecasts_df, "forecast")
    )
    errors = compute_forecast_errors(forecasts_df).first()
    assert errors.model_error < errors.year_before_error


def test_forecast_captures_trend_and_seasonality_despite_hiring_freeze_and_bulk_load(
    warehouse,
):
    def compute_expected_hires(department_id, year, quarter):
        growth_factor, seasonal_factors = {
            1: (1.15, (3, 1, 1, 1)),
            2: (0.9, (1, 1, 2, 2)),
        }[department_id]
        return 100 * growth_factor ** (year - 2020) * seasonal_factors[quarter - 1]

    hires = [
        (f"{year}-{3 * quarter:02d}-01", department_id)
        for department_id in (1, 2)
        for year in range(2016, 2023)
        for quarter in (1, 2, 3, 4)
        for _ in range(
            0
            if (year, quarter) == (2021, 2)
            else int(compute_expected_hires(department_id, year, quarter))
        )
    ]
    hires += [("2019-01-01", 2)] * 5000 + [("2023-01-01", 3)]
    tables = store_hires(
        warehouse,
        [
            (hire_id, "x", hire_date, department, 1)
            for hire_id, (hire_date, department) in enumerate(hires)
        ],
    )
    forecasts = rows(
        forecast_department_hires(tables, 2023),
        "department_id",
        "hire_quarter",
        "forecast",
    )
    for department_id, quarter, forecast in forecasts:
        assert forecast == pytest.approx(
            (
                compute_expected_hires(department_id, 2023, quarter)
                if department_id < 3
                else 0
            ),
            rel=0.15,
        )


def test_forecast_handles_new_and_closed_departments(warehouse):
    active_years = {1: range(2016, 2023), 2: range(2016, 2021), 3: [2022]}
    hires = [
        (f"{year}-{month:02d}-01", department_id)
        for department_id in active_years
        for year in active_years[department_id]
        for month in range(1, 13)
        for _ in range(100 if department_id == 1 else 10)
    ]
    tables = store_hires(
        warehouse,
        [
            (hire_id, "x", hire_date, department, 1)
            for hire_id, (hire_date, department) in enumerate(hires)
        ],
    )
    annual_forecasts = dict(
        rows(
            forecast_department_hires(tables, 2023)
            .groupBy("department_id")
            .sum("forecast")
        )
    )
    assert annual_forecasts == pytest.approx(
        {1: 1200, 2: 0, 3: 120, 4: 0, 5: 0}, rel=0.1
    )


def test_forecast_uses_history_regardless_of_age(warehouse):
    hire_dates = [
        f"{year}-{month:02d}-01"
        for year in (2008, 2009, 2010)
        for month in range(1, 13)
        for _ in range(10)
    ]
    tables = store_hires(
        warehouse,
        [
            (hire_id, "x", hire_date, 1, 1)
            for hire_id, hire_date in enumerate([*hire_dates, "0001-01-01"])
        ],
    )
    forecasts = rows(
        forecast_department_hires(tables, 2023).filter("department_id = 1"), "forecast"
    )
    assert [forecast for (forecast,) in forecasts] == pytest.approx([30] * 4, rel=0.1)


def test_future_hires_do_not_leak_into_forecast(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    historical_tables = {
        DEPARTMENTS.name: dataset[DEPARTMENTS.name],
        HIRES.name: dataset[HIRES.name].filter("datetime < '2023'"),
    }
    with_future_hires, without_future_hires = (
        sorted_rows(forecast_department_hires(tables, 2023))
        for tables in (dataset, historical_tables)
    )
    assert [row[2] for row in with_future_hires] == pytest.approx(
        [row[2] for row in without_future_hires]
    )


def test_suggestion_accuracy_meets_baseline_within_tolerance(spark, any_data_dir):
    suggestions_df = suggest_departments(Dataset(spark, any_data_dir))
    assert all(
        0 <= confidence <= 1 for (confidence,) in rows(suggestions_df, "confidence")
    )
    accuracy = compute_holdout_accuracy(suggestions_df).first()
    assert accuracy.model_accuracy >= accuracy.baseline_accuracy - 0.02 > 0.4


def test_holdout_labels_do_not_leak_into_suggestions(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    is_holdout = (F.col("id") % 5 == 0) & F.col("department_id").isNotNull()
    relabelled_df = dataset[HIRES.name].withColumn(
        "department_id", F.when(is_holdout, 1).otherwise(F.col("department_id"))
    )
    suggestions_df = suggest_departments(
        {DEPARTMENTS.name: dataset[DEPARTMENTS.name], HIRES.name: relabelled_df}
    )
    columns = ("id", "kind", "suggested_id")
    assert sorted_rows(suggestions_df, *columns) == sorted_rows(
        queries.suggest_missing_department(spark, data_dir), *columns
    )


def test_null_and_unseen_jobs_fall_back_to_most_frequent_department(warehouse):
    untrained_suggestions_df = suggest_departments(
        store_hires(warehouse, [(10, "x", None, 2, 2), (11, "x", None, 99, None)])
    )
    assert (
        rows(untrained_suggestions_df, "suggested_id", "confidence")
        == [(None, None)] * 2
    )

    training_rows = [
        (1, "x", None, 1, 1),
        (2, "x", None, 3, None),
        (3, "x", None, 3, None),
    ]
    tables = store_hires(warehouse, [*training_rows, (12, "x", "1999-01-01", None, 1)])
    assert sorted_rows(
        suggest_departments(tables),
        "id",
        "kind",
        "actual_id",
        "suggested_id",
        "baseline_id",
    ) == [
        (10, "holdout", 2, 3, 3),
        (11, "missing", None, 3, 3),
        (12, "missing", None, 1, 1),
    ]
