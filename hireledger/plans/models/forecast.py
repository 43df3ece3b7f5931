"""Forecast each department's quarterly hires.

The model is `hires = level * growth ^ year * season * company_effect` over a department's active period. The
company effect is the whole company's deviation from its trend in a quarter, which prevents a hiring freeze and the
rebound after it from being mistaken for department trend or seasonality. Level, growth and seasonality are fitted per
department, with shrinkage toward zero growth and company seasonality for departments with few hires. All earlier
quarters are used for training, with older quarters and suspected bulk loads downweighted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.plans.reports.counting import require_year
from hireledger.plans.reports.departments import hires_per_department_quarter
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.scratch import checkpoint
from hireledger.tables import DEPARTMENTS, KEY, TableProvider

_QUARTERS = [1, 2, 3, 4]
# Department priors: yearly growth within about 10% of zero, and company seasonality with a
# pseudo-count of this many hires per quarter.
_GROWTH_PRIOR_STDDEV = 0.1
_SEASON_PRIOR_HIRES = 8.0
# Exponential decay per year of age. The level estimate applies its own discount on top of the general one.
_DISCOUNT = 0.95
_LEVEL_DISCOUNT = 0.74
# The trend is damped going back in time, flattening out over about this many years.
_TREND_YEARS = 30
# A department is treated as closed once it has had no hires over a period in which its previous rate predicts
# this many. The probability of that happening by chance is under 1%.
_CLOSURE_THRESHOLD_HIRES = 5.0
# A quarter this many times the department's 75th percentile is too large to be explained by trend or seasonality.
_OUTLIER_RATIO = 4


def forecast_department_hires(tables: TableProvider, year: int) -> DataFrame:
    """Forecast `year` from earlier years, returning `forecast`, `actual` and `year_before` per department quarter."""
    age = require_year(year) - F.col("hire_year")
    counts = checkpoint(
        hires_per_department_quarter(tables)
        .dropna()
        .withColumn("age", age)
        .drop("hire_year")
    )
    history = _with_outlier_weights(counts.filter(F.col("age") >= 1))
    panel = _with_growth(_with_active_period(_build_panel(history)))
    observed = counts.groupBy("department_id", "hire_quarter").agg(
        F.sum(F.when(F.col("age") == 0, F.col("hired"))).alias("actual"),
        F.sum(F.when(F.col("age") == 1, F.col("hired"))).alias("year_before"),
    )
    grid = tables[DEPARTMENTS.name].select(
        F.col(KEY).alias("department_id"),
        F.explode(F.lit(_QUARTERS)).alias("hire_quarter"),
    )
    return (
        grid.join(_fit_and_forecast(panel), grid.columns, "left")
        .join(observed, grid.columns, "left")
        .fillna(0)
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the total absolute error of the model and of a seasonal naive baseline that repeats the prior year."""
    return forecasts.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model_error"),
        F.sum(F.abs(F.col("year_before") - F.col("actual"))).alias("year_before_error"),
    )


def _with_outlier_weights(history: DataFrame) -> DataFrame:
    """Add the department's median quarterly hires (`usual`) and a weight (`trust`) that falls from 1 for outliers."""
    department_window = Window.partitionBy("department_id")
    median, p75 = (
        F.percentile_approx("hired", quantile).over(department_window)
        for quantile in (0.5, 0.75)
    )
    return history.withColumns(
        {
            "usual": median,
            "trust": 1 / (1 + F.pow(F.col("hired") / (_OUTLIER_RATIO * (p75 + 2)), 8)),
        }
    )


def _build_panel(history: DataFrame) -> DataFrame:
    """Build one row per past quarter for each department with hires, with company factors and weighted `hired`."""
    weight = F.col("trust") * F.pow(F.lit(_DISCOUNT), "age")
    quarters = (
        _compute_company_factors(history).agg(F.collect_list(F.struct("*"))).scalar()
    )
    return (
        history.select("department_id")
        .distinct()
        .withColumn("quarters", quarters)
        .select("department_id", F.inline("quarters"))
        .join(history, ["department_id", "age", "hire_quarter"], "left")
        .fillna({"hired": 0, "trust": 1.0})
        .withColumns({name: F.col(name) * weight for name in ("hired", "exposure")})
    )


def _compute_company_factors(history: DataFrame) -> DataFrame:
    """Compute the company's `season` and `exposure` (seasonality times company effect) for each past quarter.

    Both are estimated from quarterly totals, using medians so that anomalous years do not distort the trend they
    are measured against. The medians weight each year by its hire count and age.
    """
    adjusted_hires = F.col("trust") * F.col("hired") + (1 - F.col("trust")) * F.col(
        "usual"
    )
    sums = (
        history.groupBy("age", "hire_quarter")
        .agg(F.sum(adjusted_hires.cast("decimal(28, 6)")))
        .collect()
    )
    totals = Counter(
        {(age, quarter): float(hired) for age, quarter, hired in sorted(sums)}
    )
    yearly = {
        age: sum(totals[age, quarter] for quarter in _QUARTERS) for age, _ in totals
    }
    weight = {
        age: math.log1p(hired) ** 2 * _DISCOUNT**age for age, hired in yearly.items()
    }
    trend_age = {age: _TREND_YEARS * math.tanh(age / _TREND_YEARS) for age in yearly}
    pairs = combinations(yearly, 2)
    growth = _weighted_median(
        (math.log(yearly[a] / yearly[b]) / (b - a), weight[a] * weight[b])
        for a, b in pairs
    )
    level = _weighted_median(
        (hired * math.exp(growth * trend_age[age]), weight[age])
        for age, hired in yearly.items()
    )
    seasons = {
        q: _weighted_median(
            (totals[age, q] / hired, weight[age]) for age, hired in yearly.items()
        )
        for q in _QUARTERS
    }
    quarters = [
        (
            age,
            trend_age[age],
            quarter,
            season,
            totals[age, quarter] * math.exp(growth * trend_age[age]) / level,
        )
        for age in yearly
        for quarter, season in seasons.items()
    ]
    schema = (
        "age int, trend_age double, hire_quarter int, season double, exposure double"
    )
    return create_local_df(history.sparkSession, quarters, schema)


def _weighted_median(weighted_values: Iterable[tuple[float, float]]) -> float:
    """Return the weighted median of (value, weight) pairs, or 0 if the input is empty."""
    ordered = sorted(weighted_values)
    cum_weights = list(accumulate(weight for _, weight in ordered))
    return next(
        (
            value
            for (value, _), cum_weight in zip(ordered, cum_weights)
            if cum_weight >= cum_weights[-1] / 2
        ),
        0.0,
    )


def _with_active_period(panel: DataFrame) -> DataFrame:
    """Set `exposure` to zero before a department's first hire, and add `is_open` to flag those still active."""
    exposure = F.col("exposure")
    quarter_index = F.col("hire_quarter") - 4 * F.col("age")
    active_quarter_index = F.when(F.col("hired") > 0, quarter_index)
    department_window = Window.partitionBy("department_id")
    # An isolated hire in the distant past has too little weight to start the active period.
    has_opened = (
        F.sum("hired").over(department_window.orderBy(quarter_index))
        >= F.least(_sum_over_department(F.col("hired")), F.lit(1)) / 2
    )
    panel = panel.withColumns(
        {
            "exposure": F.when(has_opened, exposure).otherwise(0.0),
            "is_silent": quarter_index
            > F.max(active_quarter_index).over(department_window),
        }
    )
    hiring_rate = _sum_over_department(F.col("hired")) / _sum_over_department(
        F.when(~F.col("is_silent"), exposure)
    )
    expected_since_last_hire = hiring_rate * _sum_over_department(
        F.when(F.col("is_silent"), exposure).otherwise(0.0)
    )
    return panel.withColumn(
        "is_open", expected_since_last_hire < _CLOSURE_THRESHOLD_HIRES
    )


def _with_growth(panel: DataFrame) -> DataFrame:
    """Add yearly log `growth`: a ridge regression of the log hiring rate on time, each year weighted by its hires."""
    year_window = Window.partitionBy("department_id", "age")
    rate = F.try_divide(
        F.sum("hired").over(year_window) + 0.5, F.sum("exposure").over(year_window)
    )
    weight = F.col("rate") * F.col("exposure")
    time = F.col("time")
    slope = _sum_over_department(weight * time * F.log("rate")) / (
        _sum_over_department(weight * time * time) + _GROWTH_PRIOR_STDDEV**-2
    )
    return (
        panel.withColumn("rate", rate)
        .withColumn(
            "time",
            _sum_over_department(weight * F.col("trend_age"))
            / _sum_over_department(weight)
            - F.col("trend_age"),
        )
        .withColumn("growth", slope)
    )


def _fit_and_forecast(panel: DataFrame) -> DataFrame:
    """Fit level and seasonality around each active department's trend, and extrapolate to the forecast year."""
    hired = F.col("hired")
    trend = F.col("course")
    recency_weight = F.pow(F.lit(_LEVEL_DISCOUNT), "age")
    fitted = panel.withColumn(
        "course", F.col("exposure") * F.exp(-F.col("growth") * F.col("trend_age"))
    ).withColumns(
        {
            "level": _sum_over_department(recency_weight * hired)
            / _sum_over_department(recency_weight * trend),
            "expected": trend
            * _sum_over_department(hired)
            / _sum_over_department(trend),
        }
    )
    department_seasonality = (F.sum(hired) + _SEASON_PRIOR_HIRES) / (
        F.sum("expected") + _SEASON_PRIOR_HIRES
    )
    forecast = F.max("level") * F.max("season") * department_seasonality
    return (
        fitted.filter("is_open")
        .groupBy("department_id", "hire_quarter")
        .agg(forecast.alias("forecast"))
    )


def _sum_over_department(value: Column) -> Column:
    """Sum `value` over a department window. Each partition has four rows per year regardless of hire count."""
    return F.sum(value).over(Window.partitionBy("department_id"))
