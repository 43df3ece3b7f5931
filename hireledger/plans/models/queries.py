"""Model jobs that run on a dataset folder. Each reports its accuracy to the application log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hireledger.plans.models import forecast, suggestions
from hireledger.runtime.scratch import checkpoint, materialize
from hireledger.sources.dataset import Dataset

logger = logging.getLogger(__name__)


def forecast_department_hires(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Return each department's forecast and actual hires for the four quarters of `year`."""
    forecasts = checkpoint(
        forecast.forecast_department_hires(Dataset(spark, data_dir), year)
    )
    logger.info(
        "forecast for %d: %s",
        year,
        forecast.compute_forecast_errors(forecasts).first().asDict(),
    )
    return forecasts


def suggest_missing_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely department for hires without one and for the holdout set used to measure accuracy."""
    predictions = materialize(suggestions.suggest_departments(Dataset(spark, data_dir)))
    logger.info(
        "department suggestions: %s",
        suggestions.compute_holdout_accuracy(predictions).first().asDict(),
    )
    return predictions.drop("baseline_id")
