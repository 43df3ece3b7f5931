"""Suggest a department for hires that are missing one.

The model is the department distribution per job and year, smoothed toward the job's distribution over all years.
This lets it track jobs that move between departments when there is enough data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.dates import parse_date_text
from hireledger.operators.lookups import broadcast_if_small
from hireledger.runtime.scratch import materialize
from hireledger.tables import DEPARTMENTS, HIRES, KEY, TableProvider

# Smoothing weight of the prior (a job's department distribution over all years), as a pseudo-count of hires.
_ALL_YEARS_WEIGHT = 20.0


def suggest_departments(tables: TableProvider, holdout_every: int = 5) -> DataFrame:
    """Return a `suggested_id` and its `confidence` for each hire whose department is missing or held out.

    Hires with a known department form the holdout set if their id is a multiple of `holdout_every`, and the
    training set otherwise. `baseline_id` is the job's most frequent department.
    """
    department_ids = tables[DEPARTMENTS.name].select(F.col(KEY).alias("actual_id"))
    split = (
        F.when(F.col("actual_id").isNull(), "missing")
        .when(F.col(KEY) % holdout_every == 0, "holdout")
        .otherwise("training")
    )
    hires = (
        tables[HIRES.name].join(
            broadcast_if_small(department_ids),
            F.col("department_id") == F.col("actual_id"),
            "left",
        )
        # Year 0 is a sentinel for a missing or unparseable date.
        .withColumns(
            {
                "kind": split,
                "year": F.coalesce(F.year(parse_date_text("datetime")), F.lit(0)),
            }
        )
    )
    is_training = F.col("kind") == "training"
    # A single pass yields both the training counts and the cases to predict, which have a null label.
    counts = materialize(
        hires.groupBy(
            "job_id", "year", F.when(is_training, F.col("actual_id")).alias("label")
        ).count()
    )
    predictions = materialize(
        _predict_departments(
            counts.filter(F.col("label").isNull()), counts.dropna(subset="label")
        )
    )
    join_condition = F.col("job_id").eqNullSafe(F.col("case_job_id")) & (
        F.col("year") == F.col("case_year")
    )
    return (
        hires.filter(~is_training)
        .join(broadcast_if_small(predictions), join_condition, "left")
        .select(KEY, "kind", "actual_id", "suggested_id", "confidence", "baseline_id")
    )


def compute_holdout_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute model and baseline accuracy on the holdout set."""
    return suggestions.filter(F.col("kind") == "holdout").agg(
        F.avg((F.col("suggested_id") == F.col("actual_id")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("baseline_id") == F.col("actual_id")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def _predict_departments(cases: DataFrame, training_counts: DataFrame) -> DataFrame:
    """Score each distinct job and year against the departments that have hired for that job."""
    per_job_year = training_counts.dropna(subset="job_id").withColumnRenamed(
        "count", "year_hires"
    )
    # All training hires are also counted under a null job, as the fallback for null or unseen jobs.
    candidates = (
        per_job_year.union(training_counts.withColumn("job_id", F.lit(None)))
        .groupBy(F.col("job_id").alias("candidate_job"), "label")
        .agg(F.sum("year_hires").alias("hires"))
        .withColumn(
            "share",
            F.col("hires") / F.sum("hires").over(Window.partitionBy("candidate_job")),
        )
    )
    seen_jobs = per_job_year.select(F.col("job_id").alias("seen_job")).distinct()
    return (
        cases.select("job_id", "year")
        .join(seen_jobs, F.col("job_id") == F.col("seen_job"), "left")
        .join(candidates, F.col("seen_job").eqNullSafe(F.col("candidate_job")))
        .join(per_job_year, ["job_id", "year", "label"], "left")
        .withColumn(
            "score",
            F.coalesce("year_hires", F.lit(0)) + _ALL_YEARS_WEIGHT * F.col("share"),
        )
        .groupBy(F.col("job_id").alias("case_job_id"), F.col("year").alias("case_year"))
        .agg(
            _best_label("score").alias("suggested_id"),
            (F.max("score") / F.sum("score")).alias("confidence"),
            _best_label("hires").alias("baseline_id"),
        )
    )


def _best_label(score_column: str) -> Column:
    """Return the label with the highest score, breaking ties by lowest id."""
    return F.min_by("label", F.struct(-F.col(score_column), "label"))
