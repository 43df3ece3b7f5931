"""Detect daily anomalies in batch requests: volume spikes, volume drops and elevated defect rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.text import concat_matching_names
from hireledger.plans.batches.envelopes import deduplicate_requests, parse_envelopes
from hireledger.plans.batches.validation import VALUE_FIELDS, validate_elements
from hireledger.runtime.scratch import checkpoint

_VOLUME_SIGNAL = "requests"
# Defect categories: a refused request, or a reject reason with its key list stripped.
_DEFECT_SIGNALS = (
    "refused",
    "not_object",
    "missing_keys",
    "unexpected_keys",
    *[f"wrong_type:{field.name}" for field in VALUE_FIELDS],
    *[
        f"bad_format:{field.name}"
        for field in VALUE_FIELDS
        if field.kind == "date_text"
    ],
)
# Scale factor for estimating the standard deviation from the median absolute deviation (MAD).
_MAD_TO_SIGMA = 1.4826


def detect_daily_anomalies(requests_df: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return anomaly scores for every day from the first request to the last, including days without traffic.

    The baseline for the request count and for each defect rate is the median over days with the same weekday, which
    makes it robust to outliers. Only days with traffic contribute, so a gap caused by one outlying timestamp does
    not skew it either. Scores are robust z-scores against the baseline: `volume_score` compares `requests` with
    `usual_requests`, and `defect_score` is the score of the `worst_defect`. When a score crosses `threshold`,
    `findings` lists flooded (volume spike), silent (volume drop) or broken (elevated defect rate).
    """
    observed = F.col("observed")
    is_volume = F.col("signal") == _VOLUME_SIGNAL
    # Each window partition holds at most one row per day.
    weekday_window = Window.partitionBy("signal", "weekday")
    signal_window = Window.partitionBy("signal")
    exposure = F.when(is_volume, 1.0).otherwise(F.col(_VOLUME_SIGNAL))
    has_traffic = F.col(_VOLUME_SIGNAL) > 0
    baseline_rate = F.coalesce(
        F.percentile(F.when(has_traffic, observed / exposure), 0.5).over(
            weekday_window
        ),
        F.lit(0.0),
    )
    robust_stddev = (
        F.percentile(F.when(has_traffic, F.abs("deviation")), 0.5).over(signal_window)
        * _MAD_TO_SIGMA
    )
    scored_df = (
        _daily_signals(requests_df)
        .withColumn("usual", baseline_rate * exposure)
        .withColumn(
            "deviation",
            _anscombe_transform(observed) - _anscombe_transform(F.col("usual")),
        )
        .withColumn("score", F.col("deviation") / F.greatest(robust_stddev, F.lit(1.0)))
    )

    worst_defect = F.max(
        F.when(
            ~is_volume & (observed > 0),
            F.struct("score", "signal", "observed", "usual"),
        )
    )
    daily_scores_df = scored_df.groupBy(
        "received_on",
        "weekday",
        F.col(_VOLUME_SIGNAL).cast("long").alias(_VOLUME_SIGNAL),
    ).agg(
        F.max(F.when(is_volume, F.col("usual"))).alias("usual_requests"),
        F.max(F.when(is_volume, F.col("score"))).alias("volume_score"),
        worst_defect["signal"].alias("worst_defect"),
        F.try_divide(worst_defect["observed"], F.max(_VOLUME_SIGNAL)).alias(
            "defect_rate"
        ),
        F.try_divide(worst_defect["usual"], F.max(_VOLUME_SIGNAL)).alias(
            "usual_defect_rate"
        ),
        worst_defect["score"].alias("defect_score"),
    )
    findings = concat_matching_names(
        {
            "flooded": F.col("volume_score") > threshold,
            "silent": F.col("volume_score") < -threshold,
            "broken": F.col("defect_score") > threshold,
        }
    )
    return daily_scores_df.withColumns(
        {"findings": F.nullif(findings, F.lit("")), "unusual": findings != ""}
    )


def _daily_signals(requests_df: DataFrame) -> DataFrame:
    """Return the weighted request count (`observed`) per day and signal, along with the day's total `requests`.

    Each request is weighted by the fraction of its rows affected, so large batches do not outweigh small ones.
    """
    defect_types = F.transform(
        "reasons", lambda reason: F.regexp_replace(reason, r"(?s)^(\w+_keys):.*", "$1")
    )
    signals = F.array_append(
        F.coalesce(defect_types, F.array(F.lit("refused"))), _VOLUME_SIGNAL
    )
    # Use decimal weights so the total does not depend on summation order.
    row_weight = (
        1 / F.when(F.col("status") == "ok", F.col("row_count")).otherwise(1)
    ).cast("decimal(20, 15)")
    daily_df = checkpoint(
        validate_elements(parse_envelopes(deduplicate_requests(requests_df)))
        .withColumn("signal", F.explode(signals))
        .groupBy(F.col("received_at").cast("date").alias("received_on"), "signal")
        .agg(F.sum(row_weight).cast("decimal(24, 3)").cast("double").alias("observed"))
        .groupBy("received_on")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "observed"))).alias(
                "signals"
            )
        )
    )
    first_day, last_day = daily_df.agg(
        *[F.unix_date(agg_func("received_on")) for agg_func in (F.min, F.max)]
    ).first()
    date_spine_df = requests_df.sparkSession.range(
        *([0] if first_day is None else [first_day, last_day + 1])
    )
    return (
        date_spine_df.select(F.date_from_unix_date("id").alias("received_on"))
        .join(daily_df, "received_on", "left")
        .withColumn("signal", F.explode(F.lit([_VOLUME_SIGNAL, *_DEFECT_SIGNALS])))
        .select(
            "received_on",
            F.dayname("received_on").alias("weekday"),
            "signal",
            F.try_element_at("signals", "signal").alias("observed"),
            F.try_element_at("signals", F.lit(_VOLUME_SIGNAL)).alias(_VOLUME_SIGNAL),
        )
        .fillna(0.0)
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilizes a Poisson count's standard deviation at about 1."""
    return 2 * F.sqrt(count + 3 / 8)
