"""Point-in-time (as-of) lookups of running totals, without joining queries to changes.

Changes and queries are unioned, sorted and summed over range partitions, which tolerates heavy key skew.
A null in the `at` column sorts before all timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.operators.numbering import with_prefix_sums
from hireledger.operators.shaping import union_all
from hireledger.runtime.scratch import materialize


def totals_as_of(
    questions: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add running totals to each query row in `questions`, as of its `at` timestamp.

    The totals sum the integer `amounts` columns of the `changes` with matching `keys`, including changes at exactly
    that timestamp. Key matching is null-safe.
    """
    deltas_df = materialize(
        changes.groupBy(*keys, "at").agg(*[F.sum(name).alias(name) for name in amounts])
    )
    # A reset row after each key brings its totals back to zero, so one global running total works for all keys.
    resets_df = deltas_df.groupBy(*keys).agg(
        *[(-F.sum(name)).alias(name) for name in amounts], F.lit(True).alias("_reset")
    )
    queries_df = questions.withColumn("_question", F.xxhash64(*questions.columns))
    events_df = union_all([deltas_df, resets_df, queries_df]).fillna(0, list(amounts))
    weights = {f"_{name}": F.col(name) for name in amounts}
    totals_df = with_prefix_sums(
        events_df, [*keys, "_reset", "at", "_question"], weights
    )
    total_columns = [F.col(f"_{name}").alias(name) for name in amounts]
    return totals_df.filter(F.isnotnull("_question")).select(
        *questions.columns, *total_columns
    )


def count_above_threshold_as_of(
    questions: DataFrame, increments_df: DataFrame, counter_col: str
) -> DataFrame:
    """For each distinct query, add the count (`counters`) and sum (`total`) of counters above `threshold` as of `at`.

    Each row of `increments_df` adds a positive `amount` to the counter identified by `counter_col`. Thresholds are
    non-negative integers. A comparison is decided by the highest bit in which value and threshold differ, so each
    counter is indexed under one prefix per set bit and each query looks up one prefix per unset bit. The cost scales
    with the number of bits rather than with queries times counters. Values above the maximum threshold all compare
    the same way, so they are indexed as the next power of two, under a single prefix.
    """
    deltas_df = materialize(
        increments_df.groupBy(counter_col, "at").agg(F.sum("amount").alias("step"))
    )
    totals_df = materialize(
        totals_as_of(
            deltas_df,
            deltas_df.withColumnRenamed("step", "value"),
            [counter_col],
            ["value"],
        )
    )
    max_threshold = questions.agg(F.max("threshold")).first()[0] or 0
    top_bit = max_threshold.bit_length()
    bits = F.sequence(F.lit(0), F.lit(top_bit))

    def build_update(sign: int, value: Column) -> Column:
        indexed_value = F.when(value > max_threshold, 1 << top_bit).otherwise(value)
        return F.struct(
            F.lit(sign).alias("counters"),
            (sign * value).alias("total"),
            indexed_value.alias("level"),
        )

    updates_df = totals_df.select(
        "at",
        F.inline(
            F.array(
                build_update(-1, F.col("value") - F.col("step")),
                build_update(1, F.col("value")),
            )
        ),
    )
    index_df = updates_df.withColumn("bit", F.explode(bits)).withColumn(
        "prefix", F.expr("shiftright(level, bit + 1)")
    )
    probes_df = questions.withColumn(
        "bit",
        F.explode_outer(F.filter(bits, lambda bit: F.getbit("threshold", bit) == 0)),
    )
    matches_df = totals_as_of(
        probes_df.withColumn("prefix", F.expr("shiftright(threshold, bit + 1)")),
        index_df.filter(F.getbit("level", "bit") == 1),
        ["bit", "prefix"],
        ["counters", "total"],
    )
    return matches_df.groupBy(*questions.columns).agg(
        F.sum("counters").alias("counters"), F.sum("total").alias("total")
    )
