"""Tests for aggregating the counters that exceed a threshold as of a given time."""

import random
from collections import Counter

import pytest

from hireledger.operators import as_of
from hireledger.runtime.literals import create_local_df
from tests.support import rows

QUERY_SCHEMA = "no long, at long, threshold long"
INCREMENT_SCHEMA = "counter long, at long, amount long"


def run_counters_above(spark, queries, increments):
    queries_df = create_local_df(spark, queries, QUERY_SCHEMA)
    increments_df = create_local_df(spark, increments, INCREMENT_SCHEMA)
    return Counter(
        rows(as_of.count_above_threshold_as_of(queries_df, increments_df, "counter"))
    )


def brute_force_counters_above(queries, increments):
    results = Counter()
    for query_id, query_time, threshold in queries:
        totals = Counter()
        for counter, event_time, amount in increments:
            if event_time is None or (
                query_time is not None and event_time <= query_time
            ):
                totals[counter] += amount
        above_threshold = [
            total
            for total in totals.values()
            if threshold is not None and total > threshold
        ]
        results[
            query_id, query_time, threshold, len(above_threshold), sum(above_threshold)
        ] += 1
    return results


@pytest.mark.parametrize(
    "thresholds", [[], [0], [None, *range(16)], [3, 16], [5, 2**40]]
)
def test_matches_brute_force_with_nulls_and_duplicates(spark, thresholds):
    rng = random.Random(0)
    timestamps = [None, *range(12)]
    increments = [
        (rng.choice([None, 1, 1, 2, 3]), ts, rng.randint(1, 4)) for ts in timestamps * 3
    ]
    increments += increments[:5]
    queries = [
        (query_id, ts, threshold)
        for query_id in (None, 1)
        for ts in timestamps
        for threshold in thresholds
    ]
    assert run_counters_above(spark, queries, increments) == brute_force_counters_above(
        queries, increments
    )


def test_counters_above_all_thresholds_collapse_to_one_row_per_timestamp(
    spark, monkeypatch
):
    totals_as_of = as_of.totals_as_of
    distinct_key_counts = []

    def spy_totals_as_of(queries_df, changes_df, keys, amounts):
        distinct_key_counts.append(changes_df.select(*keys, "at").distinct().count())
        return totals_as_of(queries_df, changes_df, keys, amounts)

    monkeypatch.setattr(as_of, "totals_as_of", spy_totals_as_of)
    increments = [
        (counter, ts, 1001 + 37 * counter) for counter in range(10) for ts in range(50)
    ]
    queries = [(ts, ts, 20 * ts) for ts in range(50)]
    assert run_counters_above(spark, queries, increments) == brute_force_counters_above(
        queries, increments
    )
    assert distinct_key_counts[-1] == 50
