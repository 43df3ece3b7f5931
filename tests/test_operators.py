import random
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hireledger import HIRES
from hireledger.operators.changes import apply_diff, diff, get_latest_per_key, merge
from hireledger.operators.claims import find_rejected_holders, deduplicate_shared_items
from hireledger.operators.components import connected_components
from hireledger.operators.lookups import broadcast_if_small, join_salted
from hireledger.operators.numbering import number_rows, with_prefix_sums
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.scratch import materialize
from tests.support import make_hires_df, rows, sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_contiguous_with_skewed_keys(spark):
    keys = [("hot" if i % 4 else f"key {i}", i * 37 % 1009) for i in range(1000)]
    numbered_df = number_rows(
        create_local_df(spark, keys, "key string, tie long"), ["key", "tie"], "place"
    )
    assert sorted_rows(numbered_df) == [
        (*key, row_number) for row_number, key in enumerate(sorted(keys), 1)
    ]


def test_row_numbers_are_correct_after_task_retries(spark):
    @F.udf("long")
    def fail_first_attempt(value):
        if value % 100 == 50 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")
        return value

    flaky_df = spark.range(400, numPartitions=4).select(
        fail_first_attempt("id").alias("number")
    )
    assert sorted_rows(number_rows(flaky_df, ["number"], "place")) == [
        (i, i + 1) for i in range(400)
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_prefix_sums_exclude_current_row(spark, size):
    weights = [i % 7 for i in range(size)]
    df = create_local_df(
        spark, reversed(list(enumerate(weights))), "place long, weight long"
    )
    prefix_sums_df = with_prefix_sums(
        df, ["place"], {"before": F.col("weight"), "twice": F.col("weight") * 2}
    )
    expected = [
        (position, total, 2 * total)
        for position, total in zip(range(size), accumulate(weights, initial=0))
    ]
    assert sorted_rows(prefix_sums_df, "place", "before", "twice") == expected


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    records_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 5000)
    )
    key_counts_df = materialize(records_df.filter("key <> 7").groupBy("key").count())
    joined_df = join_salted(
        records_df, key_counts_df, ["key"], size="count", spread_by="id", how="left"
    )
    assert sorted_rows(joined_df) == sorted_rows(
        records_df.join(key_counts_df, "key", "left")
    )
    assert (
        max(
            partition_size
            for _, partition_size in rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 25_000
    )


def test_only_small_lookups_are_broadcast(spark, capsys):
    for row_count, should_broadcast in [(1000, True), (10**8, False)]:
        spark.range(10**9).join(
            broadcast_if_small(spark.range(row_count)), "id"
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == should_broadcast


def test_get_latest_per_key_keeps_latest_row_with_null_values(spark):
    df = create_local_df(
        spark,
        [(1, 2, None), (1, 1, "old"), (2, 1, "only")],
        "id long, step long, value string",
    )
    assert sorted_rows(get_latest_per_key(df, ["id"], ["step"], ["value"])) == [
        (1, None),
        (2, "only"),
    ]


OLD_ROWS = [
    (1, "Ana", None, 1, 1),
    (2, "Bo", "x", 1, None),
    (3, None, None, None, None),
    (5, "", None, None, None),
]
NEW_ROWS = [
    (1, "Ana", None, 1, 1),
    (2, "bo", "x", 1, 2),
    (4, None, None, None, None),
    (5, None, None, None, None),
]


def test_diff_reports_changes_and_apply_diff_reproduces_new_state(spark):
    changes_df = diff(
        make_hires_df(spark, OLD_ROWS), make_hires_df(spark, NEW_ROWS), HIRES
    )
    assert sorted_rows(changes_df, "id", "change", "changed_columns") == [
        (2, "update", "name,job_id"),
        (3, "delete", None),
        (4, "insert", None),
        (5, "update", "name"),
    ]
    assert (
        sorted_rows(apply_diff(make_hires_df(spark, OLD_ROWS), changes_df, HIRES))
        == NEW_ROWS
    )


def test_merge_upserts_without_deleting_rows(spark):
    merged_df = merge(
        make_hires_df(spark, OLD_ROWS),
        make_hires_df(spark, NEW_ROWS),
        HIRES,
        added="added",
        replaced="replaced",
    )
    assert sorted_rows(merged_df) == [
        (*NEW_ROWS[0], "unchanged"),
        (*NEW_ROWS[1], "replaced"),
        (*OLD_ROWS[2], "unchanged"),
        (*NEW_ROWS[2], "added"),
        (*NEW_ROWS[3], "replaced"),
    ]


def test_deduplicate_shared_items_keeps_one_item_per_holder_set(spark):
    claims = [(item, holder) for item in range(100) for holder in (1, 2)] + [
        (7, 3),
        (200, 3),
    ]
    deduplicated_df = deduplicate_shared_items(
        create_local_df(spark, claims, "item long, holder long")
    )
    assert sorted_rows(deduplicated_df) == [(0, 1), (0, 2), (7, 1), (7, 2), (7, 3)]


def test_rejected_holders_match_sequential_greedy_reference(spark):
    rng = random.Random(2)
    items_by_holder = {holder: set(rng.sample(range(90), 3)) for holder in range(40)}
    items_by_holder |= {holder: {holder, holder + 1} for holder in range(100, 107)}
    accepted_holders = []
    for holder, items in items_by_holder.items():
        if not any(
            items & items_by_holder[accepted_holder]
            for accepted_holder in accepted_holders
        ):
            accepted_holders.append(holder)

    claims = [
        (item, holder) for holder in items_by_holder for item in items_by_holder[holder]
    ]
    claims_df = create_local_df(spark, claims, "item long, holder long")
    rejected_holders = sorted_rows(find_rejected_holders(claims_df))
    assert rejected_holders == [
        (holder,) for holder in items_by_holder if holder not in accepted_holders
    ]


@pytest.mark.parametrize("export", [0, 25, 50])
def test_holder_overlapping_all_others_does_not_cause_task_skew(
    spark, monkeypatch, export
):
    visited_holders = set()

    def connected_components_spy(edges_df):
        visited_holders.update(holder for (holder,) in rows(edges_df, "a"))
        return connected_components(edges_df)

    monkeypatch.setattr(
        "hireledger.operators.claims.connected_components", connected_components_spy
    )
    other_holders = [holder for holder in range(51) if holder != export]
    claims = [(item, holder) for item in other_holders for holder in (item, export)]
    claims_df = create_local_df(spark, claims, "item long, holder long")
    assert sorted_rows(find_rejected_holders(claims_df)) == [
        (holder,) for holder in ([export] if export else other_holders)
    ]
    assert not visited_holders


def test_connected_components_handles_long_chains_and_large_star_graph(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1200), 200)
    edges = [*zip(range(100), range(1, 101)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(2999, leaf) for leaf in range(2000, 2999)]
    root_by_node = dict(
        rows(
            connected_components(
                create_local_df(spark, [*edges, (5000, 5000)], "a long, b long")
            )
        )
    )
    assert root_by_node == {
        node: node // 1000 * 1000 for edge in edges for node in edge if node % 1000
    }
