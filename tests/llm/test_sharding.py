import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hireledger.llm.sharding import assign_shards, jump_hash, find_rows_to_reshard
from hireledger.runtime.literals import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import rows


def reference_jump_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(records):
    slots_by_shard = defaultdict(list)
    for record in sorted(
        records,
        key=lambda record: (record.doc_id is not None, record.doc_id, record.slot),
    ):
        slots_by_shard[record.shard].append(record.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("n_shards", [1, 2, 40, 100_000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, n_shards):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(random.Random(seed).getrandbits(64) - 2**63 for seed in range(300)),
    ]
    df = create_local_df(spark, [(key,) for key in keys], "key long").select(
        jump_hash(F.col("key"), n_shards)
    )
    assert rows(df) == [(reference_jump_hash(key, n_shards),) for key in keys]


def test_resharding_moves_rows_evenly_and_only_to_new_shard(spark):
    moved_rows = rows(
        find_rows_to_reshard(spark.range(22_000), 10, 11, key="id"),
        "shard",
        "new_shard",
    )
    assert {new_shard for _, new_shard in moved_rows} == {10}
    assert Counter(shard for shard, _ in moved_rows) == pytest.approx(
        dict.fromkeys(range(10), 200), rel=0.25
    )


def test_slots_are_contiguous_in_key_order_with_skewed_key(
    spark, many_partitions, checked_plans
):
    docs_df = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("doc_id")
    )
    assignments = assign_shards(docs_df, 5).collect()
    assert len(assignments) == 6000
    assert_contiguous_slots(assignments)


def test_handles_edge_case_rows_and_empty_input(spark):
    assignments = assign_shards(
        make_edge_case_documents(spark).withColumn("Shard", F.lit("old")), 3
    )
    assert "Shard" not in assignments.columns
    assignments = assignments.collect()
    assert len(assignments) == len(EDGE_CASE_ROWS)
    assert len({(row.doc_id, row.shard) for row in assignments}) == len(
        {row.doc_id for row in assignments}
    )
    assert_contiguous_slots(assignments)
    assert_conflicting_columns_preserved(assignments)
    assert assign_shards(make_documents(spark, []), 3).count() == 0
