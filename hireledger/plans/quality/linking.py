"""Record linkage for hires that were entered several times with minor typos.

Two hires are linked if they share a department and job, are dated within a few days of each other, and their
normalized names are within edit distance 1. The result is exact and needs no pairwise name comparisons. Every
single-wildcard pattern that a name matches is a blocking key (`ana` yields `?na`, `a?a`, `an?`, `?ana`, `a?na`, ...).
All names in a block are within one edit of each other, so linking neighbors in date order connects all matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.conditions import any_of
from hireledger.functions.dates import parse_date_text
from hireledger.functions.text import fold_person_name
from hireledger.operators.components import connected_components
from hireledger.operators.lookups import join_salted
from hireledger.operators.shaping import union_all
from hireledger.runtime.scratch import materialize
from hireledger.tables import KEY

_NODE_KEY_COLUMNS = ["department_id", "job_id", "name", "day"]


def link_repeated_hires(
    hires: DataFrame, max_days: int = 7, min_length: int = 8
) -> DataFrame:
    """Return each hire's `group_id` (the lowest id in its connected component) and `group_size`.

    Names shorter than `min_length` code points are never linked, as they are too likely to match by chance.
    """
    day = F.unix_date(parse_date_text("datetime").cast("date"))
    normalized = materialize(
        hires.withColumns({"name": fold_person_name("name"), "day": day}).select(
            KEY, *_NODE_KEY_COLUMNS
        )
    )
    is_unlinkable = any_of(F.col(column).isNull() for column in _NODE_KEY_COLUMNS) | (
        F.length("name") < min_length
    )
    linkable = normalized.filter(~is_unlinkable)
    # Collapse hires that match on all compared columns into a single node.
    nodes = materialize(
        linkable.groupBy(*_NODE_KEY_COLUMNS).agg(
            F.min(KEY).alias("node"), F.count("*").alias("hires")
        )
    )
    components = connected_components(
        _link_by_blocking_key(_prune_isolated_nodes(nodes, max_days), max_days)
    )
    grouped = join_salted(
        linkable,
        _filter_duplicate_groups(nodes, components),
        _NODE_KEY_COLUMNS,
        size="hires",
        spread_by=KEY,
        how="left",
    )
    return union_all([grouped, normalized.filter(is_unlinkable)]).select(
        KEY,
        F.coalesce("group_id", KEY).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _filter_duplicate_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes in groups of more than one hire, with their `group_id` and `group_size`."""
    members = nodes.join(components, "node", "left").withColumn(
        "group_id", F.coalesce("root", "node")
    )
    group_sizes = (
        members.groupBy("group_id")
        .agg(F.sum("hires").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    grouped = join_salted(
        members,
        materialize(group_sizes),
        ["group_id"],
        size="group_size",
        spread_by="node",
    )
    return materialize(
        grouped.select(*_NODE_KEY_COLUMNS, "hires", "group_id", "group_size")
    )


def _prune_isolated_nodes(nodes: DataFrame, max_days: int) -> DataFrame:
    """Drop nodes that cannot have a link, so that most nodes skip the wildcard pattern expansion.

    A single edit leaves one half of the shorter name intact in the other, and two dates within `max_days` share a
    bucket in one of two staggered bucketings. Linked nodes therefore always share a (name half, date bucket) key.
    """
    name_halves = []
    for shorter_length in (F.length("name"), F.length("name") - 1):
        prefix_length = F.shiftright(shorter_length, 1)
        name_halves += [
            F.left("name", prefix_length),
            F.right("name", shorter_length - prefix_length),
        ]
    bucket_offset = max_days + 1
    date_bucket = F.floor((F.col("day") + F.col("shift")) / (2 * bucket_offset))
    node_keys = (
        nodes.withColumn("half", F.explode(F.array_distinct(F.array(*name_halves))))
        .withColumn("shift", F.explode(F.lit([0, bucket_offset])))
        .select(
            "node",
            F.xxhash64("department_id", "job_id", "half", "shift", date_bucket).alias(
                "key"
            ),
        )
    )
    shared_keys = materialize(
        node_keys.groupBy("key").count().filter(F.col("count") > 1)
    )
    candidates = join_salted(
        node_keys, shared_keys, ["key"], size="count", spread_by="node", how="left_semi"
    )
    return nodes.join(candidates, "node", "left_semi")


def _link_by_blocking_key(nodes: DataFrame, max_days: int) -> DataFrame:
    """Link each node to its predecessor by date in each wildcard pattern block, if they are within `max_days`.

    A block holds at most one node per day and wildcard character. The blocking key is shuffled as a 128-bit hash
    of the department, the job and the text before and after the wildcard.
    """
    # Even variants insert the wildcard between characters; odd variants replace a character with it.
    variants = F.explode(F.sequence(F.lit(0), F.length("name") * 2))
    prefix = F.left("name", F.shiftright("variant", 1))
    suffix = F.substr("name", F.shiftright(F.col("variant") + 1, 1) + 1)
    blocking_key = [
        F.xxhash64(F.lit(seed), "department_id", "job_id", "before", "after")
        for seed in (1, 2)
    ]
    block_window = Window.partitionBy(*blocking_key).orderBy("day", "node")
    within_max_days = F.col("day") - F.lag("day").over(block_window) <= max_days
    return (
        nodes.withColumn("variant", variants)
        .withColumns({"before": prefix, "after": suffix})
        .select(
            F.col("node").alias("a"),
            F.when(within_max_days, F.lag("node").over(block_window)).alias("b"),
        )
        .dropna()
    )
