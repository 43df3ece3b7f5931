"""Resolve conflicts over items shared by several holders (e.g. ids or lines in files) without enumerating pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.operators.components import connected_components
from hireledger.operators.shaping import union_all
from hireledger.runtime.scratch import materialize


def deduplicate_shared_items(claims_df: DataFrame) -> DataFrame:
    """Reduce distinct `(item, holder)` rows to one representative item per set of two or more holders.

    Items shared by the same holders all describe the same conflict, so the output scales with the number of distinct
    holder sets rather than the number of items. Each set is identified by a 128-bit fingerprint.
    """
    fingerprint = [
        F.bit_xor(F.xxhash64("holder", F.lit(seed))).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    representatives_df = (
        claims_df.groupBy("item")
        .agg(F.count("*").alias("holders"), *fingerprint)
        .filter(F.col("holders") > 1)
        .groupBy("holders", "half_1", "half_2")
        .agg(F.min("item").alias("item"))
        .select("item")
    )
    return claims_df.join(materialize(representatives_df), "item", "left_semi")


def find_rejected_holders(claims_df: DataFrame) -> DataFrame:
    """Return the holders that claim an item already assigned to an earlier, accepted holder.

    `claims_df` has distinct integer `(item, holder)` rows, and lower holder ids take priority. Assignment is
    all-or-nothing, so a rejected holder blocks no others. Conflicts are resolved with joins while each iteration at
    least halves the conflicting claims, which breaks up components connected by one large holder. Only the remaining
    chains are resolved sequentially.
    """
    conflicts_df = _with_holder_bounds(claims_df)
    rejected_dfs = [conflicts_df.select("holder").limit(0)]
    n_remaining = conflicts_df.count()
    while n_remaining:
        resolved_df = _resolve_first_holders(conflicts_df)
        rejected_dfs.append(resolved_df.filter("lost").select("holder"))
        conflicts_df = _with_holder_bounds(
            conflicts_df.join(resolved_df, "holder", "left_anti").select(
                "item", "holder"
            )
        )
        n_previous = n_remaining
        n_remaining = conflicts_df.count()
        if 2 * n_remaining > n_previous:
            return union_all(
                [*rejected_dfs, _resolve_conflicts_sequentially(conflicts_df)]
            )
    return union_all(rejected_dfs)


def _with_holder_bounds(claims_df: DataFrame) -> DataFrame:
    """Apply `deduplicate_shared_items` and add each item's minimum (`first`) and maximum (`last`) holder."""
    conflicts_df = materialize(deduplicate_shared_items(claims_df))
    bounds_df = conflicts_df.groupBy("item").agg(
        F.min("holder").alias("first"), F.max("holder").alias("last")
    )
    return materialize(conflicts_df.join(bounds_df, "item"))


def _resolve_first_holders(conflicts_df: DataFrame) -> DataFrame:
    """Return the holders that rank first for all their items, plus those that conflict with them (flagged `lost`)."""
    is_first = F.col("holder") == F.col("first")
    accepted_df = (
        conflicts_df.groupBy("holder")
        .agg(F.every(is_first).alias("wins"))
        .filter("wins")
    )
    assigned_df = conflicts_df.join(
        materialize(accepted_df.select(F.col("holder").alias("first"))),
        "first",
        "left_semi",
    )
    return materialize(
        assigned_df.select("holder", (~is_first).alias("lost")).distinct()
    )


def _resolve_conflicts_sequentially(conflicts_df: DataFrame) -> DataFrame:
    """Return the rejected holders by processing each connected component in holder order, within a single task."""
    components_df = connected_components(
        conflicts_df.select(F.col("holder").alias("a"), F.col("first").alias("b"))
    )
    sorted_claims_df = (
        conflicts_df.groupBy("holder")
        .agg(F.collect_list(F.struct("item", "last")).alias("wanted"))
        .join(components_df, F.col("holder") == F.col("node"), "left")
        .groupBy(F.coalesce("root", "holder"))
        .agg(F.sort_array(F.collect_list(F.struct("holder", "wanted"))).alias("line"))
    )

    def apply_claim(state: Column, claim: Column) -> Column:
        # Evict an item once its last holder has been processed, so the state stays small on long chains.
        assigned = F.filter(state["taken"], lambda item: item["last"] > claim["holder"])
        rejected_state = F.struct(
            assigned.alias("taken"),
            F.array_append(state["losers"], claim["holder"]).alias("losers"),
        )
        accepted_state = F.struct(
            F.concat(assigned, claim["wanted"]).alias("taken"),
            state["losers"].alias("losers"),
        )
        return F.when(
            F.arrays_overlap(state["taken"]["item"], claim["wanted"]["item"]),
            rejected_state,
        ).otherwise(accepted_state)

    state_type = (
        "struct<taken: array<struct<item: long, last: long>>, losers: array<long>>"
    )
    initial_state = F.struct(F.array(), F.array()).cast(state_type)
    return sorted_claims_df.select(
        F.explode(F.aggregate("line", initial_state, apply_claim)["losers"]).alias(
            "holder"
        )
    )
