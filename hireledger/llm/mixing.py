"""Mix sources to target weights by upsampling or downsampling their documents.

Only per-source totals are shuffled. Sources stay in a DataFrame throughout, so their number is not limited.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import (
    pack_columns,
    store,
    deterministic_uniform,
    unpack_columns,
)
from hireledger.operators.lookups import join_salted
from hireledger.operators.numbering import number_rows

# A transform that adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def named_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Weights:
    """Return a transform that looks up each source's weight in `weights`, defaulting to `otherwise`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(otherwise))))

    return add_weights


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Return a transform that assigns `weights` round-robin to the sources, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "rank",
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("rank") - 1) % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("unnamed", "rank")

    return add_weights


def plan_source_mix(
    docs: DataFrame,
    weight_fn: Weights,
    *,
    size: Column | None = None,
    scale: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Compute `source_rows`, `source_size`, `weight`, `target` size and sampling `rate` for each `source`.

    A budget of `scale` times the corpus size is allocated by weight. `size` is a document's token count and defaults
    to its word count; null counts as 0. Each target is capped at `max_rate` times the source's size. The excess is
    redistributed, and is dropped only if every source is capped. A null source is treated like any other. A source
    with zero size, or without a positive weight, gets rate 0.
    """
    n_tokens = F.coalesce(word_count("text") if size is None else size, F.lit(0))
    totals = docs.groupBy("source").agg(
        F.count("*").alias("source_rows"), F.sum(n_tokens).alias("source_size")
    )
    sources = weight_fn(store(totals))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_rate)
    allocation = weight * _solve_tokens_per_weight(sources, weight, cap, scale)
    rate = F.when(
        F.col("source_size") > 0,
        F.least(F.lit(float(max_rate)), allocation / F.col("source_size")),
    )
    return store(
        sources.withColumns(
            {"target": F.least(cap, allocation), "rate": rate.otherwise(0.0)}
        ).hint("rebalance")
    )


def sample_copy_counts(docs: DataFrame, plan: DataFrame, *, seed: int = 0) -> DataFrame:
    """Add `source_size`, `target`, `rate` and `copies` to each row, replacing columns of those names.

    `copies` is the integer part of the rate, plus one with probability equal to its fractional part. Sampling uses a
    hash of `seed` and `doc_id`, so it is deterministic and rows with equal ids, including null, share a random value.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source")
    packed = pack_columns(
        docs, key=join_key, draw=deterministic_uniform(seed, "doc_id")
    )
    joined = join_salted(
        packed,
        plan.withColumn("key", join_key),
        ["key"],
        size="source_rows",
        spread_by="draw",
        how="left",
    )
    min_copies = F.floor("rate")
    copies = F.coalesce(
        min_copies + (F.col("draw") < F.col("rate") - min_copies).cast("long"), F.lit(0)
    )
    return unpack_columns(
        joined.withColumn("copies", copies), "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, plan: DataFrame, *, seed: int = 0) -> DataFrame:
    """Resample `docs`, emitting each row unchanged the number of times given by `sample_copy_counts`."""
    with_copies = sample_copy_counts(
        pack_columns(docs, doc_id=F.col("doc_id"), source=F.col("source")),
        plan,
        seed=seed,
    )
    return unpack_columns(
        with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def _solve_tokens_per_weight(
    sources: DataFrame, weight: Column, cap: Column, scale: float
) -> float:
    """Find the tokens per unit weight by water-filling: each pass fixes capped sources and reallocates the rest."""
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (scale * total_size - (capped_size or 0))
                / uncapped_weight
            )
            <= level
        ):
            return level
        level = next_level
