"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in expressions only.

A row's shard follows from its key and the number of shards; there is no ring or table. When a shard is appended,
it takes an equal share from all others and no other row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import (
    number_rows_within_group,
    pack_columns,
    store,
    unpack_columns,
)

# The multiplier of the algorithm's published 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = (1 << 32) - 1
# A key jumps about ln(n_shards) times. Even for 2^31 shards, this many jumps have a chance below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """The shard, from 0, of a non-null 64-bit `key`; bit for bit the published function."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("n_shards must be a positive 32-bit integer")

    def state(high: Column, low: Column, shard: Column, ahead: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            ahead.alias("ahead"),
        )

    def jump(now: Column, _: Column) -> Column:
        high, low = _next_lcg_state(now["high"], now["low"])
        ahead = F.floor(
            (now["ahead"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            now["ahead"] < n_shards, state(high, low, now["ahead"], ahead)
        ).otherwise(now)

    zero = F.lit(0).cast("long")
    start = state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), zero, zero
    )
    jumps = F.array_repeat(F.lit(0), min(n_shards, _MAX_JUMPS))
    return F.aggregate(jumps, start, jump, lambda end: end["shard"].cast("int"))


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """The shard of a key of any type. Equal keys, null included, share a shard."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(rows: DataFrame, n_shards: int, *, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the row's place in its shard, replacing columns of those names.

    Slots count from 0 without gaps in key order, null first. Repeated rows each get one; rows with equal keys
    get theirs in any order. No shard is gathered in one task.
    """
    placed = store(
        pack_columns(rows, key=F.col(key), shard=shard_for_key(key, n_shards))
    )
    return unpack_columns(
        number_rows_within_group(placed, "shard", ["key"], "slot"), "shard", "slot"
    )


def find_rows_to_reshard(
    rows: DataFrame, n_shards: int, new_n_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """The rows whose `shard` differs from their `new_shard` when the number of shards changes. Needs no shuffle."""
    both = rows.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            "new_shard": shard_for_key(key, new_n_shards),
        }
    )
    return both.filter(F.col("shard") != F.col("new_shard"))


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """`value * _MULTIPLIER + 1` modulo 2^64, on 32-bit halves because ANSI arithmetic refuses to wrap."""
    # The multiplier's low half is taken as a negative number, so that no product leaves 63 bits.
    by_high = (_LCG_MULTIPLIER >> 32) + 1
    by_low = (_LCG_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
    bottom = low * by_low + 1
    top = F.shiftright(bottom, 32) + low * by_high + high * by_low
    return top.bitwiseAND(_LOW_32_BITS_MASK), bottom.bitwiseAND(_LOW_32_BITS_MASK)
