"""Join large, potentially skewed DataFrames to lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measured as Parquet size on disk: enough for the listing or the splits of about a million files.
BROADCAST_THRESHOLD_BYTES = 32 << 20

_MIN_ROWS_PER_SALT = 1000
_MAX_IN_LIST_KEYS = 1000


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a dimension, listing or catalog if its file size is within the threshold.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return (
        F.broadcast(lookup_df)
        if _estimate_size_bytes(lookup_df) <= BROADCAST_THRESHOLD_BYTES
        else lookup_df
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return the `rows` whose `column` value is in `keys_df`, using predicate pushdown to skip row groups.

    Small key sets are pushed down as an IN list. Larger ones use a min/max range filter followed by a semi join.
    """
    keys_df = keys_df.select(column).dropna()
    key_values = [key for (key,) in keys_df.take(_MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return rows.filter(F.col(column).isin(key_values))
    key_range = keys_df.agg(F.min(column), F.max(column)).first()
    return rows.filter(F.col(column).between(*key_range)).join(
        broadcast_if_small(keys_df.distinct()), column, "left_semi"
    )


def join_salted(
    rows: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    *,
    size: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to their materialized per-key aggregates, `groups`, salting hot keys to avoid skew.

    The `size` column of `groups` holds each key's row count, and there may be as many groups as rows. Salting is
    skipped if Spark would auto-broadcast `groups`. Otherwise, each key that would fill over half a shuffle partition
    is salted with a hash of the `spread_by` column, and its row in `groups` is replicated for every salt value.
    There are at most two hot keys per shuffle partition, which bounds the size of the hot key broadcast.
    """
    if (
        _estimate_size_bytes(groups)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    ):
        return rows.join(groups, list(on), how)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        (groups.agg(F.sum(size)).first()[0] or 0) / n_partitions / 2, _MIN_ROWS_PER_SALT
    )
    hot_keys_df = F.broadcast(
        groups.filter(F.col(size) > rows_per_salt).select(
            *on, F.ceil(F.col(size) / rows_per_salt).alias("_salts")
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(hot_keys_df, list(on), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), n_salts)
    )
    replicated_df = groups.join(hot_keys_df, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. It is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
