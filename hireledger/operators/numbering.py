"""Gapless row numbers and running totals in a global order, without a global window.

A window over all rows, or over one large file, runs in a single task. Instead, rows are range-partitioned by the
sort key. Each partition is numbered independently and then offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.runtime.scratch import checkpoint
from hireledger.tables import KEY

# `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a 1-based row number as `output_col`, ordered by `order_by`. The sort key must be unique."""
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    partitioned_df = checkpoint(
        _partition_by_range(df, order_by).withColumn(output_col, local_row_number)
    )
    offsets = _collect_partition_offsets(partitioned_df, {output_col: F.lit(1)})
    return partitioned_df.withColumn(
        output_col, _partition_offset(offsets, output_col) + F.col(output_col)
    ).drop("_range")


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Add each weight's exclusive prefix sum (its total over all preceding rows). `order_by` must be unique."""
    return with_partitioned_prefix_sums(
        materialize_range_partitions(df, order_by), order_by, weights
    ).drop("_range")


def materialize_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Checkpoint rows with their `_range` partition id, so `with_partitioned_prefix_sums` calls can share one sort."""
    return checkpoint(_partition_by_range(df, order_by))


def with_partitioned_prefix_sums(
    partitioned_df: DataFrame, order_by: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Like `with_prefix_sums`, but for the output of `materialize_range_partitions`. Keeps the `_range` column."""
    offsets = _collect_partition_offsets(partitioned_df, weights)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: _partition_offset(offsets, name) + F.sum(weight).over(window) - weight
        for name, weight in weights.items()
    }
    # Give each range its own task; hash partitioning could put several ranges in one partition.
    return partitioned_df.repartitionById(len(offsets), "_range").withColumns(
        prefix_sums
    )


def assign_ids(
    df: DataFrame, blocks_df: DataFrame, on: Sequence[str], position_col: str
) -> DataFrame:
    """Assign consecutive ids within each block, starting at the block's `first_id` and ordered by `position_col`.

    The join key `on` identifies a block, which must fit in one task. Rows with no match in `blocks_df` are dropped.
    """
    row_number = F.row_number().over(Window.partitionBy(*on).orderBy(position_col))
    return (
        df.join(blocks_df.select(*on, "first_id"), list(on))
        .withColumn(KEY, F.col("first_id") + (row_number - 1))
        .drop("first_id")
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df`. Every query resamples the bounds, so checkpoint the result before reusing it."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", F.spark_partition_id())


def _collect_partition_offsets(
    partitioned_df: DataFrame, weights: Mapping[str, Column]
) -> list[dict[str, int]]:
    """Return the cumulative weights before each partition, then the grand totals. Collects one row per partition."""
    sums_df = partitioned_df.groupBy("_range").agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    partition_sums = {row["_range"]: row for row in sums_df.collect()}
    zeros = dict.fromkeys(weights, 0)
    offsets = [zeros]
    for partition_id in range(max(partition_sums, default=0) + 1):
        offsets.append(
            {
                name: offsets[-1][name] + partition_sums.get(partition_id, zeros)[name]
                for name in weights
            }
        )
    return offsets


def _partition_offset(offsets: list[dict[str, int]], name: str) -> Column:
    offset_literals = ", ".join(f"{offset[name]}L" for offset in offsets)
    return F.expr(f"array({offset_literals})[_range]")
