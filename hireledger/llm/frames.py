"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.lookups import join_salted
from hireledger.operators.numbering import number_rows
from hireledger.runtime.filesystem import escape_glob
from hireledger.runtime.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise `rows` as Parquet, by default in the cluster's shared scratch directory, and read them back.

    Upstream shuffle files are no longer needed once the write completes, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit, except the single result passed to the yielded function."""
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        yield partial(store, path=result_path)


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with the added `temp_columns`."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_columns(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, which replace any columns of the same name."""
    input_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def deterministic_uniform(seed: int, *values: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) derived only from `seed` and `values`, stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of at most `max_rows` rows, prefiltering before the single-task limit."""
    random_value = deterministic_uniform(seed, key)
    return (
        rows.filter(random_value < 1.25 * max_rows / max(rows.count(), 1))
        .orderBy(random_value)
        .limit(max_rows)
    )


def number_rows_within_group(
    rows: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row number within each non-null group. Large groups are split across tasks.

    Rows that tie on `order_by` are numbered in arbitrary order.
    """
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    numbered_df = number_rows(
        with_partition_id, [group_col, *order_by, "_origin"], output_col
    )
    group_stats = store(
        numbered_df.groupBy(group_col).agg(
            F.min(output_col).alias("_first"), F.count("*").alias("_rows")
        )
    )
    joined_df = join_salted(
        numbered_df, group_stats, [group_col], size="_rows", spread_by=output_col
    )
    return joined_df.withColumn(output_col, F.col(output_col) - F.col("_first")).drop(
        "_origin", "_first", "_rows"
    )
