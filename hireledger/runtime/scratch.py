"""Intermediate results that outlive executors, kept in the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hireledger.runtime.filesystem import Folder, escape_glob, generate_unique_name

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_scratch: dict[str, str] = {}


def is_single_process(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to local disk in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hireledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or otherwise on application exit."""
    parent_dir = _scope.get()
    if parent_dir is None:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _application_scratch:
            _application_scratch[shared_dir] = (
                Folder(spark, shared_dir).temporary().root
            )
        parent_dir = _application_scratch[shared_dir]
    return f"{parent_dir}/{generate_unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so that it does not accumulate in long-running jobs."""
    temp_dir = Folder(spark, get_shared_folder(spark)).temporary()
    token = _scope.set(temp_dir.root)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to scratch space as Parquet and read them back, using the `spark` session if provided.

    Downstream queries get column pruning and accurate size statistics, so Spark broadcasts the result only when it
    is small and can otherwise apply skew join optimization.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint, preserving partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
