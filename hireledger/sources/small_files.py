"""List and read directory trees with large numbers of small files on the executors.

Spark's built-in readers hold every path on the driver, look up each input path again and pack only a few dozen
files into a task. Here the file listing is a DataFrame, and each task reads the files in its partition.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.shaping import union_all
from hireledger.runtime.filesystem import Folder
from hireledger.runtime.literals import create_local_df
from hireledger.runtime.scratch import materialize

_LISTING_SCHEMA = "file_path string, size long, modified_ms long"
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 128 << 20
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20


def list_files_recursively(spark: SparkSession, root_folder: Folder) -> DataFrame:
    """List the relative `file_path`, `size` and `modified_ms` of all files under `root_folder`, including hidden ones.

    Traverses breadth-first, listing each level in parallel. Storage only Hadoop can access is listed on the driver.
    """
    if not root_folder.is_open_to_tasks():
        return create_local_df(spark, root_folder.list_files(), _LISTING_SCHEMA)
    list_entries = root_folder.lister()

    def list_partition(batches):
        entries = (
            entry
            for batch in batches
            for folder in batch[0].to_pylist()
            for entry in list_entries(folder)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*chunk)), names=["file_path", "size", "modified_ms"]
            )

    is_folder = F.col("file_path").endswith("/")
    file_dfs = []
    folders_df = create_local_df(spark, [("",)], "file_path string")
    num_folders = 1
    while num_folders:
        num_tasks = min(num_folders, 2 * spark.sparkContext.defaultParallelism)
        level_df = materialize(
            folders_df.repartition(num_tasks).mapInArrow(
                list_partition, _LISTING_SCHEMA
            )
        )
        file_dfs.append(level_df.filter(~is_folder))
        folders_df = level_df.filter(is_folder).select("file_path")
        num_folders = folders_df.count()
    return union_all(file_dfs)


def read_listed_files(files_df: DataFrame, root_folder: Folder) -> DataFrame:
    """Return the `file_path`, `modified_ms` and full `content` of files listed by `list_files_recursively`.

    Tasks must have direct access to `root_folder`. Files ending in `.gz`, `.bz2`, `.lz4` or `.zst` are decompressed.
    """
    filesystem, root_path = root_folder.for_tasks()

    def read_partition(batches):
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                with filesystem.open_input_stream(f"{root_path}/{path}") as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_files, total_bytes = files_df.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_files, parallelism),
        num_files // _FILES_PER_TASK + 1,
        total_bytes // _BYTES_PER_TASK + 1,
    )
    df = (
        files_df.select("file_path", "modified_ms")
        .repartition(num_tasks, "file_path")
        .sortWithinPartitions("file_path")
    )
    return df.mapInArrow(
        read_partition, "file_path string, modified_ms long, content binary"
    )
