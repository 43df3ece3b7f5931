"""Read batch requests from files, each containing one JSON request body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.functions.dates import to_utc_timestamp_ntz
from hireledger.operators.shaping import union_all
from hireledger.runtime.filesystem import WATCH_OPTIONS, Folder, escape_glob, read_files
from hireledger.runtime.scratch import materialize
from hireledger.sources.file_order import relative_path
from hireledger.sources.small_files import list_files_recursively, read_listed_files

REQUEST_SCHEMA = "request_id long, received_at timestamp_ntz, body string"

# Spark treats file names starting with "_" or "." as hidden and will not read them.
_HIDDEN_NAME_PATTERN = r"(^|/)[_.][^/]*\z"
# Files with these extensions can only be decompressed by Spark's reader.
_HADOOP_CODEC_PATTERN = r"(?i)\.(deflate|snappy|lz4|gzip|zstd)\z"


def read_request_files(
    spark: SparkSession, folder: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read every file under `folder`, regardless of name, as one request with its modification time as `received_at`.

    `file_path` is relative, `request_id` is a hash of the full path, and `body` is null for empty files.
    Files whose `request_id` is in `skip` are excluded without being opened. The rest are materialized in scratch
    space, so reusing the result does not read them again.
    """
    source = Folder(spark, folder)
    files_df = list_files_recursively(spark, source)
    if skip is not None:
        files_df = materialize(
            files_df.join(
                skip.select("request_id"),
                _build_request_id(source) == F.col("request_id"),
                "left_anti",
            )
        )
    is_non_empty = F.col("size") > 0
    use_spark_reader = ~F.col("file_path").rlike(_HIDDEN_NAME_PATTERN)
    if source.is_open_to_tasks():
        use_spark_reader &= F.col("file_path").rlike(_HADOOP_CODEC_PATTERN)
    body_dfs = [_with_body(files_df.filter(~is_non_empty), F.lit(None))]
    if paths := [
        source.path(file.file_path)
        for file in files_df.filter(is_non_empty & use_spark_reader).collect()
    ]:
        body_dfs.append(
            _select_file_columns(
                read_files(spark, paths, "text", wholetext=True), source
            )
        )
    if not (
        remaining_df := files_df.filter(is_non_empty & ~use_spark_reader)
    ).isEmpty():
        body_dfs.append(
            _with_body(read_listed_files(remaining_df, source), F.col("content"))
        )
    return materialize(_to_requests(union_all(body_dfs), source))


def stream_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream requests like `read_request_files`. Empty and hidden files are skipped and require a batch run."""
    scan_df = spark.readStream.options(**WATCH_OPTIONS).text(
        escape_glob(folder), wholetext=True
    )
    source = Folder(spark, folder)
    return _to_requests(_select_file_columns(scan_df, source), source)


def _select_file_columns(scan_df: DataFrame, source: Folder) -> DataFrame:
    return scan_df.select(
        relative_path(F.col("_metadata.file_path"), source).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("body"),
    )


def _with_body(files_df: DataFrame, body: Column) -> DataFrame:
    modified_at = F.timestamp_millis("modified_ms")
    return files_df.select(
        "file_path", modified_at.alias("modified"), body.cast("string").alias("body")
    )


def _build_request_id(source: Folder) -> Column:
    return F.xxhash64(F.lit(source.root), "file_path")


def _to_requests(files_df: DataFrame, source: Folder) -> DataFrame:
    return files_df.select(
        _build_request_id(source).alias("request_id"),
        to_utc_timestamp_ntz(F.col("modified")).alias("received_at"),
        "body",
        "file_path",
    )
