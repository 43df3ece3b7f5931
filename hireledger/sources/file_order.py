"""Track the source file and row position of scanned rows.

Spark reads a large file in multiple splits with no ordering guarantee between them, but generated ids must follow
the source order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.operators.lookups import broadcast_if_small
from hireledger.runtime.filesystem import Folder
from hireledger.runtime.scratch import materialize

_PART_FILE_PATTERN = r"/(?:part-(\d{5,})[^/]*|_SUCCESS)\z"


def relative_path(uri: Column, folder: Folder) -> Column:
    """Convert a percent-encoded file `uri` to a decoded path relative to `folder`."""
    encoded_path = F.regexp_replace(uri, f"{_build_folder_uri_pattern(folder)}/", "")
    # Escape "+": it is a literal in a URI, but `url_decode` would decode it as a space.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def logical_file_path(path: Column) -> Column:
    """Return the parent folder of a Spark/Hadoop `part-<n>` or `_SUCCESS` file, and any other path unchanged."""
    return F.regexp_replace(path, _PART_FILE_PATTERN, "")


def folder_uri(uri: Column, folder: Folder) -> Column:
    """Extract the prefix of `uri` that corresponds to `folder`."""
    return F.regexp_extract(uri, _build_folder_uri_pattern(folder), 0)


def with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Add the `uri` and `split_start` of each row to a batch or streaming file scan."""
    return scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def with_read_order(df: DataFrame) -> DataFrame:
    """Add a hashed `split_id` and a `read_no` that increases within each split. `df` must come directly from a scan."""
    return df.withColumns(
        {
            "split_id": F.xxhash64("uri", "split_start"),
            "read_no": F.monotonically_increasing_id(),
        }
    )


def with_positions(df: DataFrame, file_key: Column) -> DataFrame:
    """Replace the `with_split_metadata` and `with_read_order` columns with `file_key` and a 1-based `position`.

    `file_key` is an expression over `uri` that identifies a row's file. `df` must be materialized, because a rescan
    may produce different splits. Rows need no shuffle: each split's offset depends only on the preceding row counts.
    """
    split_columns = ["uri", "split_start", "split_id"]
    part_no = F.regexp_extract("uri", _PART_FILE_PATTERN, 1)
    file_window = Window.partitionBy("file_key").orderBy(
        F.length(part_no), *split_columns
    )
    preceding_row_count = F.sum("size").over(file_window) - F.col("size")
    offsets_df = (
        df.groupBy(*split_columns)
        .agg(F.count("*").alias("size"), F.min("read_no").alias("first_read"))
        .withColumn("file_key", file_key)
        .select(
            "split_id",
            "file_key",
            (preceding_row_count - F.col("first_read") + 1).alias("shift"),
        )
    )
    return (
        df.join(broadcast_if_small(materialize(offsets_df)), "split_id")
        .withColumn("position", F.col("read_no") + F.col("shift"))
        .drop(*split_columns, "read_no", "shift")
    )


def _build_folder_uri_pattern(folder: Folder) -> str:
    """Build a regex that matches the folder's URI by depth, regardless of how its path segments are encoded."""
    return rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{folder.depth}}}"
