"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's multiline reader uses one task per file, rewrites quoted line endings and masks invalid UTF-8 bytes. This
module lets files be read in splits instead. A line continues a record if and only if an odd number of quotes
precede it, so each block of lines needs only the quote and record counts of the preceding blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions import csv_fields
from hireledger.operators.lookups import broadcast_if_small
from hireledger.runtime.scratch import materialize

BLOCK_LINES = 1 << 14

_BLOCK_KEY_COLUMNS = ["file_id", "block_no"]


def join_quoted_lines(
    lines_df: DataFrame, lines_per_block: int = BLOCK_LINES
) -> tuple[DataFrame, DataFrame]:
    """Merge lines (`file_id`, `line_no`, `line_text`), split on line feeds only, into records with the same columns.

    In the result, `line_no` is the 1-based record number, and blank lines between records are skipped. Also returns
    the `file_id` of each malformed file: one with an unterminated quote, or a stray quote still open at the end of its
    line. Record boundaries in these files are ambiguous, so all of their records are excluded.
    """
    marked_df = materialize(_mark_record_starts(lines_df, lines_per_block))
    blocks_df = materialize(_compute_block_states(marked_df))
    malformed_files_df = blocks_df.filter("broken").select("file_id").distinct()
    valid_blocks_df = blocks_df.filter(~F.col("broken")).select(
        *_BLOCK_KEY_COLUMNS, "parity", "records_before"
    )
    record_no = F.col("records_before") + F.col("starts")[F.col("parity")]
    is_between_records = F.col("is_blank") & (
        F.col("parity") == F.col("quotes_before") % 2
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line_text")))["line_text"],
        "\n",
    )
    records_df = (
        marked_df.join(broadcast_if_small(valid_blocks_df), _BLOCK_KEY_COLUMNS)
        .filter(~is_between_records)
        .groupBy("file_id", record_no.alias("record_no"))
        .agg(record_text.alias("text"))
        .select(
            "file_id",
            F.col("record_no").alias("line_no"),
            _strip_carriage_return(F.col("text")).alias("line_text"),
        )
    )
    return materialize(records_df), malformed_files_df


def _mark_record_starts(lines_df: DataFrame, lines_per_block: int) -> DataFrame:
    """Add `starts`: running counts of record starts, assuming the block begins outside (0) or inside (1) quotes."""
    line = F.col("line_text")
    window = (
        Window.partitionBy(*_BLOCK_KEY_COLUMNS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts = [
        F.count_if(~F.col("is_blank") & (F.col("quotes_before") % 2 == parity)).over(
            window
        )
        for parity in (0, 1)
    ]
    return (
        lines_df.withColumn("block_no", F.floor(F.col("line_no") / lines_per_block))
        .withColumn(
            "quotes", F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
        )
        .withColumn("is_blank", csv_fields.is_blank(_strip_carriage_return(line)))
        .withColumn("quotes_before", F.sum("quotes").over(window) - F.col("quotes"))
        .withColumn("starts", F.array(*starts))
    )


def _compute_block_states(marked_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote `parity` and preceding record count, and flag malformed files as `broken`."""
    is_stray_quote = (F.col("quotes") % 2 == 1) & ~csv_fields.has_unclosed_quote(
        F.col("line_text")
    )
    stray_flags = F.array(
        *[
            F.bool_or((F.col("quotes_before") % 2 == parity) & is_stray_quote)
            for parity in (0, 1)
        ]
    )
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block_no")
    start_count = F.col("starts")[F.col("parity")]
    has_stray = F.col("strays")[F.col("parity")]
    return (
        marked_df.groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.max("starts").alias("starts"),
            stray_flags.alias("strays"),
        )
        .withColumn(
            "parity",
            ((F.sum("quotes").over(running_window) - F.col("quotes")) % 2).cast("int"),
        )
        .withColumn(
            "records_before", F.sum(start_count).over(running_window) - start_count
        )
        .withColumn(
            "broken",
            F.bool_or(has_stray).over(file_window)
            | (F.sum("quotes").over(file_window) % 2 == 1),
        )
    )


def _strip_carriage_return(text: Column) -> Column:
    """Remove a trailing carriage return. Operates on bytes because the text may not be valid UTF-8."""
    stripped = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    return F.when(text.endswith("\r"), stripped).otherwise(text)
