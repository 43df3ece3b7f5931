"""Detect near-duplicate files without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.csv_fields import is_blank
from hireledger.functions.text import digest
from hireledger.operators.claims import deduplicate_shared_items
from hireledger.operators.lookups import broadcast_if_small
from hireledger.runtime.scratch import materialize
from hireledger.sources.csv_files import CsvSource

# A sketch keeps 2^13 line hashes: exact up to that many lines, with a standard error under 0.006 beyond that.
_SKETCH_BITS = 13
# Lines sampled per file to find candidates. A pair that shares a fifth of its lines shares about 200 of these.
_PROBE_LINES = 1024
# Sampling can underestimate overlap, so candidates only need to reach this fraction of the requested threshold.
_SAMPLING_MARGIN = 2 / 3
_FILES_PER_BLOCK = 256


def find_overlapping_files(
    source: CsvSource, file_name: str, min_overlap: float = 0.15
) -> DataFrame:
    """Return the pairs of matching files (`file_a` < `file_b`) whose estimated `overlap` is at least `min_overlap`.

    Overlap is the Jaccard similarity of the files' distinct lines. Each file is aggregated map-side into a
    fixed-size theta sketch. Files with identical sketches are deduplicated for the comparison and expanded again
    in the result. Sketches are compared only for candidate pairs.
    """
    lines = (
        source.lines_of(source.files_named(file_name))
        .filter(~is_blank(F.col("line_text")))
        .select(F.col("file_id").alias("holder"), F.xxhash64("line_text").alias("item"))
    )
    sketches = materialize(
        lines.groupBy("holder").agg(
            F.theta_sketch_agg("item", _SKETCH_BITS).alias("sketch")
        )
    )
    files = sketches.select(
        "holder",
        digest("sketch").alias("content"),
        F.theta_sketch_estimate("sketch").alias("n"),
    )
    distinct_files = materialize(
        files.groupBy("content").agg(
            F.min("holder").alias("holder"), F.max("n").alias("lines")
        )
    )
    candidates = _find_candidate_pairs(
        lines, broadcast_if_small(distinct_files.drop("content")), min_overlap
    )
    similar_pairs = _compare(candidates, sketches).filter(
        F.col("overlap") >= min_overlap
    )

    copies = (
        files.withColumnRenamed("holder", "file")
        .join(distinct_files, "content")
        .select("holder", "file")
    )
    return (
        similar_pairs.union(distinct_files.select("holder", "holder", F.lit(1.0)))
        .join(copies.toDF("a", "copy_a"), "a")
        .join(copies.toDF("b", "copy_b"), "b")
        .filter((F.col("a") != F.col("b")) | (F.col("copy_a") < F.col("copy_b")))
        .select(
            F.least("copy_a", "copy_b").alias("file_a"),
            F.greatest("copy_a", "copy_b").alias("file_b"),
            "overlap",
        )
    )


def _compare(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add the `overlap` of files `a` and `b`. Intersecting with the union gives both counts the same sampling rate."""
    union_sketch = F.theta_union("sketch_a", "sketch_b", _SKETCH_BITS)
    intersection_sketch = F.theta_intersection(
        F.theta_intersection("sketch_a", "sketch_b"), union_sketch
    )
    return (
        pairs.join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .select(
            "a",
            "b",
            (
                F.theta_sketch_estimate(intersection_sketch)
                / F.theta_sketch_estimate(union_sketch)
            ).alias("overlap"),
        )
    )


def _find_candidate_pairs(
    lines: DataFrame, line_counts: DataFrame, min_overlap: float
) -> DataFrame:
    """Use prefix filtering to find file pairs that share one of their less frequent sampled lines.

    Hash-based sampling selects the same lines in every file. Two files with Jaccard similarity t share at least t of
    the larger file's lines and 2t / (1 + t) of the smaller file's. Each can skip that fraction of its most frequent
    lines and the pair still matches (Xiao et al., 2008). Boilerplate common to all files therefore produces no
    candidates unless it alone nearly reaches the overlap threshold.
    """
    is_sampled = F.shiftrightunsigned("item", 1) / float(
        2**63
    ) <= _PROBE_LINES / F.col("lines")
    sampled_lines = materialize(
        lines.join(line_counts, "holder")
        .filter(is_sampled)
        .select("holder", "lines", "item")
        .distinct()
    )
    line_frequencies = materialize(
        sampled_lines.groupBy("item").agg(F.count("*").alias("holders"))
    )
    file_window = Window.partitionBy("holder")
    frequency_rank = F.row_number().over(
        file_window.orderBy(F.desc("holders"), "item")
    ) / F.count("*").over(file_window)
    in_larger_prefix, in_smaller_prefix = (
        F.col("commonness") >= _SAMPLING_MARGIN * fraction
        for fraction in (min_overlap, 2 * min_overlap / (1 + min_overlap))
    )
    prefix_lines = (
        sampled_lines.join(line_frequencies, "item")
        .withColumn("commonness", frequency_rank)
        .filter(in_larger_prefix)
    )
    entry = F.struct("lines", "holder", in_smaller_prefix.alias("as_smaller")).alias(
        "holder"
    )
    inverted_index = deduplicate_shared_items(
        materialize(prefix_lines.filter(F.col("holders") > 1).select("item", entry))
    )
    pairs = _self_join_in_blocks(inverted_index)
    size_filter = (F.col("small") < F.col("big")) & (
        F.col("small.lines") >= min_overlap * F.col("big.lines")
    )
    return (
        pairs.filter(size_filter)
        .select(F.col("small.holder").alias("a"), F.col("big.holder").alias("b"))
        .distinct()
    )


def _self_join_in_blocks(entries: DataFrame) -> DataFrame:
    """Self-join on `item`, pairing each `holder` flagged `as_smaller` (`small`) with every `holder` (`big`).

    To avoid skew, each item's files are hashed into blocks and each pair of blocks gets its own join key. This
    spreads a line that appears in many files across many tasks.
    """
    block_counts = materialize(
        entries.groupBy("item").agg(
            F.ceil(F.count("*") / _FILES_PER_BLOCK).alias("blocks")
        )
    )
    entries_with_counts = entries.join(broadcast_if_small(block_counts), "item")
    block_id = F.pmod(F.xxhash64("holder"), "blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    join_keys = ["item", "small_block", "big_block"]
    small = (
        entries_with_counts.filter("holder.as_smaller")
        .select("item", block_id, all_block_ids, "holder")
        .toDF(*join_keys, "small")
    )
    big = entries_with_counts.select("item", all_block_ids, block_id, "holder").toDF(
        *join_keys, "big"
    )
    return small.join(big.hint("merge"), join_keys)
