"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it for every suffix of
the benchmark. The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size, and the corpus
is scanned once per block. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import pack_columns, store, unpack_columns
from hireledger.llm.suffix_array import SuffixSearch
from hireledger.llm.words import (
    ALPHANUMERIC,
    list_array,
    map_texts,
    concat_ranges,
    split_words,
    struct_array,
    iter_text_chunks,
)
from hireledger.operators.numbering import with_prefix_sums
from hireledger.operators.shaping import union_all

NGRAM_SIZE = 13
MIN_OVERLAP_RATIO = Fraction(1, 20)
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = NGRAM_SIZE,
    min_overlap_ratio: Fraction = MIN_OVERLAP_RATIO,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row of `docs` with its word overlap against the items in `benchmark` (`item_id`, `text`).

    A word is a hit if it is part of an exact match of at least `window` words, or of an entire shorter item. Adds or
    replaces the columns `n_words`, `n_hit`, `spans` (runs of hits, as zero-based `start` and `length`), `items`
    (distinct matching ids, as sorted strings) and `contaminated` (the hit ratio is non-zero and at least
    `min_overlap_ratio`). Null texts in either input have no words, and a null item id is reported as "null".
    """
    matches = _find_benchmark_matches(docs, benchmark, window, block_bytes)
    hit_positions = F.sort_array("hit")
    next_positions = F.transform(F.sort_array("hit"), lambda pos: pos + 1)
    spans = F.zip_with(
        F.array_except(hit_positions, next_positions),
        F.array_except(next_positions, hit_positions),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    result_columns = {
        "n_hit": F.size("hit").cast("long"),
        "spans": spans,
        "items": F.sort_array("items"),
        "contaminated": _is_contaminated(min_overlap_ratio),
    }
    return unpack_columns(
        matches.withColumns(result_columns), "n_words", *result_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = NGRAM_SIZE,
    min_overlap_ratio: Fraction = MIN_OVERLAP_RATIO,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    return unpack_columns(
        _find_benchmark_matches(docs, benchmark, window, block_bytes).filter(
            ~_is_contaminated(min_overlap_ratio)
        )
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find each item's longest exact match in the corpus, of any length. Items with no matching word are omitted.

    Returns `item_id` as a string, `length` in words, `item_start`, `doc_id` and `doc_start`. Ties are broken by
    lowest `item_start`, then lowest integer `doc_id` (nulls first), then lowest `doc_start`.
    """
    schema = "item_id string, length long, item_start long, doc_id long, doc_start long"
    corpus = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    shard_matches = [
        corpus.mapInArrow(partial(_find_longest_matches_per_shard, block), schema)
        for block in blocks
    ]
    best_match = F.min(
        F.struct(
            (-F.col("length")).alias("rank"),
            "length",
            "item_start",
            "doc_id",
            "doc_start",
        )
    )
    return (
        union_all(shard_matches)
        .groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
        .drop("rank")
    )


def _is_contaminated(min_overlap_ratio: Fraction) -> Column:
    n_hit = F.size("hit").cast("long")
    return (n_hit > 0) & (
        n_hit * min_overlap_ratio.denominator
        >= F.col("n_words") * min_overlap_ratio.numerator
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each packed `row` with `n_words`, matched word positions (`hit`) and matched item ids (`items`)."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    df = pack_columns(
        docs, hit=F.array().cast("array<int>"), items=F.array().cast("array<string>")
    )
    schema = "n_words long, hit array<int>, items array<string>"
    for block_index, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        block_matches = map_texts(
            partial(_search_shard, block, window),
            F.col("row.text"),
            schema,
            SHARD_BYTES,
        )
        # Materialise between blocks so that each task holds only one block at a time.
        df = (store(df) if block_index else df).withColumn("found", block_matches)
        merged_columns = (
            F.array_union(name, f"found.{name}").alias(name)
            for name in ("hit", "items")
        )
        df = df.select("row", "found.n_words", *merged_columns)
    return df


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield the benchmark as one or more broadcast `(ids, texts)` blocks, each at most `block_bytes` plus one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias(
        "item_id"
    )
    items = benchmark.select(item_id, F.col("text").cast("binary")).dropna().distinct()
    item_bytes = (F.octet_length("item_id") + F.octet_length("text")).cast("long")
    items_with_offsets = with_prefix_sums(
        items, ["item_id", "text"], {"before": item_bytes}
    )
    blocks_df = store(
        items_with_offsets.withColumn(
            "block", F.floor(F.col("before") / block_bytes)
        ).hint("rebalance")
    )
    for block_id in sorted(blocks_df.agg(F.collect_set("block")).first()[0]) or [0]:
        block = blocks_df.filter(F.col("block") == block_id).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            (block["item_id"].to_pylist(), block["text"].to_pylist())
        )


def _search_shard(block: Broadcast, window: int, texts: list[bytes]) -> pa.StructArray:
    item_ids, item_texts = block.value
    shard = split_words(texts, ALPHANUMERIC)
    items = split_words(item_texts, ALPHANUMERIC)
    search = SuffixSearch(shard, items)
    word_to_item = items.owners()
    widths = np.minimum(items.counts(), window)[word_to_item]
    # A long enough match means the suffix's leading n-gram occurs. Other documents may match only that n-gram.
    starts = np.flatnonzero(search.longest().lengths >= widths)
    ngrams, start_to_ngram = np.unique(
        np.column_stack(search.match(starts, widths[starts])),
        axis=0,
        return_inverse=True,
    )
    ngram_lengths, low, high = ngrams.T
    match_to_ngram = np.repeat(np.arange(len(ngrams)), high - low)
    doc_indexes, doc_offsets = search.index.locate(concat_ranges(low, high - low))

    match_starts = shard.bounds[doc_indexes] + doc_offsets
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(shard.hashes) + 1)
        for positions in (match_starts, match_starts + ngram_lengths[match_to_ngram])
    )
    hit_positions = np.flatnonzero(np.cumsum(start_counts - end_counts))
    n_hit = np.diff(np.searchsorted(hit_positions, shard.bounds))

    items_by_ngram = defaultdict(set)
    items_by_doc = [set() for _ in texts]
    for ngram_index, item_index in zip(
        start_to_ngram.ravel().tolist(), word_to_item[starts].tolist(), strict=True
    ):
        items_by_ngram[ngram_index].add(item_ids[item_index])
    for ngram_doc_key in np.unique(match_to_ngram * len(texts) + doc_indexes).tolist():
        items_by_doc[ngram_doc_key % len(texts)] |= items_by_ngram[
            ngram_doc_key // len(texts)
        ]
    return struct_array(
        n_words=shard.counts(),
        hit=list_array(
            (hit_positions - np.repeat(shard.bounds[:-1], n_hit)).astype(np.int32),
            n_hit,
        ),
        items=pa.array(map(list, items_by_doc), pa.list_(pa.string())),
    )


def _find_longest_matches_per_shard(block: Broadcast, batches):
    item_ids, item_texts = block.value
    items = split_words(item_texts, ALPHANUMERIC)
    nonempty_items = np.flatnonzero(items.counts())
    for batch in batches:
        batch = batch.sort_by("doc_id", null_placement="at_start")
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], SHARD_BYTES):
            search = SuffixSearch(split_words(texts, ALPHANUMERIC), items)
            lengths, low, high = search.longest()
            best_starts = np.lexsort((-lengths, items.owners()))[
                items.bounds[nonempty_items]
            ]
            matched_items, best_starts = (
                nonempty_items[lengths[best_starts] > 0],
                best_starts[lengths[best_starts] > 0],
            )
            suffix_ranks = [
                low[start] + search.index.suffixes[low[start] : high[start]].argmin()
                for start in best_starts
            ]
            doc_indexes, doc_offsets = search.index.locate(
                np.array(suffix_ranks, np.int64)
            )
            yield pa.record_batch(
                {
                    "item_id": pa.array(item_ids, pa.string()).take(matched_items),
                    "length": lengths[best_starts],
                    "item_start": best_starts - items.bounds[matched_items],
                    "doc_id": batch["doc_id"].take(row_offset + doc_indexes),
                    "doc_start": doc_offsets,
                }
            )
            row_offset += len(texts)
