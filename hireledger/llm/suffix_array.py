"""A word-level suffix array over one shard of texts, with vectorised batch search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hireledger.llm.words import WordBatch, run_start_mask


class SuffixMatches(NamedTuple):
    """The match length in words and the matching suffix array rows `low:high` for each query suffix."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The suffixes of `words`, sorted by at least their first `depth` words using prefix doubling.

    Each text ends with a unique sentinel, so matches never cross text boundaries. `ranks[k][p]` is the first row whose
    suffix starts with the same 2^k words as the suffix at position `p`. Each round re-sorts only the tied suffixes.
    """

    def __init__(self, words: WordBatch, depth: int):
        word_order = np.argsort(words.hashes)
        self.vocabulary = words.hashes[word_order]
        self.text_starts = words.bounds + np.arange(len(words.bounds))
        self.suffixes = np.concatenate(
            [word_order + words.owners()[word_order], self.text_starts[1:] - 1]
        )
        rank = np.empty(len(self.suffixes), np.int32)
        rank[self.suffixes[len(word_order) :]] = np.arange(len(word_order), len(rank))
        tied_rows = self._rank_rows(rank, np.arange(len(word_order)), self.vocabulary)
        self.ranks = [rank]
        while (prefix_length := 1 << len(self.ranks) - 1) < depth:
            if len(tied_rows):
                positions = self.suffixes[tied_rows]
                keys = (
                    rank[positions].astype(np.int64) << 32
                    | rank[positions + prefix_length]
                )
                order = np.argsort(keys)
                self.suffixes[tied_rows] = positions[order]
                rank = rank.copy()
                tied_rows = self._rank_rows(rank, tied_rows, keys[order])
            self.ranks.append(rank)

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset at which each row's suffix starts."""
        text_indices = (
            np.searchsorted(self.text_starts, self.suffixes[rows], side="right") - 1
        )
        return text_indices, self.suffixes[rows] - self.text_starts[text_indices]

    def narrow(
        self, matches: SuffixMatches, level: int, target_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each match's row range for the suffixes whose next 2^level words have the target rank."""
        bounds = []
        for min_ranks in (target_ranks, target_ranks + 1):
            low = matches.low.copy()
            high = matches.high.copy()
            active = np.flatnonzero(low < high)
            while len(active):
                middle = (low[active] + high[active]) // 2
                is_below = (
                    self.ranks[level][self.suffixes[middle] + matches.lengths[active]]
                    < min_ranks[active]
                )
                low[active[is_below]], high[active[~is_below]] = (
                    middle[is_below] + 1,
                    middle[~is_below],
                )
                active = active[low[active] < high[active]]
            bounds.append(low)
        return bounds[0], bounds[1]

    def _rank_rows(
        self, rank: np.ndarray, rows: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Rank the suffixes of `rows` by their sorted `keys`, and return the rows that are still tied."""
        is_run_start = run_start_mask(keys)
        rank[self.suffixes[rows]] = np.maximum.accumulate(
            np.where(is_run_start, rows, 0)
        )
        return rows[~(is_run_start & np.roll(is_run_start, -1))]


class SuffixSearch:
    """Search a shard for every suffix of a batch of query texts.

    Query n-grams of 1, 2, 4, ... words are located first, each by combining its two halves. A match of any length is
    then built from these n-grams in O(log length) searches.
    """

    def __init__(self, shard: WordBatch, queries: WordBatch):
        self.words_left = queries.bounds[1:][queries.owners()] - np.arange(
            len(queries.hashes)
        )
        self.index = SuffixArray(shard, queries.counts().max(initial=1))
        low, high = (
            np.searchsorted(self.index.vocabulary, queries.hashes, side)
            for side in ("left", "right")
        )
        self._runs = [(low, high)]
        for level in range(len(self.index.ranks) - 1):
            half_length, found = 1 << level, low < high
            starts = np.flatnonzero(
                found
                & np.roll(found, -half_length)
                & (self.words_left >= 2 * half_length)
            )
            first_halves = SuffixMatches(
                np.full(len(starts), half_length), low[starts], high[starts]
            )
            bounds = self.index.narrow(first_halves, level, low[starts + half_length])
            low = np.zeros_like(low)
            high = np.zeros_like(high)
            low[starts], high[starts] = bounds
            self._runs.append((low, high))

    def longest(self) -> SuffixMatches:
        """Return the longest prefix match in the shard for every query suffix."""
        return self.match(np.arange(len(self.words_left)), self.words_left)

    def match(self, starts: np.ndarray, max_lengths: np.ndarray) -> SuffixMatches:
        """Return the longest prefix match, up to `max_lengths` words, for the query suffixes at `starts`."""
        lengths, low, high = np.zeros((3, len(starts)), np.int64)
        for level, (ngram_low, ngram_high) in reversed(list(enumerate(self._runs))):
            active = np.flatnonzero(lengths + (1 << level) <= max_lengths)
            new_low, new_high = (
                bounds[starts[active] + lengths[active]]
                for bounds in (ngram_low, ngram_high)
            )
            needs_narrowing = (new_low < new_high) & (lengths[active] > 0)
            prefixes = SuffixMatches(
                *(values[active[needs_narrowing]] for values in (lengths, low, high))
            )
            new_low[needs_narrowing], new_high[needs_narrowing] = self.index.narrow(
                prefixes, level, new_low[needs_narrowing]
            )
            is_extended = new_low < new_high
            lengths[active[is_extended]] += 1 << level
            low[active[is_extended]], high[active[is_extended]] = (
                new_low[is_extended],
                new_high[is_extended],
            )
        return SuffixMatches(lengths, low, high)
