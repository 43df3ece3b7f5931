"""Shingle sets, bottom-k sketches, and similarity search within a single task's block of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hireledger.llm.words import (
    NON_SPACE,
    combine_hashes,
    list_array,
    run_start_mask,
    split_words,
    struct_array,
)

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for sketching texts and detecting near duplicates.

    Each text is split on ASCII whitespace, with A-Z lowercased, and represented by the distinct 64-bit hashes of its
    shingles of `shingle_words` words. A shorter text has one shingle; a text without words has none. Two sets are
    linked if their Jaccard similarity is at least `threshold`. A sketch holds a set's `sketch_size` lowest hashes.
    Filtering pairs by their sketches has a false negative rate of at most `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie above 0 and at most at 1"
            )
        if self.least_overlap() < 1:
            raise ValueError("the sketch is too small for this threshold and miss rate")

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self) -> int:
        """Return the minimum number of shared hashes required in a pair's union sketch, given `miss_rate`."""
        k, t = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * t**n * (1 - t) ** (k - n) for n in range(k)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, NON_SPACE)
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that shingles never cross text boundaries and a short text still fills one shingle.
        padded = np.zeros(len(words.hashes) + pad_width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.hashes)) + pad_width * words.owners()] = words.hashes
        shingles = padded[: len(padded) - pad_width]
        for offset in range(1, pad_width + 1):
            shingles = combine_hashes(shingles, padded[offset : offset + len(shingles)])
        starts = words.bounds[:-1] + pad_width * np.arange(len(texts))
        ends = starts + np.maximum(words.counts() - pad_width, words.counts() > 0)
        sorted_hashes = (
            np.sort(shingles[start:end].view(np.int64))
            for start, end in zip(starts, ends, strict=True)
        )
        return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]

    def sketch(self, texts: list[bytes]) -> pa.StructArray:
        """Return the `size`, 128-bit `digest` and bottom-k `sketch` of each text's shingle set."""
        sets = self.sets(texts)
        return struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(xxhash.xxh3_128_digest(hashes) for hashes in sets),
            sketch=_to_list_array([hashes[: self.sketch_size] for hashes in sets]),
        )

    def shingles(self, texts: list[bytes]) -> pa.ListArray:
        return _to_list_array(self.sets(texts))

    def spanning_links(
        self, sets: list[np.ndarray], groups: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest that connects the `groups` containing similar sets.

        Candidate pairs are generated from sketch overlap, filtered by their union sketch, and verified with exact
        Jaccard similarity. Pairs already in the same connected component are skipped.
        """
        numerator, denominator = self.ratio()
        sizes = np.array([len(hashes) for hashes in sets])
        min_overlap = self.least_overlap()
        sketches = np.full((len(sets), self.sketch_size), _PADDING)
        for sketch, hashes in zip(sketches, sets, strict=True):
            sketch[: len(hashes)] = hashes[: self.sketch_size]
        overlaps = _count_pairwise_overlaps(sketches)
        min_intersection = -(-numerator * np.maximum.outer(sizes, sizes) // denominator)
        is_candidate = (overlaps >= np.minimum(min_intersection, min_overlap)) & (
            np.minimum.outer(sizes, sizes) >= min_intersection
        )

        links, components = [], groups.copy()
        # Start with the set that has the highest total overlap, since it connects most of the others at once.
        for i in np.argsort(-overlaps.sum(axis=1), kind="stable"):
            candidates = np.flatnonzero(is_candidate[i] & (components != components[i]))
            is_candidate[:, i] = False
            if len(candidates):
                shared_counts = _count_shared_in_union_sketch(
                    sketches[i], sketches[candidates]
                )
                candidates = candidates[
                    shared_counts
                    >= np.minimum(min_intersection[i, candidates], min_overlap)
                ]
            if len(candidates):
                intersections = _intersection_sizes(
                    sets[i], [sets[j] for j in candidates]
                )
                matched = np.unique(
                    components[
                        candidates[
                            denominator * intersections
                            >= numerator
                            * (sizes[i] + sizes[candidates] - intersections)
                        ]
                    ]
                )
                if len(matched):
                    components[np.isin(components, matched)] = components[i]
        for component in np.unique(components):
            min_group, *other_groups = np.unique(
                groups[components == component]
            ).tolist()
            links += [(group, min_group) for group in other_groups]
        return links


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(np.concatenate(arrays), [len(array) for array in arrays])


def _count_pairwise_overlaps(sketches: np.ndarray) -> np.ndarray:
    """Count the hashes shared by each pair of sketches, using an inverted index."""
    values, inverse, counts = np.unique(
        sketches.ravel(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1) & (values != _PADDING)
    entries = np.flatnonzero(is_shared[inverse])
    incidence = np.zeros((len(sketches), is_shared.sum()), np.float32)
    incidence[
        entries // sketches.shape[1], (np.cumsum(is_shared) - 1)[inverse[entries]]
    ] = 1
    return incidence @ incidence.T


def _count_shared_in_union_sketch(
    sketch: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """For each candidate, count how many of the k lowest hashes of its union with `sketch` appear in both."""
    union = np.sort(
        np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
    )
    is_duplicate = union[:, 1:] == union[:, :-1]
    return (
        is_duplicate
        & (np.cumsum(~is_duplicate, axis=1) < len(sketch))
        & (union[:, 1:] != _PADDING)
    ).sum(axis=1)


def _intersection_sizes(hashes: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    is_shared = pc.is_in(np.concatenate(candidates), pa.array(hashes)).to_numpy(
        zero_copy_only=False
    )
    return np.add.reduceat(
        is_shared, np.cumsum([0, *map(len, candidates[:-1])]), dtype=np.int64
    )
