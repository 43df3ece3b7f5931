"""Convert texts to flat arrays of word hashes, for operators that process Arrow batches on executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than a chunk, so this bounds task memory regardless of batch size.
CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
_LONG_WORD_BYTES = 32


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the bytes in a regex character class to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


NON_SPACE = build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class WordBatch(NamedTuple):
    """Flattened words from a batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes (at most eight) of each word."""
        return splitmix64_finalise(self.first_bytes & _LOW_BYTE_MASKS[length])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    text_col: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of whole texts as an Arrow UDF. It must return one value per text."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts, chunk_bytes))

    return F.arrow_udf(map_chunks, return_type)(text_col)


def iter_text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in lists of about `size` bytes. Texts are never split, and nulls become empty bytes."""
    chunk, n_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        n_bytes += len(chunk[-1]) + 1
        if n_bytes >= size:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: Sequence[bytes], translation_table: bytes) -> WordBatch:
    """Split texts into words using a table from `build_translation_table`, and compute a 64-bit hash per word."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return WordBatch(
        *_hash_slices(data, starts, lengths),
        lengths,
        np.searchsorted(starts, text_starts),
    )


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values where each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return splitmix64_finalise(left * _HASH_MULTIPLIER + right)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _hash_slices(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slice's hash and first eight bytes. Vectorised, but rare long slices are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = combine_hashes(lengths.astype(np.uint64), first_bytes)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)],
        )
        pending = pending[bytes_left > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, first_bytes
