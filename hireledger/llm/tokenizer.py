"""Tokenisation with a pretrained byte-level BPE vocabulary in tiktoken's file format."""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

# The pre-tokenisation regex that GPT-2-style vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 48
# Whether a UTF-8 character with this leading byte is guaranteed not to be whitespace.
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class Vocabulary(NamedTuple):
    """A mapping from token bytes to ids. The next free id is the end-of-text token, which no input can produce."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file on the driver. Executors do not need the file."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            ),
            pattern,
        )

    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    def dtype(self) -> str:
        """Return the smallest little-endian dtype that fits every token id."""
        return "<u2" if self.end_of_text() < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encoder(
        self, encoding: tiktoken.Encoding | None = None
    ) -> Callable[[str], bytes]:
        """Return a function that encodes a text as packed token ids, followed by the end-of-text token."""
        encoding, dtype = encoding or self.encoding(), self.dtype()
        eot_bytes = np.array(self.end_of_text(), dtype).tobytes()

        def encode_text(text: str) -> bytes:
            try:
                return (
                    encoding.encode_to_numpy(text, disallowed_special=())
                    .astype(dtype)
                    .tobytes()
                )
            except ValueError:
                # The regex engine fails on about a million consecutive spaces. The halves decode to the same text.
                return encode_text(text[: len(text) // 2]) + encode_text(
                    text[len(text) // 2 :]
                )

        return lambda text: encode_text(text) + eot_bytes

    def batch_encoder(
        self, cache: dict[bytes, bytes]
    ) -> Callable[[list[bytes]], list[bytes]]:
        """Return a batched `encoder` for UTF-8 texts that encodes each distinct word once, with a bounded `cache`."""
        encoding = self.encoding()
        format_char = {"<u2": "H", "<u4": "I"}[self.dtype()]
        eot_bytes = struct.pack(f"<{format_char}", self.end_of_text())
        encode_long = self.encoder(encoding)

        def encode_word(word: bytes) -> bytes:
            if len(word) > _MAX_CACHED_WORD_BYTES:
                return encode_long(word.decode(errors="replace"))[: -len(eot_bytes)]
            token_ids = encoding.encode_ordinary(word.decode(errors="replace"))
            packed_ids = struct.pack(f"<{len(token_ids)}{format_char}", *token_ids)
            if len(cache) < _MAX_CACHED_WORDS:
                cache[word] = packed_ids
            return packed_ids

        def encode_batch(texts: list[bytes]) -> list[bytes]:
            words, text_starts = _pretokenise(
                texts, at_spaces=self.pattern == SPLIT_PATTERN
            )
            distinct = words.dictionary_encode()
            encoded = [
                cache.get(word) or encode_word(word)
                for word in distinct.dictionary.to_numpy(zero_copy_only=False)
            ]
            _, offsets, packed_ids = (
                pa.array(encoded, pa.large_binary()).take(distinct.indices).buffers()
            )
            bounds = np.frombuffer(offsets, np.int64)[text_starts].tolist()
            return [
                packed_ids[start:stop].to_pybytes() + eot_bytes
                for start, stop in pairwise(bounds)
            ]

        return encode_batch


def _pretokenise(texts: list[bytes], at_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space followed by a visible character. Return the words and each text's start index.

    `SPLIT_PATTERN` always splits at such a space, so this does not change the token ids.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    split_mask = np.zeros(len(data) + 1, bool)
    if at_spaces:
        split_mask[:-2] = (data[:-1] == ord(" ")) & _IS_VISIBLE[data[1:]]
    split_mask[bounds - 1] = False
    split_mask[bounds] = True
    offsets = np.flatnonzero(split_mask)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, bounds)
