"""Keyed permutations of `range(size)` for any size, using a Feistel network with cycle-walking.

The network's domain is the size rounded up to a power of four. Out-of-range outputs are permuted again until they
are in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import numpy as np

from hireledger.llm.words import splitmix64_finalise

_ROUNDS = range(10)


def shuffle_indexes(indexes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map each index through a seeded permutation of `range(size)`. Fast, but not cryptographically secure."""
    if len(indexes) and not 0 <= indexes.min() <= indexes.max() < size:
        raise ValueError(f"indexes must lie below {size}")
    round_keys = np.frombuffer(
        hashlib.shake_256(str(seed).encode()).digest(8 * len(_ROUNDS)), "<u8"
    )
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        values[pending] = _apply_feistel_rounds(
            values[pending],
            size,
            lambda round_index, half: splitmix64_finalise(
                half ^ round_keys[round_index]
            ),
            _ROUNDS,
        )
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def encrypt_index(value: int, size: int, key: bytes, *, inverse: bool = False) -> int:
    """Permute `value` within `range(size)` under a secret `key`, using SHAKE-256 as the round function."""
    digest_size = size.bit_length() // 16 + 1

    def hash_half_block(round_index: int, half: int) -> int:
        return int.from_bytes(
            hashlib.shake_256(key + f"/{size}/{round_index}/{half}".encode()).digest(
                digest_size
            ),
            "big",
        )

    rounds = _ROUNDS[::-1] if inverse else _ROUNDS
    while (
        value := _apply_feistel_rounds(value, size, hash_half_block, rounds)
    ) >= size:
        pass
    return value


def _apply_feistel_rounds(
    value, size: int, round_function: Callable, rounds: Iterable[int]
):
    """Apply one pass of the Feistel network to an integer or integer array. Reversing the rounds inverts it."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    left, right = value >> half_bits, value & mask
    for round_index in rounds:
        left, right = right, left ^ (round_function(round_index, right) & mask)
    return right << half_bits | left
