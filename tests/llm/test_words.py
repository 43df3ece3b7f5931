import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.llm.feistel import encrypt_index, shuffle_indexes
from hireledger.llm.words import ALPHANUMERIC, NON_SPACE, split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\0", " ", "\n", "\xa0", "-", "7", "abcdefg", "x" * 31]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6)


@pytest.mark.parametrize(
    "letters, pattern",
    [(NON_SPACE, rb"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+")],
    ids=["any", "plain"],
)
@settings(database=None, deadline=None)
@given(texts=TEXTS)
def test_hashes_match_if_and_only_if_words_match(letters, pattern, texts):
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    words = split_words([text.encode() for text in texts], letters)
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(flat_words))
        == len(set(words.hashes))
        == len(set(zip(flat_words, words.hashes)))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_feistel_networks_permute_any_range(size):
    encrypted = [encrypt_index(value, size, b"made-up key") for value in range(size)]
    assert (
        sorted(encrypted)
        == sorted(shuffle_indexes(np.arange(size), size, 1))
        == list(range(size))
    )
    assert [
        encrypt_index(value, size, b"made-up key", inverse=True) for value in encrypted
    ] == list(range(size))


def test_shuffle_depends_on_seed_and_decorrelates_adjacent_indexes():
    first, second = (
        shuffle_indexes(np.arange(10_000), 10_000, seed) for seed in (0, 1)
    )
    assert (first == second).mean() < 0.01
    assert abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.05
    with pytest.raises(ValueError):
        shuffle_indexes(np.array([5]), 5, 0)
