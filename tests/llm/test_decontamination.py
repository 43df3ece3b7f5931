import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from hireledger.llm.suffix_array import SuffixSearch
from hireledger.llm.words import ALPHANUMERIC, split_words
from hireledger.runtime.literals import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sorted_rows

WORD_LISTS = st.lists(st.lists(st.sampled_from("aaab"), max_size=25), max_size=4)


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def common_prefix_length(first, second):
    return next(
        (n for n, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )


@settings(database=None, deadline=None, max_examples=300)
@given(corpus=WORD_LISTS, queries=WORD_LISTS)
def test_suffix_search_finds_longest_match_and_all_locations(corpus, queries):
    corpus_words, query_words = (
        split_words([" ".join(words).encode() for words in word_lists], ALPHANUMERIC)
        for word_lists in (corpus, queries)
    )
    search = SuffixSearch(corpus_words, query_words)
    suffixes = [words[start:] for words in queries for start in range(len(words))]
    for suffix, length, low, high in zip(suffixes, *search.longest(), strict=True):
        lengths = {
            (doc_id, offset): common_prefix_length(words[offset:], suffix)
            for doc_id, words in enumerate(corpus)
            for offset in range(len(words))
        }
        assert length == max(lengths.values(), default=0)
        locations = set(zip(*search.index.locate(slice(low, high))))
        assert locations == {
            location
            for location, match_length in lengths.items()
            if match_length == length > 0
        }


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_contamination_and_longest_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(0, 80), vocabulary=3) for _ in range(120)]
    items = [
        (i, generate_text(rng, rng.randint(4, 15), vocabulary=3)) for i in range(12)
    ]
    expected, longest_matches = [], {}
    for doc_id, words in enumerate(map(str.split, texts)):
        matched_positions, matched_items = set(), set()
        for item_id, item_words in ((str(i), text.split()) for i, text in items):
            for start, offset in (
                (start, offset)
                for start in range(len(item_words))
                for offset in range(len(words))
            ):
                length = common_prefix_length(item_words[start:], words[offset:])
                longest_matches[item_id] = min(
                    longest_matches.get(item_id, (0,)), (-length, start, doc_id, offset)
                )
                if length >= min(6, len(item_words)):
                    matched_positions.update(range(offset, offset + length))
                    matched_items.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_items),
                matched_positions,
            )
        )

    docs = make_documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    actual = find_contamination(docs, benchmark, window=6, block_bytes=block_bytes)
    assert [
        (
            *row,
            {
                position
                for start, length in spans
                for position in range(start, start + length)
            },
        )
        for *row, spans in sorted_rows(
            actual, "doc_id", "n_words", "n_hit", "items", "spans"
        )
    ] == expected
    assert sorted_rows(
        find_longest_matches(docs, benchmark, block_bytes=block_bytes)
    ) == sorted(
        (item_id, -length, *location)
        for item_id, (length, *location) in longest_matches.items()
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = "a b c d e f g h i j k l m n"
    texts = [
        "A, b-c d e f g h i j k l M" + " x" * padding for padding in (247, 248)
    ] + ["a b c d e f g h i j k l"]
    clean_docs = drop_contaminated(
        make_documents(spark, texts), make_benchmark(spark, [(1, item)])
    )
    assert sorted_rows(clean_docs, "doc_id") == [(1,), (2,)]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    items = [
        (None, "three four"),
        (7, None),
        (8, "?!"),
        (9, LONG_TEXT),
        (9, LONG_TEXT),
        (10, "日本語"),
        (10, "😀"),
    ]
    result = find_contamination(
        make_edge_case_documents(spark), make_benchmark(spark, items)
    )
    assert sorted_rows(
        result, "doc_id", "n_words", "n_hit", "items", "spans", "contaminated"
    ) == [
        (None, 0, 0, [], [], False),
        (None, 6, 2, ["null"], [(2, 2)], True),
        (1, 6, 0, [], [], False),
        *[(1, 6, 2, ["null"], [(2, 2)], True)] * 2,
        *[(doc_id, 0, 0, [], [], False) for doc_id in (2, 3, 4)],
        (5, 150_000, 150_000, ["9"], [(0, 150_000)], True),
        (6, 3, 2, ["10"], [(1, 2)], True),
    ]
    assert_conflicting_columns_preserved(result.collect())


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_documents(spark, ["a b"]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).count()
        == 0
    )
    assert (
        find_longest_matches(
            make_documents(spark, ["a b"]), make_benchmark(spark, [])
        ).count()
        == 0
    )
