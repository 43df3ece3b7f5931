import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hireledger.llm.sketches import SimilarityConfig
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    apply_random_edits,
)
from tests.support import sorted_rows


def brute_force_near_duplicates(texts, similarity):
    shingle_size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    word_lists = [text.split() for text in texts]
    shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and shingles[a]
            and len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def make_adversarial_corpus(seed):
    """Generate a cluster near the similarity threshold, a long chain of edits, templated pages and very short texts."""
    rng = random.Random(seed)
    base, template, texts = (
        generate_text(rng, 150),
        generate_text(rng, 80),
        [generate_text(rng, 120)],
    )
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        apply_random_edits(rng, base, rng.randint(0, 10), vocabulary=3)
        for _ in range(200)
    ]
    texts += [f"{template} {generate_text(rng, rng.randint(4, 40))}" for _ in range(80)]
    texts += [generate_text(rng, rng.randint(0, 12), vocabulary=2) for _ in range(80)]
    texts += [apply_random_edits(rng, text, 1, vocabulary=3) for text in texts[41:141]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, block_size",
    [(SimilarityConfig(3, 0.85), 16), (SimilarityConfig(), 1000)],
)
def test_groups_equal_brute_force(spark, many_partitions, similarity, block_size):
    texts = make_adversarial_corpus(block_size)
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), similarity, block_size=block_size
    )
    assert sorted_rows(groups) == brute_force_near_duplicates(texts, similarity)


def test_links_pair_at_threshold_but_not_below():
    similarity = SimilarityConfig(1, 0.85)
    for n_shared, expected_links in ((850, [(1, 0)]), (849, [])):
        texts = [
            " ".join(map(str, range(count))).encode() for count in (1000, n_shared)
        ]
        assert (
            similarity.spanning_links(similarity.sets(texts), np.arange(2))
            == expected_links
        )


def test_near_duplicate_block_produces_spanning_tree():
    rng = random.Random(0)
    similarity = SimilarityConfig()
    base = generate_text(rng, 500)
    shingles = similarity.sets(
        [apply_random_edits(rng, base, 1).encode() for _ in range(200)]
    )
    assert len(similarity.spanning_links(shingles, np.arange(200))) == 199


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.2, sketch_size=16)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert sorted_rows(find_near_duplicate_groups(docs)) == [
        (None, 0, None, True),
        (None, 2, 1, False),
        *[(1, 2, 1, True)] * 3,
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 50_021, 5, True),
        (6, 1, 6, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert_conflicting_columns_preserved(deduplicated.collect())


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_groups_all_rows_with_many_duplicates_and_empty_texts(spark, many_partitions):
    text = generate_text(random.Random(7), 100)
    variant = F.lit([text, "", f"{text} more"])[F.col("id") % 3]
    groups = find_near_duplicate_groups(
        spark.range(9000).select(F.col("id").alias("doc_id"), variant.alias("text"))
    )
    expected = [(doc_id, doc_id if doc_id % 3 == 1 else 0) for doc_id in range(9000)]
    assert sorted_rows(groups, "doc_id", "component_id") == expected
