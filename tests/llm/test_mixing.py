from collections import Counter

import pytest

from hireledger.llm.mixing import (
    cycling_weights,
    sample_copy_counts,
    mix_sources,
    named_weights,
    plan_source_mix,
)
from hireledger.runtime.literals import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import rows, sorted_rows


def make_corpus(spark, documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return create_local_df(
        spark,
        [(doc_id, "two words", source) for doc_id, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_corpus(spark, {"b": 2, "Z": 80, None: 8, "a": 10})
    plan = plan_source_mix(docs, cycling_weights((1, 2, 3)))
    # "b" is capped at 12 of the 200 words. Redistributing the excess pushes "a" over its cap, then the null source.
    assert sorted_rows(plan, "source", "weight", "source_size", "target", "rate") == [
        (None, 1, 16, 48, 3),
        ("Z", 1, 160, 80, 0.5),
        ("a", 2, 20, 60, 3),
        ("b", 3, 4, 12, 3),
    ]


def test_sampling_meets_targets_regardless_of_partitioning(spark, many_partitions):
    docs = make_corpus(spark, {"hot": 6000, "rare": 2000, "unwanted": 2000})
    plan = plan_source_mix(docs, named_weights({"hot": 1, "rare": 1}))
    copy_counts = Counter(rows(mix_sources(docs, plan), "source", "doc_id"))
    assert Counter(source for source, _ in copy_counts.elements()) == pytest.approx(
        {"hot": 5000, "rare": 5000}, rel=0.03
    )
    assert {(source, copies) for (source, _), copies in copy_counts.items()} == {
        ("hot", 1),
        ("rare", 2),
        ("rare", 3),
    }
    sampled = sample_copy_counts(docs.repartition(7), plan).filter("copies > 0")
    assert copy_counts == {
        (row.source, row.doc_id): row.copies for row in sampled.collect()
    }
    assert copy_counts != Counter(
        rows(mix_sources(docs, plan, seed=1), "source", "doc_id")
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    plan = plan_source_mix(docs, named_weights({None: 2}, otherwise=1))
    assert sorted_rows(plan, "source", "source_size") == [
        (None, 9),
        ("books", 150_006),
        ("empty", 0),
        ("web", 12),
    ]
    sampled = sample_copy_counts(docs, plan).collect()
    assert len(sampled) == len(EDGE_CASE_ROWS)
    assert {(row.source, row.copies) for row in sampled} == {
        (None, 3),
        ("books", 1),
        ("empty", 0),
        ("web", 3),
    }
    mixed = mix_sources(docs, plan)
    assert mixed.columns == docs.columns
    assert_conflicting_columns_preserved(sampled + mixed.collect())


def test_empty_corpus_produces_empty_mix(spark):
    docs = make_documents(spark, [])
    assert (
        mix_sources(docs, plan_source_mix(docs, cycling_weights((1, 2)))).count() == 0
    )
