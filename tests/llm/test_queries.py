"""End-to-end tests for the corpus queries and pipeline on the provided datasets."""

import os
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from hireledger import Dataset
from hireledger.llm import duckdb_sql, queries
from hireledger.llm.frames import store
from hireledger.llm.training_order import read_sequences
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    passes_luhn,
)
from tests.support import assert_matches_sql, rows


@pytest.fixture(scope="module")
def dataset(spark):
    return Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="module")
def texts(dataset):
    return dict(rows(dataset["documents"], "doc_id", "text"))


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.benchmark_contamination]
)
def test_query_matches_sql(spark, dataset, query):
    assert_matches_sql(
        query(spark, dataset.root),
        dataset.root,
        getattr(duckdb_sql, query.__name__.upper()),
    )


# 5% of the held-out documents labelled toxic are low-quality text with no insults, so no text model can detect them.
@pytest.mark.parametrize(
    "query, label, recalls",
    [
        (queries.toxicity_scores, "toxic", (0.99, 0.94)),
        (queries.quality_scores, "quality", (0.97, 0.99)),
    ],
)
def test_both_classes_meet_minimum_recall_on_held_out_documents(
    spark, larger_data_dir, query, label, recalls
):
    scored = (
        query(spark, larger_data_dir)
        .join(Dataset(spark, larger_data_dir)["labels"], "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    confusion_matrix = Counter(
        (row[label], row.predicted) for row in scored if row.held_out
    )
    for true_label, min_recall in enumerate(recalls):
        assert (
            confusion_matrix[true_label, true_label]
            / (confusion_matrix[true_label, 0] + confusion_matrix[true_label, 1])
            >= min_recall
        )


def test_source_mix_allocates_full_word_budget(spark, dataset, texts):
    mix = queries.source_mix(spark, dataset.root).collect()
    assert {row.doc_id: row.size for row in mix} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    total_words = sum(row.size for row in mix)
    assert sum({row.source: row.target for row in mix}.values()) == pytest.approx(
        total_words
    )
    assert sum(row.taken for row in mix) == pytest.approx(total_words, rel=0.1)


def test_shard_metadata_matches_documents(spark, dataset, texts):
    assignments = queries.document_shards(spark, dataset.root).collect()
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == expected
    assert {row.shard for row in assignments} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in assignments)


def test_replaces_all_pii_and_preserves_other_text(spark, dataset, texts):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\+1 \(\d+\) \d+-\d+|[\w.]+@[\w.]+|\b\d+(?:\.\d+){3}\b"
    )
    pseudonymised = queries.pseudonymised_documents(spark, dataset.root).collect()
    assert sum(row.n_pseudonyms for row in pseudonymised) > 0
    for row in pseudonymised:
        for original, pseudonym in zip(
            pii_pattern.findall(texts[row.doc_id]),
            pii_pattern.findall(row.text),
            strict=True,
        ):
            assert (original == pseudonym) == (
                original.isdigit() and not passes_luhn(original)
            )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", texts[row.doc_id])


def test_each_filter_drops_rows_and_shards_match_mixed_corpus(spark, dataset, tmp_path):
    docs = dataset["documents"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = store(stage(spark, docs, dataset.root))
        assert (
            stage_output.dtypes == docs.dtypes and stage_output.subtract(docs).isEmpty()
        )
        assert (
            name == "source_mixing"
            or 0.8 * docs.count() < stage_output.count() < docs.count()
        )
        docs = stage_output
    index = corpus_pipeline.run(spark, dataset.root, str(tmp_path / "shards")).collect()
    encode = queries.load_default_vocabulary().encoder()
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for (doc_id,) in rows(docs, "doc_id")
    }
    assert sum(row.n_tokens for row in index) == sum(
        len(encode(text)) // 2 for (text,) in rows(docs, "text")
    )
    assert len(list(read_sequences(str(tmp_path / "shards")))) == len(index)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, dataset, name, stage):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, dataset.root)
    if name == "token_shards":
        assert {doc_id for row in result.collect() for doc_id in row.doc_ids} == {
            None,
            *range(1, 7),
        }
    else:
        assert result.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(result.collect())
    assert stage(spark, make_documents(spark, []), dataset.root).count() == 0
