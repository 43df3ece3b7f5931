"""The toxic terms in these tests are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireledger.llm import toxicity
from hireledger.llm.toxicity import fit_toxicity_model, score_toxicity
from hireledger.runtime.literals import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_terms = ["grub", "soggy biscuit", *(f"blorf{letter}" for letter in "abcd")]
    benign_terms = ["soggy lawn", "crisp biscuit"]
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(benign_terms if doc_id % 5 else toxic_terms)} {generate_text(rng, 30)}"
        for doc_id in range(1000)
    ]
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000)], LABEL_SCHEMA
    )
    return fit_toxicity_model(make_documents(spark, texts), labels_df)


def test_detects_toxic_words_phrases_and_unseen_variants(spark, model):
    filler = generate_text(random.Random(1), 40, vocabulary=50_000)
    suffixes = [
        "GRUB!",
        "soggy biscuit",
        "blorfest",
        "",
        "soggy lawn, crisp biscuit",
        "biscuit soggy",
    ]
    scored_df = score_toxicity(
        make_documents(spark, [f"{filler} {suffix}" for suffix in suffixes]), model
    )
    assert [score >= 0.3 for _, score in sorted_rows(scored_df, "doc_id", "score")] == [
        True
    ] * 3 + [False] * 3


def test_probabilities_sum_to_one_for_both_models(model):
    """Unseen tokens share the buckets of the backoff distribution, so sum over one token per bucket."""
    tokens = np.arange(len(model.shared))
    known_tokens = np.union1d(model.tokens, model.bigrams & toxicity._TOKEN_MASK)
    tokens[known_tokens % len(tokens)] = known_tokens
    for context in (12345, *model.contexts):
        totals = model.probabilities(context << toxicity._TOKEN_BITS | tokens).sum(
            axis=0
        )
        assert totals == pytest.approx([1, 1])


def test_score_is_independent_of_document_length(spark, model):
    text = f"{generate_text(random.Random(2), 300)} grub "
    original, repeated = sorted_rows(
        score_toxicity(make_documents(spark, [text, text * 20]), model),
        "doc_id",
        "score",
    )
    assert original[1] == pytest.approx(repeated[1], abs=0.01)


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = (
        make_edge_case_documents(spark)
        .withColumn("score", F.lit("old"))
        .withColumn("toxic", F.lit("old"))
    )
    labels_df = create_local_df(
        spark,
        [(1, 1), (1, 0), (None, 1), (2, 1), (3, None), (5, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    scored_rows = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df)
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in scored_rows
    )
    assert_conflicting_columns_preserved(scored_rows)


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    untrained_model = fit_toxicity_model(
        empty_df, create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(empty_df, untrained_model).count() == 0
    assert score_toxicity(
        make_documents(spark, ["grub"]), untrained_model
    ).first().score == pytest.approx(0.1)
