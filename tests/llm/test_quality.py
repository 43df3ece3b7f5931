import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireledger.llm.quality import (
    fit_quality_model,
    drop_low_quality,
    fit_pu_classifier,
    score_quality,
)
from hireledger.runtime.literals import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sorted_rows


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.85])
def test_learns_class_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def sample_features(count, mean):
        return np.column_stack([rng.normal(mean, 1, (count, 4)), np.full(count, 100)])

    unlabelled = np.vstack(
        [
            sample_features(round(6000 * prior), 0),
            sample_features(round(6000 * (1 - prior)), 3),
        ]
    )
    model = fit_pu_classifier(sample_features(3000, 0), rng.permutation(unlabelled))
    assert prior - 0.05 < model.prior <= prior + 0.01
    assert (model.scores(sample_features(2000, 0)) >= 0.7).mean() > 0.97
    assert (model.scores(sample_features(2000, 3)) >= 0.7).mean() < 0.03


def test_drops_low_quality_documents_after_training_on_bounded_sample(spark):
    rng = random.Random(0)
    # Synthetic low-quality documents: symbol-heavy text, and a single repeated word.
    corruptions = {
        0: lambda text: text.replace(" ", "$$$ "),
        1: lambda text: f"{text.split()[0]} " * 60,
    }
    texts = [corruptions.get(i % 10, str)(generate_text(rng, 60)) for i in range(2000)]
    docs = make_documents(spark, texts)
    trusted = docs.filter("doc_id % 10 > 6")
    model = fit_quality_model(docs, trusted, max_rows=500)
    assert sorted_rows(drop_low_quality(docs, model, threshold=0.7), "doc_id") == [
        (n,) for n in range(2000) if n % 10 > 1
    ]
    assert np.array_equal(
        fit_quality_model(docs.repartition(3), trusted, max_rows=500).weights,
        model.weights,
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn("score", F.lit("old"))
    model = fit_quality_model(
        docs,
        create_local_df(spark, [(1,), (1,), (None,), (2,), (5,), (99,)], "doc_id long"),
    )
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in scored
    )
    assert_conflicting_columns_preserved(scored)
    assert {
        row.score for row in drop_low_quality(docs, model, threshold=0).collect()
    } == {"old"}


def test_model_trained_on_empty_input_accepts_all_non_blank_texts(spark):
    empty_docs = make_documents(spark, [])
    model = fit_quality_model(empty_docs, empty_docs)
    assert score_quality(empty_docs, model).count() == 0
    assert sorted_rows(
        score_quality(make_documents(spark, ["$$$", ""]), model), "doc_id", "score"
    ) == [(0, 1), (1, 0)]
