"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and unlabelled text with no negatives.

The unlabelled corpus mixes high- and low-quality documents. Given the positive fraction (the class prior), the loss on
negatives can be estimated as the loss on the corpus minus the prior times the loss on the trusted documents. Training
minimises this risk while keeping it non-negative (Kiryo et al., 2017). The prior comes from best-bin estimation
(Garg et al., 2021). The features are surface statistics of the text and do not describe its topic or language.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import bounded_sample
from hireledger.llm.words import (
    NON_SPACE,
    combine_hashes,
    list_array,
    map_texts,
    run_start_mask,
    split_words,
)

# Lowercase letters (plus all non-ASCII bytes), uppercase letters, digits, punctuation, ! and ?, newlines, symbols.
_BYTE_CLASSES = (
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:]",
    rb"[!?]",
    rb"\n",
    rb"[^\sA-Za-z0-9\x80-\xff.,;:!?'\"()-]",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        [bool(re.match(pattern, bytes([byte]))) for pattern in _BYTE_CLASSES]
        for byte in range(256)
    ]
)
_N_FEATURES = len(_BYTE_CLASSES) + 7

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
# Lower bound on the standard deviation, so that standardisation does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.1


class QualityModel(NamedTuple):
    """A linear classifier over standardised `extract_text_features` output, with the estimated class prior."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        log_odds = _standardise(features, self.centre, self.spread) @ self.weights
        return np.where(features[:, -1] > 0, _sigmoid(log_odds), 0.0)


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, *, max_rows: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train with the documents whose `doc_id` is in `trusted_ids` as positives, and all of `docs` as unlabelled.

    Each set is randomly sampled to at most `max_rows` documents, and only their features are collected to the driver.
    Null ids and texts without words are ignored, and duplicate ids count once. If either sample has fewer than two
    documents, training is skipped and the model accepts every text that has words.
    """

    def sample_ids(df: DataFrame, label: int) -> DataFrame:
        ids = bounded_sample(
            df.select("doc_id").dropna().distinct(),
            "doc_id",
            max_rows,
            2 * seed + label,
        )
        return ids.withColumn("trusted", F.lit(bool(label)))

    def featurise(texts: list[bytes]) -> pa.Array:
        return list_array(
            extract_text_features(texts).ravel(), [_N_FEATURES] * len(texts)
        )

    training_ids = F.broadcast(
        sample_ids(trusted_ids, 1).unionByName(sample_ids(docs, 0))
    )
    examples = docs.select("doc_id", "text").join(training_ids, "doc_id")
    examples = examples.withColumn(
        "features", map_texts(featurise, "text", "array<double>")
    )
    table = (
        examples.groupBy("doc_id", "trusted")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    is_trusted = table["trusted"].to_numpy()
    has_words = features[:, -1] > 0
    return fit_pu_classifier(
        features[is_trusted & has_words], features[~is_trusted & has_words]
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, from 0 to 1, where higher is better. Null texts and texts without words score 0."""
    return docs.withColumn("score", _score(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, unchanged."""
    return docs.filter(_score(model) >= threshold)


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row per text: byte class ratios, word length statistics, repetition ratios and, last, word count."""
    words = split_words(texts, NON_SPACE)
    word_counts = words.counts()
    text_indices = words.owners()
    prev_hashes = np.where(
        run_start_mask(text_indices), np.uint64(0), np.roll(words.hashes, 1)
    )

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            word_counts, 1
        )

    def duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        n_distinct = [
            run_start_mask(np.sort(text_hashes)).sum()
            for text_hashes in np.split(hashes, words.bounds[1:-1])
        ]
        return (word_counts - n_distinct) / np.maximum(word_counts, 1)

    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    return np.column_stack(
        [
            histograms
            @ _BYTE_CLASS_LOOKUP
            / np.maximum(histograms.sum(axis=1, keepdims=True), 1),
            mean_per_text(words.lengths == 1),
            mean_per_text(words.lengths <= 4),
            mean_per_text(np.minimum(words.lengths, 30)) / 10,
            mean_per_text(words.hashes == prev_hashes),
            duplicate_ratio(words.hashes),
            duplicate_ratio(combine_hashes(prev_hashes, words.hashes)),
            word_counts,
        ]
    )


def fit_pu_classifier(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a classifier to two feature matrices by minimising the non-negative PU risk with the sigmoid loss."""
    if min(len(positive), len(unlabelled)) < 2:
        zeros = np.zeros(positive.shape[1] - 1)
        return QualityModel(zeros, zeros + 1, np.append(np.inf, zeros), 1.0)
    centre = np.median(unlabelled[:, :-1], axis=0)
    scale = np.maximum(unlabelled[:, :-1].std(axis=0), _MIN_FEATURE_SCALE)
    positive, unlabelled = (
        _standardise(sample, centre, scale) for sample in (positive, unlabelled)
    )
    prior = estimate_prior(positive, unlabelled)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_probs = _sigmoid(positive @ weights)
        unlabelled_probs = _sigmoid(unlabelled @ weights)
        positive_grad = (
            prior * (positive_probs * (1 - positive_probs)) @ positive / len(positive)
        )
        negative_grad = (unlabelled_probs * (1 - unlabelled_probs)) @ unlabelled / len(
            unlabelled
        ) - positive_grad
        # A negative-class risk below zero indicates overfitting, so correct it with gradient ascent.
        is_overfitting = unlabelled_probs.mean() < prior * positive_probs.mean()
        return -negative_grad if is_overfitting else negative_grad - positive_grad

    return QualityModel(
        centre,
        scale,
        _minimise_with_adam(gradient, _fit_logistic_regression(positive, unlabelled)),
        prior,
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled sample, erring on the low side.

    Above a score that only positives reach, the prior is the ratio of the unlabelled and positive tail fractions.
    Scores come from two-fold cross-fitting. Overestimating the prior would make the classifier accept low-quality
    texts, while a slight underestimate is harmless, so two standard errors are subtracted.
    """
    models = [
        _fit_logistic_regression(positive[fold::2], unlabelled[fold::2])
        for fold in (1, 0)
    ]
    scores = [
        np.concatenate([x[fold::2] @ models[fold] for fold in (0, 1)])
        for x in (positive, unlabelled)
    ]
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(sample), scores[0]) / len(sample)
        for sample in scores
    )
    confidence_margin = sum(
        np.sqrt(np.log(40) / (2 * len(sample))) for sample in scores
    )
    best_bin = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    p = positive_tail[best_bin]
    u = unlabelled_tail[best_bin]
    std_error = np.sqrt(p * (1 - p) / len(positive) + u * (1 - u) / len(unlabelled))
    return float(np.clip((u - 2 * std_error) / p, 0.01, 1.0))


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression of positive versus unlabelled examples, with balanced class weights."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_grad = _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return (
            unlabelled_grad
            - _sigmoid(-(positive @ weights)) @ positive / len(positive)
            + weights * 5 / len(positive)
        )

    return _minimise_with_adam(gradient, np.zeros(positive.shape[1]))


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero."""
    first_moment = second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _standardise(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardise the features, shrinking them towards zero for very short texts, and prepend an intercept column."""
    n_words = features[:, -1:]
    return np.insert(
        (features[:, :-1] - centre) / scale * n_words / (n_words + 2), 0, 1.0, axis=1
    )


def _score(model: QualityModel) -> Column:
    return map_texts(
        lambda texts: pa.array(model.scores(extract_text_features(texts))),
        "text",
        "double",
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))
