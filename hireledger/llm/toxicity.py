"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic texts and one on ordinary texts.

Each class has an interpolated bigram model, which backs off to the class's continuation counts (the number of
distinct contexts a token appears in), and then to continuation counts shared by both classes:

    P(w | v) = max(count(v w) - D, 0) / count(v) + backoff(v) * P(w)
    P(w)     = max(contexts(w) - D, 0) / contexts + backoff * P_shared(w)

An n-gram keeps per-class counts only if it is significantly overrepresented in toxic texts. All other n-grams,
especially rare ones, back off entirely. They are then equally likely under both models, so scores are unaffected by
sampling noise or by a class's mix of topics and languages.

Tokens are words. Longer words are preceded by their stems, so unseen forms of an insult are still recognised.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import bounded_sample, pack_columns, store, unpack_columns
from hireledger.llm.words import (
    ALPHANUMERIC,
    combine_hashes,
    map_texts,
    split_words,
    struct_array,
    iter_text_chunks,
)
from hireledger.runtime.scratch import scratch_scope

DISCOUNT = 0.75
# To keep per-class counts, an n-gram must be this many times as frequent in toxic texts, with a
# log-likelihood-ratio statistic (Dunning, 1993) that is significant at about p = 1e-4.
MIN_RATIO = 5.0
MIN_EVIDENCE = 15.0
# Cap on the effective token count when scoring, so length alone does not make a score extreme.
NORMAL_LENGTH = 150

_CLASSES = ("toxic", "ordinary")
_STEM_BYTES = (4, 6)
_SHARED_BUCKETS = 1 << 19
_TOKEN_BITS = 31
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1


class ToxicityModel(NamedTuple):
    """Parameters of both language models. Key arrays are sorted, and their value arrays have one column per class."""

    prior_log_odds: float
    bigrams: np.ndarray
    bigram_mass: np.ndarray
    contexts: np.ndarray
    context_backoff: np.ndarray
    tokens: np.ndarray
    token_mass: np.ndarray
    shared: np.ndarray

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each bigram's second token given its first."""
        tokens = bigrams & _TOKEN_MASK
        probability = np.outer(
            self.shared[tokens % _SHARED_BUCKETS], 1 - self.token_mass.sum(axis=0)
        )
        matched, key_indices = _look_up_keys(tokens, self.tokens)
        probability[matched] += self.token_mass[key_indices]
        matched, key_indices = _look_up_keys(bigrams >> _TOKEN_BITS, self.contexts)
        probability[matched] *= self.context_backoff[key_indices]
        matched, key_indices = _look_up_keys(bigrams, self.bigrams)
        probability[matched] += self.bigram_mass[key_indices]
        return probability


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 250_000,
    max_entries: int = 200_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit both models on the bigram counts of the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

    Labelled ids are randomly downsampled to at most `max_labels`. To bound the model size, only the `max_entries` most
    significant n-grams of each order are kept and the rest back off. Each bigram is counted once per document. Null
    ids and labels are ignored, and an id with conflicting labels is treated as toxic. If either class has no examples,
    the two models are identical.
    """
    with scratch_scope(docs.sparkSession):
        deduped_labels = (
            labels.select("doc_id", F.col("toxic").cast("int"))
            .dropna()
            .groupBy("doc_id")
            .max("toxic")
        )
        sample = store(
            bounded_sample(
                deduped_labels.toDF("doc_id", "toxic"), "doc_id", max_labels, seed
            )
        )
        examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        batch_counts = examples.mapInArrow(
            _count_bigrams, "key long, toxic long, ordinary long"
        )
        bigrams = store(_sum_class_counts(batch_counts, F.col("key")))
        indicators = bigrams.withColumns(
            {name: F.least(name, F.lit(1)) for name in _CLASSES}
        )
        continuations = store(
            _sum_class_counts(indicators, F.col("key").bitwiseAND(_TOKEN_MASK))
        )
        n_toxic, n_ordinary = sample.agg(
            *(F.count_if(F.col("toxic") == label) for label in (1, 0))
        ).first()
        return ToxicityModel(
            math.log((n_toxic + 0.1) / (n_ordinary + 0.9)),
            *_fit_bigram_distribution(bigrams, max_entries),
            *_fit_unigram_distribution(continuations, max_entries),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the mean per-token `toxic_log_likelihood` and `ordinary_log_likelihood`, and a `score` from 0 to 1.

    Existing columns with those names are overwritten. The score is the posterior of the toxic class after scaling the
    likelihoods to at most `NORMAL_LENGTH` tokens. Null texts and texts without words get 0 in all three columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    output_cols = ("toxic_log_likelihood", "ordinary_log_likelihood", "score")

    def score_batch(texts: list[bytes]) -> pa.Array:
        local_model = ToxicityModel(*broadcast_model.value)
        bigrams, text_indices = _extract_bigrams(texts)
        lengths = np.bincount(text_indices, minlength=len(texts))
        log_probs = np.log(local_model.probabilities(bigrams))
        toxic, ordinary = (
            np.bincount(text_indices, weights, len(texts)) / np.maximum(lengths, 1)
            for weights in log_probs.T
        )
        log_odds = local_model.prior_log_odds + (toxic - ordinary) * np.minimum(
            lengths, NORMAL_LENGTH
        )
        posterior = np.where(lengths > 0, np.exp(-np.logaddexp(0, -log_odds)), 0.0)
        return struct_array(
            **dict(zip(output_cols, (toxic, ordinary, posterior), strict=True))
        )

    schema = ", ".join(f"{name} double" for name in output_cols)
    return unpack_columns(
        pack_columns(docs, scored=map_texts(score_batch, "text", schema)).select(
            "row", "scored.*"
        ),
        *output_cols,
    )


def _extract_bigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram packed into one integer, and its text index. A text's first token has context 0."""
    lowercased = [
        text if text.isascii() else text.decode(errors="replace").lower().encode()
        for text in texts
    ]
    words = split_words(lowercased, ALPHANUMERIC)
    hashes = np.column_stack([*map(words.prefix_hashes, _STEM_BYTES), words.hashes])
    is_present = np.column_stack(
        [words.lengths > length for length in (*_STEM_BYTES, 0)]
    )
    tokens = (hashes[is_present] >> np.uint64(64 - _TOKEN_BITS)).astype(np.int64)
    text_indices = words.owners()[np.flatnonzero(is_present) // is_present.shape[1]]
    prev_tokens = np.zeros_like(tokens)
    prev_tokens[1:] = np.where(text_indices[1:] == text_indices[:-1], tokens[:-1], 0)
    return prev_tokens << _TOKEN_BITS | tokens, text_indices


def _count_bigrams(batches):
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_chunks(
                batch["text"].filter(batch["toxic"].to_numpy() == label)
            ):
                bigrams, text_indices = _extract_bigrams(texts)
                _, unique_indices = np.unique(
                    combine_hashes(
                        text_indices.astype(np.uint64), bigrams.astype(np.uint64)
                    ),
                    return_index=True,
                )
                keys, counts = np.unique(bigrams[unique_indices], return_counts=True)
                yield pa.record_batch(
                    {
                        "key": keys,
                        "toxic": counts * label,
                        "ordinary": counts * (1 - label),
                    }
                )


def _fit_bigram_distribution(
    bigrams: DataFrame, max_entries: int
) -> tuple[np.ndarray, ...]:
    """Compute the discounted probability mass of the selected bigrams and the backoff weights of their contexts."""
    selected = store(_select_toxic_ngrams(bigrams, _class_totals(bigrams), max_entries))
    context = F.shiftright("key", _TOKEN_BITS).alias("key")
    context_counts = bigrams.select(context, *_CLASSES).join(
        F.broadcast(selected.select(context)), "key", "left_semi"
    )
    contexts, totals = _collect_counts(_sum_class_counts(context_counts, F.col("key")))
    keys, counts = _collect_counts(selected)
    context_indices = np.searchsorted(contexts, keys >> _TOKEN_BITS)
    mass = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[context_indices], 1)
    backoff = np.ones(totals.shape)
    np.subtract.at(backoff, context_indices, mass)
    return keys, mass, contexts, backoff


def _fit_unigram_distribution(
    continuations: DataFrame, max_entries: int
) -> tuple[np.ndarray, ...]:
    """Compute the discounted mass of the selected tokens and the shared distribution of the remaining counts."""
    totals = _class_totals(continuations)
    keys, counts = _collect_counts(
        _select_toxic_ngrams(continuations, totals, max_entries)
    )
    discounted = np.maximum(counts - DISCOUNT, 0)
    buckets, bucket_counts = _collect_counts(
        _sum_class_counts(continuations, F.col("key") % _SHARED_BUCKETS)
    )
    # Reserve about 1% of the probability mass for unseen tokens.
    shared = np.full(_SHARED_BUCKETS, (1 + sum(totals)) / 100 / _SHARED_BUCKETS)
    shared[buckets] += bucket_counts.sum(axis=1)
    np.subtract.at(shared, keys % _SHARED_BUCKETS, discounted.sum(axis=1))
    return keys, discounted / np.maximum(totals, 1), shared / shared.sum()


def _select_toxic_ngrams(
    counts: DataFrame, totals: tuple[int, int], max_entries: int
) -> DataFrame:
    """Select the n-grams that are significantly overrepresented in toxic texts."""
    if not all(totals):
        return counts.limit(0)
    combined_count = F.col("toxic") + F.col("ordinary")
    g_statistic = 2 * sum(
        F.col(name)
        * F.log(F.greatest(name, F.lit(1)) / (combined_count * (total / sum(totals))))
        for name, total in zip(_CLASSES, totals, strict=True)
    )
    is_overrepresented = (
        F.col("toxic") / totals[0] >= MIN_RATIO * F.col("ordinary") / totals[1]
    )
    return (
        counts.filter(is_overrepresented & (g_statistic >= MIN_EVIDENCE))
        .orderBy(g_statistic.desc(), "key")
        .limit(max_entries)
    )


def _sum_class_counts(counts: DataFrame, key: Column) -> DataFrame:
    return counts.groupBy(key.alias("key")).agg(
        *(F.sum(name).alias(name) for name in _CLASSES)
    )


def _class_totals(counts: DataFrame) -> tuple[int, int]:
    toxic, ordinary = counts.agg(*map(F.sum, _CLASSES)).first()
    return toxic or 0, ordinary or 0


def _collect_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow().sort_by("key")
    return table["key"].to_numpy(), np.column_stack(
        [table[name].to_numpy() for name in _CLASSES]
    )


def _look_up_keys(
    queries: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in `queries` and in the sorted `keys`. A bitmap prefilter avoids most searches."""
    bitmap = np.zeros(_SHARED_BUCKETS, bool)
    bitmap[(keys ^ keys >> _TOKEN_BITS) % _SHARED_BUCKETS] = True
    candidates = np.flatnonzero(
        bitmap[(queries ^ queries >> _TOKEN_BITS) % _SHARED_BUCKETS]
    )
    key_indices = np.minimum(np.searchsorted(keys, queries[candidates]), len(keys) - 1)
    is_match = keys[key_indices] == queries[candidates]
    return candidates[is_match], key_indices[is_match]
