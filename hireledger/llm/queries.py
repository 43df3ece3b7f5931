"""Queries that run the corpus operators with production settings on `documents`, `labels` and `benchmark`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.llm.decontamination import find_contamination
from hireledger.llm.frames import store
from hireledger.llm.mixing import (
    cycling_weights,
    sample_copy_counts,
    plan_source_mix,
    word_count,
)
from hireledger.llm.near_duplicates import find_near_duplicate_groups
from hireledger.llm.pseudonyms import pseudonymise
from hireledger.llm.quality import fit_quality_model, score_quality
from hireledger.llm.sharding import assign_shards, shard_for_key
from hireledger.llm.sketches import SimilarityConfig
from hireledger.llm.tokenizer import Vocabulary
from hireledger.llm.toxicity import fit_toxicity_model, score_toxicity
from hireledger.llm.training_order import write_training_shards
from hireledger.runtime.scratch import new_scratch_path
from hireledger.sources.dataset import Dataset

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SECRET_CONF = "spark.hireledger.pseudonyms.secret"
# This secret is public, so it offers no protection. It makes trial runs reproducible without configuration.
DEMO_SECRET = "for trial runs only"


def held_out() -> Column:
    """Flag the 25% of ids held out for evaluation, whose labels must not be used in training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(dataset: Dataset) -> DataFrame:
    return dataset["labels"].filter(~held_out())


def trusted_ids(dataset: Dataset) -> DataFrame:
    return training_labels(dataset).filter(F.col("quality") == 1).select("doc_id")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with round-robin source weights 1, 2, 3 and at most 3x upsampling."""
    doc_sizes = store(
        Dataset(spark, data_dir)["documents"].select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    with_copies = sample_copy_counts(
        doc_sizes,
        plan_source_mix(doc_sizes, cycling_weights(SOURCE_WEIGHTS), size=F.col("size")),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using language models fitted on the labelled training split."""
    dataset = Dataset(spark, data_dir)
    docs = dataset["documents"].select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity_model(docs, training_labels(dataset)))
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, plus its shard with `n_shards + 1` shards."""
    doc_metadata = Dataset(spark, data_dir)["documents"].select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(doc_metadata, n_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", n_shards + 1)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret from the session's `SECRET_CONF` setting."""
    docs = Dataset(spark, data_dir)["documents"].select("doc_id", "text")
    pseudonymised = pseudonymise(docs, spark.conf.get(SECRET_CONF, DEMO_SECRET))
    return pseudonymised.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 over three-word shingles."""
    return find_near_duplicate_groups(
        Dataset(spark, data_dir)["documents"],
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards in training order, and return the index of their sequences."""
    docs = Dataset(spark, data_dir)["documents"]
    return write_training_shards(
        docs,
        output_dir or new_scratch_path(spark),
        load_default_vocabulary(tokenizer_dir),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model fitted on the training split's positives and the whole corpus."""
    dataset = Dataset(spark, data_dir)
    docs = dataset["documents"].select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs, trusted_ids(dataset))).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and a contamination flag."""
    dataset = Dataset(spark, data_dir)
    return find_contamination(
        dataset["documents"].select("doc_id", "text"), dataset["benchmark"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), held_out().alias("held_out"), F.col("score"), predicted]
