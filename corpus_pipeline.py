"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and tokenise.

Each stage takes the session, the previous stage's output, and the dataset directory containing `labels` and
`benchmark`. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.llm.decontamination import drop_contaminated
from hireledger.llm.frames import store
from hireledger.llm.mixing import cycling_weights, mix_sources, plan_source_mix
from hireledger.llm.near_duplicates import drop_near_duplicates
from hireledger.llm.quality import fit_quality_model, drop_low_quality
from hireledger.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    load_default_vocabulary,
    trusted_ids,
)
from hireledger.llm.sketches import SimilarityConfig
from hireledger.llm.training_order import write_training_shards
from hireledger.runtime.scratch import new_scratch_path
from hireledger.sources.dataset import Dataset


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier using the trusted documents and drop the documents it rejects."""
    return drop_low_quality(
        docs,
        fit_quality_model(docs, trusted_ids(Dataset(spark, sf_dir))),
        threshold=QUALITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more."""
    return drop_contaminated(docs, Dataset(spark, sf_dir)["benchmark"])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(docs, plan_source_mix(docs, cycling_weights(SOURCE_WEIGHTS)))


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards to `output_dir` (default: an application-scoped scratch path) and return their index."""
    # Number the copies of each document so they are shuffled apart instead of filling one sequence.
    copy_counts = docs.groupBy("doc_id", "text").count()
    copies = copy_counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    shard_dir = output_dir or new_scratch_path(spark)
    return write_training_shards(
        copies, shard_dir, load_default_vocabulary(), shuffle_by=("doc_id", "copy")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's `documents`, materialising intermediate results as Parquet."""
    docs = Dataset(spark, sf_dir)["documents"]
    *preprocessing_stages, (_, write_shards) = STAGES
    for _, stage in preprocessing_stages:
        docs = store(stage(spark, docs, sf_dir))
    return write_shards(spark, docs, sf_dir, output_dir)
