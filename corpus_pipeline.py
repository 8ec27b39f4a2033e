"""Pipeline that builds a training mix from raw documents using the ``dimledger.llm`` operators.

Each stage takes a Spark session, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last only filters rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimledger.llm import decontamination, mixing
from dimledger.llm.plans import create_digest_index, read_table, train_toxicity_model
from dimledger.llm.simhash import SimHash
from dimledger.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences. Keep the smallest id."""
    with create_digest_index(spark) as index:
        return index.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return SimHash(shingle_words=4, max_distance=4).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which fewer than 5% of the words overlap with benchmark passages."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its filtered size."""
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{create_scratch_folder(spark, name)}/documents"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
