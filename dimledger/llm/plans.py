"""Predefined plans that run the text operators on a folder of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``)
and ``benchmark`` (``item_id``, ``text``). Each plan takes a session and the folder path, reads its
tables in full, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.llm import decontamination, mixing
from dimledger.llm.class_lm import fit_class_model
from dimledger.llm.credentials import find_credentials
from dimledger.llm.digest_index import DigestIndex, text_digests
from dimledger.llm.pii import replace_personal_data
from dimledger.llm.simhash import SimHash
from dimledger.llm.spans import total_span_length
from dimledger.llm.substring_dedup import SubstringDedup
from dimledger.llm.toxicity import ToxicityModel, fit_toxicity, sample_labelled_texts
from dimledger.scratch import materialize, create_scratch_folder, scratch_scope
from dimledger.sizes import shuffle_partitions

PII_SECRET_SETTING = "spark.dimledger.pii.secret"
# For demos only: this key is public, so anyone can check a guessed value against its surrogates.
DEMO_PII_SECRET = "dimledger trial key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` documents by id checksum. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on an 80% split of the labelled documents. Conflicting labels resolve to toxic."""
    with scratch_scope(docs.sparkSession):
        return fit_toxicity(sample_labelled_texts(docs, labels.where(~is_held_out(5))))


def create_digest_index(spark: SparkSession) -> DigestIndex:
    """Create an empty index in the session's shared scratch folder."""
    return DigestIndex(
        spark, create_scratch_folder(spark, "digests"), shuffle_partitions(spark)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = train_toxicity_model(docs, read_table(spark, folder, "labels")).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(5).alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark n-grams, and which items match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in the documents with surrogates, using the key from the session config."""
    key = spark.conf.get(PII_SECRET_SETTING, DEMO_PII_SECRET).encode()
    pseudonymized = replace_personal_data(read_table(spark, folder, "documents"), key)
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replacements").cast("bigint").alias("n_replaced"),
        F.array_join("replacements.kind", ",").alias("kinds"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a class-based model fit on a 90% split."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_class_model(docs.where(~is_held_out(10)))
    return model.score(docs).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document and report per-document counts."""
    docs = read_table(spark, folder, "documents")
    return (
        SubstringDedup()
        .deduplicate(docs)
        .select(
            "doc_id",
            "n_words",
            total_span_length(F.col("removed_spans")).alias("n_removed"),
            F.sha2("text", 256).alias("kept_sha256"),
        )
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates.

    Documents are added to a new index in two batches, lower ids first, so that the second batch is
    checked against the digests stored by the first.
    """
    digests = text_digests(read_table(spark, folder, "documents"))
    (median_id,) = digests.agg(F.percentile_approx("doc_id", 0.5)).first()
    in_first_batch = (F.col("doc_id") <= F.lit(median_id)).eqNullSafe(True)
    with create_digest_index(spark) as index:
        index.add(digests.where(in_first_batch))
        index.add(digests.where(~in_first_batch))
        verdicts = index.verdicts(digests)
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster.

    Clusters are the connected components of pairs with a Hamming distance of at most four.
    """
    groups = SimHash().groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of strong findings, and all spans."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        n_findings = F.size(F.filter("findings", lambda x: x.kind == kind))
        return n_findings.cast("bigint").alias(f"n_{kind}")

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_credentials(docs).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("findings", lambda x: x.is_strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting sources by the square root of their character count."""
    docs = read_table(spark, folder, "documents")
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs))
