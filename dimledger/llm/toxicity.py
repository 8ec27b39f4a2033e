"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

It is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Per-coordinate learning rates let it learn rare words from few examples, and L1
regularization keeps most weights at exactly zero. Shards are trained in parallel and their weights
averaged. Scoring broadcasts the nonzero weights and needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm.rows import with_join_hint, pack_rows, unpack_rows, text_or_empty
from dimledger.llm.words import (
    apply_text_udf,
    rebatch_by_size,
    concat_ranges,
    split_words,
    words_from_lists,
)
from dimledger.operators.hot_keys import NO_HOT_KEYS
from dimledger.operators.joins import semi_join
from dimledger.scratch import materialize

# Each template is (word offsets from the first word, feature value when present): unigrams,
# bigrams, trigrams, and bigrams that skip one or two words. Multi-word features are far more
# numerous and mostly occur only once, so they are scaled down.
FEATURE_TEMPLATES = (
    ((), 1.0),
    ((1,), 0.2),
    ((1, 2), 0.125),
    ((2,), 0.125),
    ((3,), 0.125),
)

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters and training data limits.

    :param hash_bits: each template has ``2 ** hash_bits`` weights, which bounds the model's size.
    :param l1: L1 penalty per pass over a shard; it accumulates across passes, like the loss.
    :param max_examples: approximate cap on labelled ids or texts, enforced by hash sampling.
    :param shard_bytes: target bytes of text per training task.
    """

    hash_bits: int = 21
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.0
    passes: int = 8
    max_examples: int = 200_000
    shard_bytes: int = 16_000_000

    @property
    def bias_slot(self) -> int:
        return len(FEATURE_TEMPLATES) << self.hash_bits

    def share_of(self, n_examples: int) -> float:
        """Return the fraction of ``n_examples`` to sample for training."""
        return self.max_examples / max(n_examples, self.max_examples)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse model: the nonzero ``weights`` and their feature indices (``slots``)."""

    slots: np.ndarray
    weights: np.ndarray
    training: TrainingConfig

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level toxicity ``score``, from 0 (clean) to 1 (toxic).

        Null or empty text is scored using only the bias.
        """
        return unpack_rows(self._scored(docs), score=F.col("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below the threshold, unchanged."""
        return unpack_rows(self._scored(docs).where(F.col("score") < threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.slots, self.weights)
        )
        training = self.training

        def score_batch(texts: pa.Array) -> np.ndarray:
            return _score_texts(texts, *broadcast_model.value, training)

        return pack_rows(
            docs, score=apply_text_udf(score_batch, "double", text_or_empty())
        )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and label of the documents sampled for training.

    Ids are sampled before the join, so the labels can be broadcast regardless of input size and no
    text is shuffled. Null labels and labels without a matching document are dropped before
    sampling. If a document has conflicting labels, the highest is used.
    """
    labels_by_id = (
        labels.select("doc_id", label)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label).alias(label))
    )
    matched = materialize(semi_join(labels_by_id, docs, ["doc_id"], NO_HOT_KEYS))
    sampled = materialize(
        matched.where(_hash_to_uniform("doc_id") < training.share_of(matched.count()))
    )
    return docs.select("doc_id", "text").join(with_join_hint(sampled), "doc_id")


def fit_toxicity(
    examples: DataFrame,
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on rows with a ``text`` and a label, where 0 means non-toxic.

    Unlabelled rows are ignored. Duplicate texts become one example with their mean label, so no
    single text can dominate a shard. A model trained on no examples classifies all text as clean.
    """
    is_toxic = (F.col(label).cast("int") != 0).cast("double")
    labelled = examples.select(
        text_or_empty().alias("text"), is_toxic.alias("label")
    ).dropna()
    size_aggs = F.approx_count_distinct("text"), F.zeroifnull(
        F.sum(F.octet_length("text"))
    )
    n_texts, n_bytes = labelled.agg(*size_aggs).first()
    sample_fraction = training.share_of(n_texts)
    n_shards = max(1, math.ceil(sample_fraction * n_bytes / training.shard_bytes))
    sample = labelled.where(_hash_to_uniform("text") < sample_fraction)
    deduplicated = sample.groupBy("text").agg(F.avg("label").alias("label"))

    def train(shard):
        return _train_shard(shard.sort_by("order"), training)

    weights = (
        deduplicated.withColumn("order", F.xxhash64("text"))
        .withColumn("shard", F.pmod("order", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train, "slot int, weight double, n_examples long")
        .groupBy("slot")
        .agg(F.sum(F.col("weight") * F.col("n_examples")), F.sum("n_examples"))
        .toArrow()
        .sort_by("slot")
    )
    if not weights.num_rows:
        return ToxicityModel(np.array([training.bias_slot]), np.array([-1.0]), training)
    slots, weighted_sums, n_examples = (column.to_numpy() for column in weights.columns)
    return ToxicityModel(slots, weighted_sums / n_examples[-1], training)


def _hash_to_uniform(column: str) -> Column:
    """Hash the column's value to a deterministic number in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit("sample"), column), F.lit(2**32)) / 2**32


def _hash_features(texts: pa.Array, hash_bits: int):
    """Yield the text indices and slots of all feature occurrences, one template at a time."""
    tokens = split_words(texts)
    words = words_from_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), _NON_WORD_PATTERN)
    )
    n_words = words.lengths[tokens.codes]
    hashes = words.hashes()[concat_ranges(words.bounds[tokens.codes], n_words)]
    text_ids = np.repeat(tokens.text_of_word(), n_words)
    for template_id, (word_offsets, _) in enumerate(FEATURE_TEMPLATES):
        max_offset = max(word_offsets, default=0)
        n_positions = max(len(hashes) - max_offset, 0)
        ngram_hashes = hashes[:n_positions]
        for offset in word_offsets:
            ngram_hashes = (
                ngram_hashes * _HASH_MULTIPLIER + hashes[offset : offset + n_positions]
            )
        slots = (ngram_hashes >> np.uint64(64 - hash_bits)).astype(np.int64) + (
            template_id << hash_bits
        )
        in_same_text = text_ids[:n_positions] == text_ids[max_offset:]
        yield text_ids[:n_positions][in_same_text], slots[in_same_text]


def _deduplicate_features(
    text_ids: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, slot) pairs.

    Features encode presence rather than frequency, so toxic terms are not diluted in long texts.
    """
    pairs = np.sort(text_ids << 32 | slots)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int32)


def _feature_values(slots: np.ndarray, hash_bits: int) -> np.ndarray:
    return np.array([*(value for _, value in FEATURE_TEMPLATES), 1.0], np.float32)[
        slots >> hash_bits
    ]


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _score_texts(
    texts: pa.Array,
    model_slots: np.ndarray,
    weights: np.ndarray,
    training: TrainingConfig,
):
    has_weight = np.zeros(training.bias_slot + 1, bool)
    has_weight[model_slots] = True
    margins = np.full(len(texts), weights[-1])
    for text_ids, slots in _hash_features(texts, training.hash_bits):
        in_model = has_weight[slots]
        text_ids, slots = _deduplicate_features(text_ids[in_model], slots[in_model])
        terms = weights[np.searchsorted(model_slots, slots)] * _feature_values(
            slots, training.hash_bits
        )
        margins += np.bincount(text_ids, terms, len(texts))
    return _sigmoid(margins)


def _build_examples(shard: pa.Table, training: TrainingConfig) -> list[np.ndarray]:
    """Return the distinct feature slots of each text, with the bias slot last."""
    examples = []
    for batch in rebatch_by_size(shard.to_batches()):
        row_ids = np.arange(batch.num_rows)
        bias = row_ids, np.full_like(row_ids, training.bias_slot)
        features = zip(bias, *_hash_features(batch["text"], training.hash_bits))
        text_ids, slots = _deduplicate_features(*map(np.concatenate, features))
        examples += np.split(slots, np.searchsorted(text_ids, row_ids[1:]))
    return examples


def _prune_rare_features(examples: list[np.ndarray], training: TrainingConfig):
    """Return the slots that can get a nonzero weight, and the examples reindexed to those slots.

    A gradient is bounded by the feature's value, so a rare feature never exceeds the L1 threshold.
    Most features are this rare, and pruning them does not change any weight.
    """
    slot_table = np.zeros(training.bias_slot + 1, np.int32)
    for slots in examples:
        slot_table[slots] += 1
    count_thresholds = np.array(
        [[training.l1 // value] for _, value in FEATURE_TEMPLATES], np.int32
    )
    is_frequent = slot_table[:-1].reshape(len(FEATURE_TEMPLATES), -1) > count_thresholds
    active_slots = np.append(np.flatnonzero(is_frequent), training.bias_slot)
    slot_table[:] = -1
    slot_table[active_slots] = np.arange(len(active_slots))
    return active_slots, [
        indices[indices >= 0] for indices in map(slot_table.take, examples)
    ]


def _train_shard(shard: pa.Table, training: TrainingConfig) -> pa.Table:
    """Run FTRL-proximal on a shard and return its nonzero weights, always including the bias."""
    slots, examples = _prune_rare_features(_build_examples(shard, training), training)
    feature_values = _feature_values(slots, training.hash_bits)
    labels = shard["label"].to_pylist()
    # Per-slot state: the paper's z and sqrt(n), where n is the sum of squared gradients.
    z, sqrt_n = np.zeros((2, len(slots)), np.float32)

    def compute_weights(z_i: np.ndarray, sqrt_n_i: np.ndarray, l1: float) -> np.ndarray:
        thresholded = np.minimum(np.maximum(z_i, -l1), l1) - z_i
        thresholded[-1] = -z_i[-1]
        return thresholded / ((training.beta + sqrt_n_i) / training.alpha + training.l2)

    for epoch in range(training.passes):
        l1 = training.l1 * (epoch + 1)
        for indices, label in zip(examples, labels):
            indices = indices.astype(np.intp)
            values, z_i, sqrt_n_i = feature_values[indices], z[indices], sqrt_n[indices]
            weights = compute_weights(z_i, sqrt_n_i, l1)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_sqrt_n = np.sqrt(sqrt_n_i * sqrt_n_i + gradient * gradient)
            z[indices] = (
                z_i + gradient - (new_sqrt_n - sqrt_n_i) / training.alpha * weights
            )
            sqrt_n[indices] = new_sqrt_n

    weights = compute_weights(z, sqrt_n, l1).astype(np.float64)
    weight_table = pa.table(
        {
            "slot": slots.astype(np.int32),
            "weight": weights,
            "n_examples": np.full(len(slots), shard.num_rows),
        }
    )
    return weight_table.filter((weights != 0) | (slots == training.bias_slot))
