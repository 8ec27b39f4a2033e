"""Text scoring with a class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Classes are learned by exchange
clustering. Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token
appended; a null or empty text consists of that token alone.

All unigrams and bigrams in the training texts are counted, and every word that meets the minimum
count is clustered. Only the most frequent (head) words are broadcast. The remaining (tail) words
get their counts and IDs from a join with the vocabulary, so no frequent word is a join key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm.exchange import EDGE, N_FIXED, RARE, BigramCounts, cluster_words
from dimledger.llm.rows import with_row_id, pack_rows, unpack_rows, text_or_empty
from dimledger.llm.words import TokenizedTexts, offsets, rebatch_by_size, split_words
from dimledger.operators.joins import lookup_join
from dimledger.scratch import materialize

# Logarithms are summed in fixed point with this unit, so the sum is independent of row order.
_LOG_UNIT = 2.0**-32


@dataclass(frozen=True)
class ClassModelConfig:
    """Model hyperparameters.

    :param n_classes: number of classes, including one for end-of-text and one for rare words.
    :param max_words: maximum number of words to broadcast rather than join. Doesn't affect the model.
    :param min_count: minimum count for a word to be clustered; rarer words have too little context.
    :param steps: number of clustering iterations; about half of the words may move in each.
    :param added_count: additive smoothing constant, applied to every word and one unknown word.
    :param backoff: weight of the class unigram probability when interpolated with the class bigram.
    """

    n_classes: int = 32
    max_words: int = 2**17
    min_count: int = 5
    steps: int = 8
    added_count: float = 0.1
    backoff: float = 0.1


@dataclass(frozen=True, eq=False)
class ClassModel:
    """A trained model. Word ID order is end-of-text, rare words, then the rest by descending count.

    :param vocabulary: every ``word`` in the training texts with its ``count`` and ID (``number``).
    :param frequent: the broadcast words, ordered by ID.
    :param counts: the end-of-text count, the total for all tail words, then each ``frequent`` count.
    :param classes: class assignments, indexed by word ID.
    """

    settings: ClassModelConfig
    vocabulary: DataFrame
    n_distinct: int
    frequent: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    bigrams: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts.sum())

    @cached_property
    def class_masses(self) -> np.ndarray:
        """Total smoothed word count per class. The unknown word belongs to the rare class."""
        n_words = np.bincount(self.classes, minlength=self.settings.n_classes)
        n_words[RARE] = max(self.n_distinct - n_words[N_FIXED:].sum(), 1)
        return self.bigrams.sum(axis=0) + self.settings.added_count * n_words

    @cached_property
    def transitions(self) -> np.ndarray:
        """Class transition matrix: entry ``[i, j]`` is the probability that ``j`` follows ``i``."""
        unigram_probs = self.class_masses / self.class_masses.sum()
        bigram_probs = (self.bigrams + unigram_probs) / (
            self.bigrams.sum(axis=1, keepdims=True) + 1
        )
        return (
            1 - self.settings.backoff
        ) * bigram_probs + self.settings.backoff * unigram_probs

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` with its text replaced by a log10 probability, ``score``.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``perplexity``, and
        ``base_score``, the score under a smoothed unigram baseline.
        """
        head_scores = with_row_id(
            pack_rows(docs, with_text=False, own=self._frequent_part(text_or_empty()))
        )
        tail_words = head_scores.select(
            "row_id", F.posexplode("own.others").alias("place", "word")
        )
        count = F.zeroifnull("count")
        log_count = F.log10(count + self.settings.added_count)
        tail_stats = (
            lookup_join(tail_words, self.vocabulary, ["word"])
            # Skip map-side aggregation: a task has too few words per text to benefit from it.
            .repartition("row_id")
            .groupBy("row_id")
            .agg(
                (F.sum(F.rint(log_count / _LOG_UNIT).cast("long")) * _LOG_UNIT).alias(
                    "log_counts"
                ),
                F.count_if(count == 0).alias("n_unknown"),
                _collect_word_ids(),
            )
        )
        n_tokens = F.col("own.n_tokens")
        log_counts = F.col("own.log_counts") + F.zeroifnull("log_counts")
        smoothed_total = self.n_tokens + self.settings.added_count * (
            self.n_distinct + 1
        )
        tail_transitions = self._other_steps("own.before", "own.after", "found")
        score = log_counts + F.col("own.log_steps") + tail_transitions
        return unpack_rows(
            head_scores.join(tail_stats, "row_id", "left"),
            n_tokens=n_tokens,
            n_known=n_tokens - F.zeroifnull("n_unknown") - int(self.counts[EDGE] == 0),
            base_score=log_counts - n_tokens * float(np.log10(smoothed_total)),
            score=score,
            perplexity=F.pow(10.0, -score / n_tokens),
        )

    @cached_property
    def _log_steps(self) -> np.ndarray:
        """Log transition weights. Adding a token's log smoothed count gives its log probability."""
        has_words = self.class_masses > 0
        log_transitions = np.zeros_like(self.transitions)
        weights = self.transitions[:, has_words] / self.class_masses[has_words]
        log_transitions[:, has_words] = np.log10(weights)
        return log_transitions

    def _frequent_part(self, text: Column) -> Column:
        log_counts = np.log10(self.counts + self.settings.added_count)
        log_counts[RARE] = 0
        classes = self.classes[: len(self.counts)]
        tables_bc = self._broadcast(
            _build_word_index(self.frequent), log_counts, classes, self._log_steps
        )
        return F.arrow_udf(
            lambda texts: _partial_scores(texts, *tables_bc.value),
            "n_tokens long, log_counts double, log_steps double,"
            " others array<string>, before array<smallint>, after array<smallint>",
        )(text)

    def _other_steps(self, *columns: str) -> Column:
        tables_bc = self._broadcast(self.classes, self._log_steps)
        return F.arrow_udf(
            lambda *arrays: _sum_tail_transitions(*arrays, *tables_bc.value), "double"
        )(*columns)

    def _broadcast(self, *tables):
        return self.vocabulary.sparkSession.sparkContext.broadcast(tables)


def fit_class_model(
    docs: DataFrame, settings: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Train a model on all texts in ``docs``. Duplicate rows are counted each time they occur."""
    if settings.n_classes <= N_FIXED:
        raise ValueError(f"more than {N_FIXED} classes are needed")
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts = texts.count()
    n_distinct, n_words = word_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    is_rare = F.col("count") < settings.min_count
    ranked, n_ids = _rank_by_frequency(word_counts.where(~is_rare))
    vocabulary = ranked.unionByName(
        word_counts.where(is_rare).withColumn("number", F.lit(RARE))
    )

    is_frequent = F.col("number") < N_FIXED + settings.max_words
    head = ranked.where(is_frequent).toArrow().sort_by("number")
    frequent = head["word"].combine_chunks()
    head_counts = head["count"].to_numpy()
    counts = np.concatenate(([n_texts, n_words - head_counts.sum()], head_counts))

    tail = ranked.where(~is_frequent) if n_ids > len(counts) else None
    word_bigrams = BigramCounts.count(
        _build_bigram_sources(texts, frequent, tail), n_ids, n_texts + n_words
    )
    classes, class_bigrams = cluster_words(
        word_bigrams, settings.n_classes, settings.steps
    )
    n_distinct += n_texts > 0
    return ClassModel(
        settings, vocabulary, n_distinct, frequent, counts, classes, class_bigrams
    )


def _rank_by_frequency(words: DataFrame) -> tuple[DataFrame, int]:
    """Assign IDs (``number``) by descending count. Return the words and the next unused ID."""
    sort_keys = F.desc("count"), "word"
    sorted_df = words.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = with_row_id(sorted_df.withColumn("part", F.spark_partition_id()))
    partition_stats = (
        sorted_df.groupBy("part")
        .agg(F.min("row_id"), F.count("*"))
        .toArrow()
        .sort_by("part")
    )
    partition_ids, min_row_ids, sizes = (
        column.to_numpy() for column in partition_stats.columns
    )
    start_ids = N_FIXED + offsets(sizes)
    id_offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    id_offsets[partition_ids] = start_ids[:-1] - min_row_ids
    word_id = F.col("row_id") + F.get(F.lit(id_offsets.tolist()), "part")
    return sorted_df.select("word", "count", word_id.cast("int").alias("number")), int(
        start_ids[-1]
    )


def _build_bigram_sources(
    texts: DataFrame, frequent: pa.Array, tail: DataFrame | None
) -> list[tuple]:
    """Build sources that count bigrams of frequent words map-side and all others after a join.

    :param tail: the clustered words not in ``frequent``. If None, all remaining words are rare.
    """
    word_index_bc = texts.sparkSession.sparkContext.broadcast(
        _build_word_index(frequent)
    )
    has_tail = tail is not None

    def iter_map_side_bigrams(batches):
        for batch in rebatch_by_size(batches):
            bigrams = _to_bigrams(
                _encode_words(_tokenize(batch["text"]), word_index_bc.value)
            )
            yield (
                bigrams.compress((bigrams != RARE).all(axis=0), axis=1)
                if has_tail
                else bigrams
            )

    if not has_tail:
        return [(texts, iter_map_side_bigrams)]
    partial_sequences = with_row_id(
        texts.mapInArrow(
            lambda batches: _build_partial_sequences(batches, word_index_bc.value),
            "draft binary, others array<string>",
        )
    )
    tail_words = partial_sequences.select(
        "row_id", F.posexplode("others").alias("place", "word")
    )
    tail_ids = tail_words.join(tail, "word").groupBy("row_id").agg(_collect_word_ids())
    sequences_with_ids = partial_sequences.join(tail_ids, "row_id", "left").select(
        "draft", "found"
    )
    return [(texts, iter_map_side_bigrams), (sequences_with_ids, _iter_tail_bigrams)]


def _collect_word_ids() -> Column:
    """Collect the position (``place``) and ID (``number``) of each joined word that is clustered."""
    entry = F.when(F.col("number") != RARE, F.struct("place", "number"))
    return F.collect_list(entry).alias("found")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _build_word_index(frequent: pa.Array) -> dict[bytes, int]:
    return {
        word: i
        for i, word in enumerate(frequent.cast(pa.binary()).to_pylist(), N_FIXED)
    }


def _encode_words(words: TokenizedTexts, word_index: dict[bytes, int]) -> np.ndarray:
    """Encode words as IDs, using ``RARE`` for those not in the index and ``EDGE`` around each text."""
    id_by_code = np.fromiter(
        map(word_index.get, words.spellings(), repeat(RARE)), np.int32
    )
    return np.insert(id_by_code[words.codes], words.bounds, EDGE)


def _to_bigrams(sequence: np.ndarray) -> np.ndarray:
    return np.stack((sequence[:-1], sequence[1:]))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _build_partial_sequences(
    batches: Iterable[pa.RecordBatch], word_index: dict
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct tail words and the sequence of tail words and their neighbours.

    The sequence (``draft``) encodes a tail word as the bitwise complement of its index in ``others``.
    """
    for batch in rebatch_by_size(batches):
        words = _tokenize(batch["text"])
        sequence = _encode_words(words, word_index)
        is_tail = sequence == RARE
        codes, inverse = np.unique_inverse(words.codes[is_tail[sequence != EDGE]])
        sequence[is_tail] = ~inverse
        partial_sequence = sequence[
            is_tail | np.roll(is_tail, 1) | np.roll(is_tail, -1)
        ]
        tail_words = pa.ListArray.from_arrays(
            [0, len(codes)], words.vocabulary.take(codes)
        )
        yield pa.record_batch(
            {
                "draft": [zstandard.compress(partial_sequence.tobytes(), 1)],
                "others": tail_words,
            }
        )


def _iter_tail_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the bigrams of each partial sequence that contain at least one tail word."""
    for batch in batches:
        for row, compressed in enumerate(batch["draft"]):
            bigrams = _to_bigrams(
                np.frombuffer(zstandard.decompress(compressed.as_py()), np.int32)
            )
            bigrams = bigrams.compress((bigrams < 0).any(axis=0), axis=1)
            word_ids = _resolve_word_ids(
                batch["found"].slice(row, 1), [-bigrams.min(initial=0)]
            )
            bigrams[bigrams < 0] = word_ids[~bigrams[bigrams < 0]]
            yield bigrams


def _resolve_word_ids(matches: pa.ListArray, lengths) -> np.ndarray:
    """Return a flat array of IDs for the word lists. Words unmatched by the join get ``RARE``."""
    bounds = offsets(lengths)
    starts = bounds[:-1].repeat(matches.value_lengths().fill_null(0).to_numpy())
    positions, matched_ids = (field.to_numpy() for field in matches.flatten().flatten())
    word_ids = np.full(bounds[-1], RARE, np.int32)
    word_ids[starts + positions] = matched_ids
    return word_ids


def _partial_scores(
    texts: pa.Array, word_index, log_counts, classes, log_transitions
) -> pa.StructArray:
    """Compute the frequent words' contribution to each text's score, and list its tail words.

    Each tail word comes with its neighbours' classes, or ``RARE`` for a neighbouring tail word.
    """
    scores = []
    for batch in rebatch_by_size([pa.record_batch({"text": texts})]):
        words = _tokenize(batch["text"])
        sequence = _encode_words(words, word_index)
        starts = offsets(words.lengths + 1)[:-1]
        token_classes = classes[sequence]
        is_tail = sequence[sequence != EDGE] == RARE
        tail_positions = np.flatnonzero(sequence == RARE)
        log_weights = log_transitions[token_classes[:-1], token_classes[1:]]
        log_weights[tail_positions - 1] = log_weights[tail_positions] = 0
        fields = {
            "n_tokens": words.lengths + 1,
            "log_counts": np.add.reduceat(log_counts[sequence[1:]], starts),
            "log_steps": np.add.reduceat(log_weights, starts),
        }
        list_fields = {
            "others": words.vocabulary.take(words.codes[is_tail]),
            "before": token_classes[tail_positions - 1].astype(np.int16),
            "after": token_classes[tail_positions + 1].astype(np.int16),
        }
        bounds = offsets(is_tail)[words.bounds].astype(np.int32)
        fields |= {
            name: pa.ListArray.from_arrays(bounds, values)
            for name, values in list_fields.items()
        }
        scores.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(scores)


def _sum_tail_transitions(
    prev_classes, next_classes, matches, classes, log_transitions
) -> pa.Array:
    """Sum the log weights of the class transitions into and out of each text's tail words."""
    lengths = prev_classes.value_lengths().to_numpy()
    tail_classes = classes[_resolve_word_ids(matches, lengths)]
    prev_classes = prev_classes.flatten().to_numpy()
    next_classes = next_classes.flatten().to_numpy()
    log_weights = log_transitions[
        np.where(prev_classes == RARE, np.roll(tail_classes, 1), prev_classes),
        tail_classes,
    ]
    log_weights += np.where(
        next_classes == RARE, 0, log_transitions[tail_classes, next_classes]
    )
    sums = np.bincount(
        np.arange(len(lengths)).repeat(lengths), log_weights, len(lengths)
    )
    return pa.array(sums, pa.float64())
