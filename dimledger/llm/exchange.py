"""Exchange clustering of words, maximizing the likelihood of a class bigram model.

Implements Kneser and Ney (1993), distributed following Uszkoreit and Brants (2008). Word bigram
counts stay in a DataFrame, grouped into blocks of words. In each iteration, a subset of the words
is reassigned to the best class in parallel, holding all other assignments fixed; then the class
bigrams are recounted. Only the class assignments and class bigram counts reach the driver.

Words are integer IDs. Word 0 is the text boundary and word 1 represents all words too rare to
cluster; each is the only member of the class with the same ID.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.words import concat_ranges
from dimledger.scratch import materialize

EDGE, RARE, N_FIXED = 0, 1, 2

_BLOCK_SCHEMA = "origin int, block int, followers binary, leaders binary"
_SIDES = ("followers", "leaders")
# Sets how many bigrams a task buffers before aggregating, and the average number per block.
_PAIRS_AT_A_TIME = 1_000_000
# Fan-in of the tree aggregation that merges a block's partial counts from every task.
_FAN_IN = 4096
# A block this small fits in one task even if each of its words co-occurs with every other word.
_FEWEST_WORDS_PER_BLOCK = 32
_WORD_BATCH_SIZE = 64


@dataclass(frozen=True, eq=False)
class BigramCounts:
    """Successor and predecessor counts for each word, grouped into blocks.

    Word ``w`` is in block ``w % n_blocks``, so each block mixes frequent and rare words.
    """

    blocks: DataFrame
    n_words: int
    n_blocks: int

    @classmethod
    def count(
        cls, sources: Iterable[tuple[DataFrame, Callable]], n_words: int, n_tokens: int
    ) -> BigramCounts:
        """Count the bigrams from all sources.

        :param sources: DataFrames, each paired with a function that converts its batches to
            two-row arrays: word IDs and the IDs of their successors.
        """
        n_origins = max(1, math.ceil(n_tokens / _PAIRS_AT_A_TIME))
        n_blocks = min(n_origins, math.ceil(n_words / _FEWEST_WORDS_PER_BLOCK))

        def count_source(df: DataFrame, extract_bigrams: Callable) -> DataFrame:
            return df.mapInArrow(
                lambda batches: _partial_blocks(
                    extract_bigrams(batches), n_words, n_blocks
                ),
                _BLOCK_SCHEMA,
            )

        partial_counts = reduce(
            DataFrame.union, (count_source(*source) for source in sources)
        )
        blocks = partial_counts.withColumn("origin", F.spark_partition_id() % n_origins)
        for _ in range(max(1, math.ceil(math.log(n_origins, _FAN_IN)))):
            blocks = (
                blocks.withColumn("origin", (F.col("origin") / _FAN_IN).cast("int"))
                .repartition("origin", "block")
                .sortWithinPartitions("origin", "block")
                .mapInArrow(_merge_blocks, _BLOCK_SCHEMA)
            )
        return cls(materialize(blocks), n_words, n_blocks)

    def class_bigrams(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Count class bigrams: entry ``[i, j]`` is how often class ``j`` follows class ``i``."""
        classes_bc = self._broadcast(classes)
        n_blocks = self.n_blocks

        def count_partition(batches):
            counts = np.zeros(n_classes**2)
            classes = classes_bc.value
            for row in _rows(batches):
                keys, bigram_counts = _decode_counts(row["followers"])
                local_ids, successors = np.divmod(keys, len(classes))
                row_offsets = (
                    classes[row["block"] :: n_blocks].astype(np.int64) * n_classes
                )
                counts += np.bincount(
                    row_offsets[local_ids] + classes[successors],
                    bigram_counts,
                    len(counts),
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = self.blocks.select("block", "followers").mapInArrow(
            count_partition, "cell long, n double"
        )
        cells, counts = partial_counts.groupBy("cell").sum("n").toArrow().columns
        classes_bc.destroy()
        return np.bincount(cells.to_numpy(), counts.to_numpy(), n_classes**2).reshape(
            n_classes, -1
        )

    def exchanged(
        self, classes: np.ndarray, bigrams: np.ndarray, is_candidate: np.ndarray
    ):
        """Return the class assignments after moving each candidate word to its best class."""
        state_bc = self._broadcast((classes, bigrams, is_candidate))
        n_blocks = self.n_blocks

        def find_moves(batches):
            classes, bigrams, is_candidate = state_bc.value
            for row in _rows(batches):
                words = np.arange(row["block"], len(classes), n_blocks)
                candidates = np.flatnonzero(is_candidate[words])
                contexts = [
                    _context_class_counts(row[side], candidates, classes, len(bigrams))
                    for side in _SIDES
                ]
                self_loops = _lookup_counts(
                    row["followers"], candidates * len(classes) + words[candidates]
                )
                best = _best_classes(
                    bigrams, classes[words[candidates]], *contexts, self_loops
                )
                moves = pa.record_batch({"word": words[candidates], "best": best})
                yield moves.filter(best != classes[words[candidates]])

        words, best = (
            self.blocks.mapInArrow(find_moves, "word long, best long").toArrow().columns
        )
        state_bc.destroy()
        new_classes = classes.copy()
        new_classes[words.to_numpy()] = best.to_numpy()
        return new_classes

    def _broadcast(self, value):
        return self.blocks.sparkSession.sparkContext.broadcast(value)


def cluster_words(
    word_bigrams: BigramCounts, n_classes: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the words and return their class assignments and the class bigram counts.

    Parallel moves can conflict and lower the likelihood. Such an iteration is discarded and the
    fraction of candidate words is halved, so the likelihood never decreases.
    """
    words = np.arange(word_bigrams.n_words, dtype=np.int32)
    classes = np.where(words < N_FIXED, words, N_FIXED + words % (n_classes - N_FIXED))
    classes = classes.astype(np.min_scalar_type(n_classes))
    bigrams = word_bigrams.class_bigrams(classes, n_classes)
    n_subsets = 2
    permutation = np.random.default_rng(0).permutation(words)
    for step in range(steps if word_bigrams.n_words > n_classes else 0):
        is_candidate = ((permutation + step) % n_subsets == 0) & (words >= N_FIXED)
        new_classes = word_bigrams.exchanged(classes, bigrams, is_candidate)
        new_bigrams = word_bigrams.class_bigrams(new_classes, n_classes)
        if log_likelihood(new_bigrams) >= log_likelihood(bigrams):
            classes, bigrams = new_classes, new_bigrams
        else:
            n_subsets *= 2
    return classes, bigrams


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the training log-likelihood, up to a term that doesn't depend on the classes."""
    return _n_log_n(bigrams).sum() - 2 * _n_log_n(bigrams.sum(axis=1)).sum()


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _best_classes(bigrams, current, successors, predecessors, self_loops) -> np.ndarray:
    """Return the maximum-likelihood class for each word, holding all other assignments fixed.

    :param successors: how often each class follows each word; likewise for ``predecessors``.
    :param self_loops: how often each word follows itself.
    """
    best = np.empty(len(current), np.int64)
    diagonal = np.arange(len(bigrams))

    def n_log_n_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
        return _n_log_n(counts + added) - _n_log_n(counts)

    for start in range(0, len(current), _WORD_BATCH_SIZE):
        batch = slice(start, start + _WORD_BATCH_SIZE)
        old_classes = current[batch]
        outgoing = successors[batch].copy()
        incoming = predecessors[batch].copy()
        word_idx = np.arange(len(old_classes))
        word_counts = outgoing.sum(axis=1)
        outgoing[word_idx, old_classes] -= self_loops[batch]
        incoming[word_idx, old_classes] -= self_loops[batch]
        # Counts with each word removed from its current class.
        base_counts = np.tile(bigrams, (len(old_classes), 1, 1))
        base_counts[word_idx, old_classes, :] -= outgoing
        base_counts[word_idx, :, old_classes] -= incoming
        base_counts[word_idx, old_classes, old_classes] -= self_loops[batch]
        class_counts = np.tile(bigrams.sum(axis=1), (len(old_classes), 1))
        class_counts[word_idx, old_classes] -= word_counts

        intra_class = base_counts[:, diagonal, diagonal]
        gains = n_log_n_delta(
            intra_class, outgoing + incoming + self_loops[batch, None]
        ) - 2 * n_log_n_delta(class_counts, word_counts[:, None])
        for counts, context in (
            (base_counts.transpose(0, 2, 1), outgoing),
            (base_counts, incoming),
        ):
            rows, cols = np.nonzero(context)
            terms = n_log_n_delta(counts[rows, cols], context[rows, cols, None])
            gains += (rows == word_idx[:, None]) @ terms - n_log_n_delta(
                intra_class, context
            )
        best[batch] = N_FIXED + gains[:, N_FIXED:].argmax(axis=1)
    return best


def _context_class_counts(
    encoded: bytes, candidates: np.ndarray, classes: np.ndarray, n_classes: int
):
    """Aggregate a block's counts by the context word's class, with one row per candidate word."""
    keys, counts = _decode_counts(encoded)
    starts, ends = np.searchsorted(
        keys, np.stack((candidates, candidates + 1)) * len(classes)
    )
    entries = concat_ranges(starts, ends - starts)
    row = np.arange(len(candidates)).repeat(ends - starts)
    cells = row * n_classes + classes[keys[entries] - candidates[row] * len(classes)]
    return np.bincount(cells, counts[entries], len(candidates) * n_classes).reshape(
        -1, n_classes
    )


def _lookup_counts(encoded: bytes, query_keys: np.ndarray) -> np.ndarray:
    keys, counts = _decode_counts(encoded)
    positions = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[positions] == query_keys, counts[positions], 0)


def _partial_blocks(
    bigram_batches: Iterable[np.ndarray], n_words: int, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per block, keyed by ``index_in_block * n_words + context_id``."""
    words_per_block = math.ceil(n_words / n_blocks)
    keys_per_block = words_per_block * n_words
    for bigrams in _coalesce_batches(bigram_batches):
        columns = {
            "origin": np.zeros(n_blocks, np.int32),
            "block": np.arange(n_blocks, dtype="i4"),
        }
        has_bigrams = np.zeros(n_blocks, bool)
        for side, (word_ids, context_ids) in zip(_SIDES, (bigrams, bigrams[::-1])):
            block_major_ids = (
                word_ids % n_blocks * words_per_block + word_ids // n_blocks
            )
            keys, counts = np.unique_counts(
                block_major_ids.astype(np.int64) * n_words + context_ids
            )
            bounds = np.searchsorted(keys, np.arange(n_blocks + 1) * keys_per_block)
            keys %= keys_per_block
            columns[side] = [
                _encode_counts(keys[start:end], counts[start:end])
                for start, end in pairwise(bounds)
            ]
            has_bigrams |= np.diff(bounds) > 0
        yield pa.record_batch(columns).filter(has_bigrams)


def _coalesce_batches(bigram_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate bigram arrays into larger batches."""
    buffer, n_buffered = [], 0
    for bigrams in bigram_batches:
        buffer.append(bigrams)
        n_buffered += bigrams.shape[1]
        if n_buffered >= 2 * _PAIRS_AT_A_TIME:
            combined = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield combined
    if n_buffered:
        yield np.hstack(buffer)


def _merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (origin, block), rows in groupby(
        _rows(batches), lambda row: (row["origin"], row["block"])
    ):
        buffers = {side: [] for side in _SIDES}
        for row in rows:
            for side, parts in buffers.items():
                parts.append(_decode_counts(row[side]))
                if sum(len(keys) for keys, _ in parts[1:]) >= _PAIRS_AT_A_TIME:
                    parts[:] = [_sum_by_key(parts)]
        sums = {
            side: [_encode_counts(*_sum_by_key(parts))]
            for side, parts in buffers.items()
        }
        yield pa.record_batch(
            {"origin": np.int32([origin]), "block": np.int32([block]), **sums}
        )


def _sum_by_key(parts: list) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _encode_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress delta-encoded sorted keys followed by counts. The first byte is the integer width."""
    values = np.concatenate((np.diff(keys, prepend=0), counts))
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return bytes([downcast.itemsize]) + zstandard.compress(downcast.tobytes(), 1)


def _decode_counts(encoded: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(
        zstandard.decompress(encoded[1:]), f"u{encoded[0]}"
    ).reshape(2, -1)
    return np.cumsum(deltas, dtype=np.int64), counts.astype(np.int64)
