"""Near-duplicate detection with SimHash, using deletion-variant signatures to find candidates.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Each segment value is indexed by its single-bit wildcard
variants, and an equi-join on those variants pairs the values that differ by one bit. Fingerprints
with equal or paired segment values are then verified against the full Hamming distance.

For even ``d`` the last segment needs no variants: if every other segment differs by two or more
bits, it must match exactly. Some of its bits go to the other segments to reduce false positives.

Exact duplicates share a fingerprint and the join runs on distinct values, so it has no hot keys.
Fingerprints that share a frequent value are verified in blocks distributed across tasks. Each task
emits only a spanning forest of its verified edges, never all pairs in a cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dimledger.llm.rows import document_key, filter_by_verdicts, text_or_empty
from dimledger.llm.words import offsets, apply_text_udf, concat_ranges, split_words
from dimledger.operators.graph import connected_components
from dimledger.operators.joins import lookup_join
from dimledger.scratch import materialize

SHINGLE_SEED = 42

_EDGES_PER_FOREST = 1_000_000
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """Cluster documents whose fingerprints match, directly or transitively.

    :param max_distance: maximum Hamming distance between matching fingerprints.
    :param block_size: approximate number of fingerprints per block in pairwise verification.
        It only controls how work is distributed and does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    block_size: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.block_size < 1
            or not 0 <= self.max_distance <= 64
        ):
            raise ValueError(
                "sizes must be positive, and the distance between 0 and 64"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

        ASCII letters are lowercased. Text with fewer than ``shingle_words`` words forms a single
        shingle. Null or blank text has fingerprint 0.
        """
        shingle_words = self.shingle_words
        return apply_text_udf(
            lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest id in the cluster, and is null only if all its ids are.
        """
        return self._grouped(docs).select(
            "key.doc_id",
            "fingerprint",
            F.col("leader.key.doc_id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one unchanged row per cluster, choosing a row with the smallest id."""
        verdicts = self._grouped(docs).withColumn(
            "kept", F.col("key") == F.col("leader.key")
        )
        return filter_by_verdicts(docs, verdicts)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` between distinct ``fingerprint`` values.

        The edges form the same connected components as the full set of matching pairs.
        """
        segments = fingerprints.select(
            "fingerprint", F.explode(self._segments()).alias("segment")
        )
        n_blocks = F.ceil(F.count("*") / self.block_size).cast("int")
        singleton = F.when(F.count("*") == 1, F.min("fingerprint"))
        segment_stats = materialize(
            segments.groupBy("segment").agg(
                n_blocks.alias("n_blocks"), singleton.alias("only")
            )
        )
        hot_segments = materialize(
            segment_stats.where("n_blocks > 1").select("segment", "n_blocks")
        )
        block_id = F.zeroifnull(F.pmod(F.xxhash64("fingerprint"), "n_blocks")).cast(
            "int"
        )
        blocks = materialize(
            lookup_join(segments, hot_segments, ["segment"])
            .groupBy(F.struct("segment", block_id.alias("number")).alias("block"))
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        block_pairs = self._block_pairs(segment_stats)
        for side in ("left", "right"):
            block_pairs = block_pairs.join(blocks.toDF(side, f"{side}_members"), side)
        max_distance = self.max_distance
        return block_pairs.select("left_members", "right_members").mapInArrow(
            lambda batches: _verified_forests(batches, max_distance), "a long, b long"
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        fingerprint = self.fingerprint(text_or_empty()).alias("fingerprint")
        fingerprinted = materialize(
            docs.select(document_key().alias("key"), fingerprint)
        )
        sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
        distinct = materialize(
            fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        components = connected_components(self.links(distinct)).toDF(
            "fingerprint", "component"
        )
        clustered = materialize(distinct.join(components, "fingerprint"))
        canonical_docs = clustered.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        assignments = lookup_join(
            clustered.drop("first"), canonical_docs, ["component"]
        ).drop("component")
        canonical_by_fingerprint = distinct.join(
            assignments, "fingerprint", "left"
        ).select("fingerprint", F.coalesce("leader", "first").alias("leader"))
        return lookup_join(
            fingerprinted, materialize(canonical_by_fingerprint), ["fingerprint"]
        )

    def _varied_cuts(self) -> list[int]:
        """Return the bit boundaries of the wildcard segments.

        Any remaining higher bits form the last, exact-match segment.
        """
        n_segments = (self.max_distance + 1) // 2

        def split_evenly(n_bits: int) -> list[int]:
            return [0, *(n_bits * i // n_segments for i in range(1, n_segments + 1))]

        def estimate_collision_rate(bounds: list[int]) -> float:
            widths = [end - start for start, end in pairwise(bounds)]
            return sum((1 + width) / 2**width for width in widths) + 2.0 ** (
                bounds[-1] - 64
            )

        if self.max_distance % 2:
            return split_evenly(64)
        return min(
            map(split_evenly, range(n_segments, 64)), key=estimate_collision_rate
        )

    def _segments(self) -> Column:
        """Return each segment's bit ``mask`` and ``value`` (the masked fingerprint)."""
        bounds = sorted({*self._varied_cuts(), 64})
        masks = np.array(
            [2**end - 2**start for start, end in pairwise(bounds)], np.uint64
        )
        return F.transform(
            F.array(
                *(F.lit(mask).cast("long") for mask in masks.view(np.int64).tolist())
            ),
            lambda mask: F.struct(
                mask.alias("mask"), mask.bitwiseAND(F.col("fingerprint")).alias("value")
            ),
        )

    def _block_pairs(self, segment_stats: DataFrame) -> DataFrame:
        """Return ``left``, ``right`` block pairs whose segments differ by at most one bit."""
        value = F.col("segment.value")
        wildcard = F.col("wildcard")
        one = F.lit(1).cast("long")
        wildcard_bits = range(self._varied_cuts()[-1])
        bit_masks = F.array(*(F.shiftleft(one, bit) for bit in wildcard_bits)).cast(
            "array<long>"
        )
        signature = value.bitwiseOR(wildcard).alias("signature")
        variants = segment_stats.withColumn("wildcard", F.explode(bit_masks)).where(
            F.col("segment.mask").bitwiseAND(wildcard) != 0
        )
        is_bit_set = value.bitwiseAND(wildcard) != 0
        stats = F.struct("n_blocks", "only")
        bit_unset = variants.where(~is_bit_set).select(
            "wildcard", signature, stats.alias("a"), "segment.mask"
        )
        bit_set = variants.where(is_bit_set).select(
            "wildcard", signature, stats.alias("b")
        )
        # If both values have a single fingerprint, compare them here to prune most block pairs.
        exceeds_distance = (
            F.bit_count(F.col("a.only").bitwiseXOR(F.col("b.only"))) > self.max_distance
        )
        one_bit_pairs = (
            bit_unset.join(bit_set, ["wildcard", "signature"])
            .where(~exceeds_distance.eqNullSafe(True))
            .select(
                F.struct(
                    "mask", F.col("signature").bitwiseXOR(wildcard).alias("value")
                ).alias("a"),
                F.col("a.n_blocks").alias("a_blocks"),
                F.struct("mask", F.col("signature").alias("value")).alias("b"),
                F.col("b.n_blocks").alias("b_blocks"),
            )
        )
        self_pairs = segment_stats.where(F.isnull("only")).select(
            "segment", "n_blocks", "segment", "n_blocks"
        )
        first_right_block = F.when(F.col("a") == F.col("b"), F.col("i")).otherwise(0)
        return (
            one_bit_pairs.union(self_pairs)
            .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("a_blocks") - 1)))
            .withColumn(
                "j", F.explode(F.sequence(first_right_block, F.col("b_blocks") - 1))
            )
            .select(
                F.struct(F.col("a").alias("segment"), F.col("i").alias("number")).alias(
                    "left"
                ),
                F.struct(F.col("b").alias("segment"), F.col("j").alias("number")).alias(
                    "right"
                ),
            )
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    n_words = len(words.codes)
    buffer = (
        words.joined(np.arange(n_words), np.array([0, n_words]))[0]
        .as_buffer()
        .to_pybytes()
    )
    byte_offsets = offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes] + 1
    )

    widths = np.minimum(words.lengths, shingle_words)
    n_shingles = np.where(widths > 0, words.lengths - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    text_ids = np.arange(len(texts)).repeat(n_shingles)
    starts = byte_offsets[first_words]
    ends = byte_offsets[first_words + widths[text_ids]] - 1

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(text_ids), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        byte_ranges = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(buffer[a:b], SHINGLE_SEED) for a, b in byte_ranges], "<u8"
        )
        bits = np.unpackbits(
            hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        text_starts = np.flatnonzero(np.diff(text_ids[batch], prepend=-1))
        bit_counts[text_ids[batch][text_starts]] += np.add.reduceat(
            bits, text_starts, dtype=np.uint16
        )
    majority = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return majority.view("<i8").ravel()


def _verified_forests(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edges, n_edges = [], 0
    for batch in batches:
        for left, right in zip(*map(_iter_lists, batch.columns)):
            i, j = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= max_distance)
            if len(i):
                edges.append(np.stack((left[i], right[j])))
                n_edges += len(i)
            if n_edges >= _EDGES_PER_FOREST:
                yield _spanning_forest(np.hstack(edges))
                edges, n_edges = [], 0
    if edges:
        yield _spanning_forest(np.hstack(edges))


def _iter_lists(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values = lists.values.to_numpy().view(np.uint64)
    return (values[start:end] for start, end in pairwise(lists.offsets.to_pylist()))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root fingerprint to the smallest one in its component."""
    encoded = pa.array(edges.view(np.int64).ravel()).dictionary_encode()
    nodes, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    endpoints = rank[encoded.indices.to_numpy()].reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[root[has_parent]]})
