"""Remove long substrings that already occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. A
window's anchor is the minimum hash of its word n-grams, and a passage is a run of windows with the
same anchor. Identical windows have identical anchors, so partitioning passages by anchor never
misses a match. The remaining steps are:

1. Drop passages whose anchor occurs in no other document, since they cannot match.
2. Deduplicate identical passages, making the earliest document that contains one its owner.
3. Index each shard and query it with its own passages, for both the owner and later documents, to
   compute matching statistics against all passages owned by earlier documents.
4. Join the intervals that meet the length threshold back to the documents containing the passage.

Hot anchors, with too many distinct passages for one shard, are repartitioned using whole windows
as anchors. Passages are deduplicated on 128 bits of hashes; the index compares the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm.passages import (
    PASSAGE_KEYS,
    TEXT_KEYS,
    cut_passages,
    excerpts,
    search_shard,
    iter_shards,
    without_spans,
)
from dimledger.llm.rows import with_join_hint, pack_rows, unpack_rows, text_or_empty
from dimledger.llm.spans import SPANS_TYPE, merge_spans, span
from dimledger.operators.joins import lookup_join
from dimledger.scratch import materialize


@dataclass(frozen=True)
class SubstringDedup:
    """Remove words covered by a window that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace and compared without normalization. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching.

    :param window_words: minimum match length. The other fields only affect work distribution.
    :param shard_passages: approximate number of passages per index.
    :param anchor_passages: maximum number of distinct passages indexed under one anchor.
    """

    window_words: int = 50
    anchor_words: int = 10
    shard_passages: int = 3000
    anchor_passages: int = 1000

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window_words:
            raise ValueError(
                "an anchor must have a word at least, and fit into a window"
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from ``text`` and join the remaining words with single spaces.

        Adds ``n_words`` (the original word count) and ``removed_spans`` (word offsets). Windows are
        matched against the original input, not the deduplicated text. Null text becomes empty.
        """
        key_columns = {
            "doc_id": F.col("doc_id").cast("long"),
            "origin": F.xxhash64(text_or_empty()),
        }
        packed = pack_rows(docs, **key_columns, text=text_or_empty())
        duplicates = self._repeats(packed.where("doc_id IS NOT NULL").drop("row"))
        spans = merge_spans(F.collect_set(span(F.col("start"), F.col("end"))))
        spans_by_text = materialize(
            duplicates.groupBy(TEXT_KEYS).agg(spans.alias("spans"))
        )

        removed_spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
        remove_spans_udf = F.arrow_udf(without_spans, "text string, n_words long")
        joined = packed.join(with_join_hint(spans_by_text), TEXT_KEYS, "left")
        return unpack_rows(
            joined.withColumn("left", remove_spans_udf("text", removed_spans)),
            text=F.col("left.text"),
            n_words=F.col("left.n_words"),
            removed_spans=removed_spans,
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return duplicate word intervals (``start``, ``end``) by ``doc_id`` and ``origin``."""
        origin_type = texts.schema["origin"].dataType.simpleString()
        split_passages = partial(
            cut_passages, window_words=self.window_words, anchor_words=self.anchor_words
        )
        occurrences = materialize(
            texts.mapInArrow(
                split_passages,
                f"doc_id long, origin {origin_type}, start int, end int, anchor long, digest long",
            )
        )
        is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
        shared_anchors = materialize(
            occurrences.groupBy("anchor").agg(is_shared).where("is_shared")
        )
        occurrences = materialize(
            lookup_join(occurrences, shared_anchors, ["anchor"], "left_semi")
        )

        earliest = F.min(F.struct(*TEXT_KEYS, "start", "end")).alias("earliest")
        spans_to_extract = (
            occurrences.groupBy(PASSAGE_KEYS)
            .agg(earliest, is_shared)
            .select("earliest.*", *PASSAGE_KEYS, "is_shared")
            .groupBy(TEXT_KEYS)
            .agg(
                F.collect_list(
                    F.struct("start", "end", *PASSAGE_KEYS, "is_shared")
                ).alias("wanted")
            )
        )
        passages = texts.join(spans_to_extract, TEXT_KEYS).mapInArrow(
            excerpts,
            "owner long, anchor long, digest long, is_shared boolean, text string",
        )
        matches = materialize(self._matches(materialize(passages)))
        start = F.col("start")
        return (
            lookup_join(occurrences, matches, PASSAGE_KEYS, "inner")
            .where("doc_id >= reader")
            .select(*TEXT_KEYS, start + F.col("from"), start + F.col("to"))
            .toDF(*TEXT_KEYS, "start", "end")
        )

    def _matches(self, passages: DataFrame) -> DataFrame:
        """Return passage intervals (``from``, ``to``) that are duplicates for ids >= ``reader``."""
        anchor_counts = passages.groupBy("anchor").count()
        hot_anchors = materialize(
            anchor_counts.where(F.col("count") > self.anchor_passages).drop("count")
        )
        if self.anchor_words == self.window_words or hot_anchors.isEmpty():
            return self._searched(passages)
        hot_texts = lookup_join(passages, hot_anchors, ["anchor"], "left_semi").select(
            F.explode(_representative_doc_ids()).alias("doc_id"),
            F.struct(*PASSAGE_KEYS).alias("origin"),
            "text",
        )
        hot_matches = replace(self, anchor_words=self.window_words)._repeats(
            materialize(hot_texts)
        )
        return self._searched(
            lookup_join(passages, hot_anchors, ["anchor"], "left_anti")
        ).union(hot_matches.select("origin.*", "doc_id", "start", "end"))

    def _searched(self, passages: DataFrame) -> DataFrame:
        search = partial(search_shard, window_words=self.window_words)
        shard_size = self.shard_passages
        partitioned = passages.repartition("anchor").sortWithinPartitions("anchor")
        return partitioned.withColumn("readers", _representative_doc_ids()).mapInArrow(
            lambda batches: map(search, iter_shards(batches, shard_size)),
            "anchor long, digest long, reader long, `from` int, `to` int",
        )


def _representative_doc_ids() -> Column:
    """Return a passage's owner id and, if shared, ``owner + 1`` to represent later documents."""
    return F.sequence("owner", F.col("owner") + F.col("is_shared").cast("int"))
