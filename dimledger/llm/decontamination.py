"""Detection and removal of benchmark passages in training documents.

The benchmark's word n-grams are broadcast as hash tables, so documents are scanned without a
shuffle. At each word, a prefix hash selects the n-gram lengths to try, the full n-gram hash finds a
candidate, and an exact word comparison verifies it. Only matches are shuffled.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm.rows import (
    with_join_hint,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from dimledger.llm.spans import total_span_length, bind_once, merge_spans, span
from dimledger.scratch import materialize
from dimledger.sizes import shuffle_partitions

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_WORD_START = f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"

_PREFIX_WORDS = 3
# Results for a heavily duplicated row are expanded in slices across all tasks to avoid skew.
_COPIES_PER_SLICE = 1000
# Hash table overhead per n-gram and per word or item ID, excluding the text itself.
_BYTES_PER_WINDOW, _BYTES_PER_STRING = 160, 16


@dataclass(frozen=True)
class OverlapRule:
    """Settings for overlap detection.

    :param window_words: n-gram length. A shorter item yields one n-gram, an empty item none.
    :param one_in: a document is contaminated if at least ``1 / one_in`` of its words are matched.
    :param broadcast_bytes: size limit; a larger benchmark is broadcast in chunks, one scan each.
    """

    window_words: int = 13
    one_in: int = 20
    broadcast_bytes: int = 256_000_000


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` with the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), ``item_ids`` (sorted
    strings) and ``contaminated``. Matching ignores ASCII case. Null and empty texts have no words
    and are never contaminated. Duplicate items count once; an item with a null ID still matches
    but isn't listed.
    """
    slice_starts = F.sequence(F.lit(1), "n_rows", F.lit(_COPIES_PER_SLICE))
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_SLICE - 1, "n_rows")
    )
    return (
        _compute_overlap(docs, benchmark, rule)
        .withColumn("first", F.explode(slice_starts))
        .repartition(shuffle_partitions(docs.sparkSession), "key", "first")
        .withColumn("copy", F.explode(copy_indices))
        .select(
            "key.doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    contaminated = materialize(
        _compute_overlap(docs, benchmark, rule).where("contaminated").select("key")
    )
    rows = pack_rows(docs, key=document_key())
    return unpack_rows(rows.join(with_join_hint(contaminated), "key", "left_anti"))


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return every row of ``docs`` with matched words and their trailing separators removed."""
    matches = materialize(
        _compute_overlap(docs, benchmark, rule)
        .where("n_hit > 0")
        .select("key", "hit_spans")
    )
    rows = pack_rows(docs, key=document_key()).join(
        with_join_hint(matches), "key", "left"
    )
    text = F.col("row.text")
    spans = F.col("hit_spans")
    return unpack_rows(
        rows, text=F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    )


def _tokenize() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0)


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    ngrams = materialize(_build_benchmark_ngrams(benchmark, rule.window_words))
    strings = F.concat("window", "item_ids")
    string_bytes = F.octet_length(
        F.concat_ws("", strings)
    ) + _BYTES_PER_STRING * F.size(strings)
    aggregates = F.sum(string_bytes + _BYTES_PER_WINDOW), F.min(F.size("window"))
    n_bytes, min_length = ngrams.agg(*aggregates).first()
    n_chunks = math.ceil((n_bytes or 1) / rule.broadcast_bytes)
    prefix_words = min(min_length or 1, _PREFIX_WORDS)

    chunk_id = F.pmod(F.xxhash64("window"), F.lit(n_chunks))
    scans = [
        _find_ngram_matches(
            docs, ngrams.where(chunk_id == chunk), prefix_words, counts_rows=chunk == 0
        )
        for chunk in range(n_chunks)
    ]
    matches = (
        scans[0]
        if n_chunks == 1
        else reduce(DataFrame.unionByName, map(materialize, scans))
    )
    by_document = matches.groupBy("key").agg(
        F.count_if("is_tally").alias("n_rows"),
        F.max("n_words").cast("bigint").alias("n_words"),
        F.collect_set("hit").alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.col("n_hit")
    return (
        by_document.withColumn("hit_spans", merge_spans(F.col("hits")))
        .withColumn("n_hit", total_span_length(F.col("hit_spans")))
        .withColumn(
            "contaminated", (n_hit > 0) & (rule.one_in * n_hit >= F.col("n_words"))
        )
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct n-gram (``window``) with the ``item_ids`` that contain it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize().alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, prefix_words: int, counts_rows: bool
) -> DataFrame:
    """Return verified matches and, if ``counts_rows``, a sentinel row after each document's last word.

    Lambdas are avoided so that codegen produces a single loop that never copies the word array.
    """
    prefixes = ngrams.select(
        F.xxhash64(F.slice("window", 1, prefix_words)).alias("lead"),
        F.size("window").alias("length"),
    )
    hashed_ngrams = ngrams.withColumn("digest", F.xxhash64("window"))

    start, length = F.col("start"), F.col("length")
    doc_ngram = F.slice("words", start + 1, length)
    is_sentinel = F.lit(counts_rows) & (start == F.size("words"))
    is_match = (F.array_size("window") == length) & (F.col("window") == doc_ngram)
    prefix_hash = F.when(
        start < F.size("words"), F.xxhash64(F.slice("words", start + 1, prefix_words))
    )
    return (
        docs.select(document_key().alias("key"), _tokenize().alias("words"))
        .withColumn("start", F.explode_outer(F.sequence(F.lit(0), F.size("words"))))
        .withColumn("lead", prefix_hash)
        .join(F.broadcast(prefixes.distinct()), "lead", "left")
        .withColumn("digest", F.when(length.isNotNull(), F.xxhash64(doc_ngram)))
        .join(F.broadcast(hashed_ngrams), "digest", "left")
        .where(is_match | is_sentinel)
        .select(
            "key",
            is_sentinel.alias("is_tally"),
            F.size("words").alias("n_words"),
            F.when(~is_sentinel, span(start, start + length)).alias("hit"),
            "item_ids",
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given word spans from the text.

    A space is prepended so that segment ``i + 1`` is word ``i`` with its trailing separators.
    """

    def drop_matched_segments(segments: Column) -> Column:
        starts = F.concat(F.array(F.lit(-1)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(segments) - 1))
        return F.flatten(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.slice(segments, start + 2, end - start),
            )
        )

    segments = F.split(F.concat(F.lit(" "), text), _WORD_START)
    return F.substr(
        F.array_join(bind_once(segments, drop_matched_segments), ""), F.lit(2)
    )
