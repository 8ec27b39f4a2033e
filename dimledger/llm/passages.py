"""Task-level steps of substring deduplication, operating on Arrow batches of texts or passages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from dimledger.llm.fm_index import FmIndex
from dimledger.llm.words import offsets, rebatch_by_size, concat_ranges, split_words

# Key columns that identify a passage and a text.
PASSAGE_KEYS = ["anchor", "digest"]
TEXT_KEYS = ["doc_id", "origin"]

# Odd multipliers for the polynomial hashes.
_ANCHOR_BASE = 0x9E3779B97F4A7C15
_DIGEST_BASE = 0xD6E8FEB86659FD93


def cut_passages(
    batches: Iterable[pa.RecordBatch], window_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages and yield the span, anchor (minimizer) and digest of each."""
    ngrams_per_window = window_words - anchor_words + 1
    for batch in rebatch_by_size(batches):
        words = split_words(batch["text"])
        n_windows = (words.lengths - window_words + 1).clip(0)
        if not n_windows.any():
            continue
        hashes = words.hashes()
        window_starts = concat_ranges(words.bounds[:-1], n_windows)
        ngram_starts = np.arange(len(hashes) - anchor_words + 1)
        ngram_hashes = _span_hashes(
            hashes, ngram_starts, ngram_starts + anchor_words, _ANCHOR_BASE
        )
        anchors = _sliding_minima(ngram_hashes, ngrams_per_window)[window_starts]

        is_run_start = np.diff(anchors, prepend=0) != 0
        is_run_start[offsets(n_windows)[:-1][n_windows > 0]] = True
        # Cap the passage length, since periodic text can keep the same anchor indefinitely.
        window_idx = np.arange(len(window_starts))
        run_offsets = window_idx - np.maximum.accumulate(
            np.where(is_run_start, window_idx, 0)
        )
        first_windows = np.flatnonzero(run_offsets % ngrams_per_window == 0)
        starts = window_starts[first_windows]
        ends = (
            starts
            + np.diff(first_windows, append=len(window_starts))
            - 1
            + window_words
        )
        text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(text_idx) for name in TEXT_KEYS},
                "start": (starts - words.bounds[text_idx]).astype(np.int32),
                "end": (ends - words.bounds[text_idx]).astype(np.int32),
                "anchor": anchors[first_windows],
                "digest": _span_hashes(hashes, starts, ends, _DIGEST_BASE),
            }
        )


def iter_shards(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield shards of about ``n_rows`` from anchor-sorted passages, never splitting an anchor."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows > n_rows:
            anchors = buffer["anchor"].to_numpy()
            end = int(np.searchsorted(anchors, anchors[n_rows - 1], side="right"))
            if end == buffer.num_rows:
                break
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer is not None:
        yield buffer


def search_shard(shard: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Index the shard and find maximal matches of at least one window per passage and reader."""
    words = split_words(shard["text"])
    index = FmIndex(
        words.codes, words.bounds, shard["owner"].to_numpy(), len(words.vocabulary)
    )
    readers = shard["readers"].flatten().to_numpy()
    row_idx = np.arange(shard.num_rows).repeat(shard["readers"].value_lengths())
    lengths = words.lengths[row_idx]
    queries = words.codes[concat_ranges(words.bounds[row_idx], lengths)]
    bounds = offsets(lengths)
    match_lengths = index.matching_statistics(queries, bounds, readers)

    is_maximal = np.diff(match_lengths, prepend=0) >= 0
    starts = np.flatnonzero(is_maximal & (match_lengths >= window_words))
    query_idx = np.searchsorted(bounds, starts, side="right") - 1
    relative_starts = (starts - bounds[query_idx]).astype(np.int32)
    return pa.record_batch(
        {
            **{name: shard[name].take(row_idx[query_idx]) for name in PASSAGE_KEYS},
            "reader": readers[query_idx],
            "from": relative_starts,
            "to": relative_starts + match_lengths[starts],
        }
    )


def excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text of the passages listed in each row's ``wanted`` column."""
    for batch in rebatch_by_size(batches):
        words, requested = split_words(batch["text"]), batch["wanted"].flatten()
        text_idx, starts, lengths = _flatten_spans(batch["wanted"], words.bounds)
        yield pa.record_batch(
            {
                "owner": batch["doc_id"].take(text_idx),
                **{
                    name: requested.field(name) for name in (*PASSAGE_KEYS, "is_shared")
                },
                "text": words.joined(concat_ranges(starts, lengths), offsets(lengths)),
            }
        )


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each ``text`` with its spans removed, and its original word count as ``n_words``."""
    results = []
    for batch in rebatch_by_size([pa.record_batch({"text": texts, "spans": spans})]):
        words = split_words(batch["text"])
        _, starts, lengths = _flatten_spans(batch["spans"], words.bounds)
        keep_mask = np.ones(len(words.codes), bool)
        keep_mask[concat_ranges(starts, lengths)] = False
        remaining = words.joined(
            np.flatnonzero(keep_mask), offsets(keep_mask)[words.bounds]
        )
        results.append(
            pa.StructArray.from_arrays([remaining, words.lengths], ["text", "n_words"])
        )
    return pa.concat_arrays(results)


def _span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Compute a polynomial hash of the words in each span, modulo 2 ** 64."""
    powers, inverses = (
        np.full(len(hashes), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]).view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _flatten_spans(span_lists: pa.ListArray, bounds: np.ndarray):
    """Return the text index, batch-wide word offset and length of every span."""
    text_idx = np.arange(len(span_lists)).repeat(span_lists.value_lengths())
    starts, ends = (
        span_lists.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    return text_idx, bounds[text_idx] + starts, ends - starts
