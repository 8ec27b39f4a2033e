"""Tokenize text into word arrays within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# Per-word arrays use tens of times the memory of the raw text. Longer texts are processed whole.
TEXT_BATCH_BYTES = 1_000_000


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def spellings(self) -> list[bytes]:
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return np.fromiter(map(xxh64_intdigest, self.spellings()), np.uint64)[
            self.codes
        ]

    def joined(self, indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Build space-separated texts from the words at ``indices``, split at ``bounds``."""
        words = self.vocabulary.take(self.codes[indices])
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds.astype(np.int32), words), " "
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    return words_from_lists(
        pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    )


def words_from_lists(token_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode lists of tokens, dropping empty strings."""
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    bounds = offsets(is_word)[offsets(token_lists.value_lengths().to_numpy())]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each start offset, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``TEXT_BATCH_BYTES`` of ``text`` each, without splitting any text."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[
            :-1
        ]
        chunk_starts = np.flatnonzero(
            np.diff(byte_offsets // TEXT_BATCH_BYTES, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would hold this memory during JVM-only stages.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray], result_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-limited chunks, returning one number per text."""

    def process_batch(texts):
        batch = pa.record_batch({"text": texts})
        return pa.array(
            np.concatenate([func(chunk["text"]) for chunk in rebatch_by_size([batch])])
        )

    return F.arrow_udf(process_batch, result_type)(text)
