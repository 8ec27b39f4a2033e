import random

import numpy as np
import pytest

from dimledger.llm.fm_index import FmIndex, WaveletTree
from dimledger.llm.substring_dedup import SubstringDedup
from dimledger.llm.words import offsets
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    split_on_whitespace,
    add_conflicting_columns,
)
from tests.support import to_multiset


def brute_force_dedup(rows, window_size):
    def enumerate_windows(text):
        words = split_on_whitespace(text)
        return enumerate(zip(*(words[shift:] for shift in range(window_size))))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, window in enumerate_windows(text):
            min_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            pos
            for pos, ngram in enumerate_windows(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions, words = {
            pos + n for pos in duplicate_starts for n in range(window_size)
        }, split_on_whitespace(text)
        yield doc_id, " ".join(
            w for pos, w in enumerate(words) if pos not in removed_positions
        ), len(words)


def test_wavelet_tree_ranks_every_symbol_at_every_position():
    symbols = np.random.default_rng(0).integers(0, 11, 128)
    tree = WaveletTree(symbols, 12)
    positions = np.arange(129)
    for symbol in range(12):
        expected = (symbols < symbol).sum() + offsets(symbols == symbol)
        assert (tree.sorted_place(np.full(129, symbol), positions) == expected).all()


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_equal_brute_force(seed):
    rng = random.Random(seed)

    def generate_corpus(alphabet):
        lengths = [rng.randrange(25) for _ in range(rng.randint(1, 9))]
        texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
        codes = np.array([int(char) for text in texts for char in text], np.int32)
        return (
            texts,
            codes,
            offsets([len(t) for t in texts]),
            np.array([rng.randrange(5) for _ in texts]),
        )

    (indexed_texts, *index_args), (query_texts, *query_args) = generate_corpus(
        rng.choice(["0", "01", "012"])
    ), generate_corpus("0001123")

    def get_longest_match_length(suffix, query_doc_id):
        earlier_text = "|".join(
            text
            for text, doc_id in zip(indexed_texts, index_args[2])
            if doc_id < query_doc_id
        )
        return max(n for n in range(len(suffix) + 1) if suffix[:n] in earlier_text)

    assert FmIndex(*index_args, 4).matching_statistics(*query_args).tolist() == [
        get_longest_match_length(text[pos:], query_doc_id)
        for text, query_doc_id in zip(query_texts, query_args[2])
        for pos in range(len(text))
    ]


def test_finds_all_duplicates_with_small_shards_and_skewed_anchors(spark):
    rows = [
        (n // 2 - 9, generate_text(n, n, vocabulary=4)) for n in range(90)
    ] + EDGE_CASE_ROWS
    rows += [
        (None, rows[80][1]),
        (70, "la " * 90),
        (71, "la " * 9),
        (2**63 - 1, rows[85][1]),
    ]
    dedup = SubstringDedup(
        window_words=6, anchor_words=3, shard_passages=20, anchor_passages=25
    )
    deduped_df = dedup.deduplicate(create_documents_df(spark, rows)).select(
        "doc_id", "text", "n_words"
    )
    assert to_multiset(deduped_df) == to_multiset(brute_force_dedup(rows, 6))


def test_removes_only_duplicate_spans_of_at_least_fifty_words(spark):
    source_text = generate_text(0, 100_000)
    words = source_text.split()
    rows = [
        (1, source_text),
        (2, "\n".join(["Start", *words[-50:], "end"])),
        (3, " ".join(words[200:249])),
        (4, " ".join(words[300:400]).upper()),
        (5, source_text),
    ]
    deduped_rows = (
        SubstringDedup()
        .deduplicate(
            add_conflicting_columns(create_documents_df(spark, rows), "n_words")
        )
        .collect()
    )
    spans = {row.doc_id: row.removed_spans for row in deduped_rows}
    assert spans == {1: [], 2: [(1, 51)], 3: [], 4: [], 5: [(0, 100_000)]}
    assert {"Start end", "", source_text} <= {
        row.text for row in deduped_rows
    } and preserves_conflicting_columns(deduped_rows)
