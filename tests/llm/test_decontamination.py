import random
import re

import pytest

from dimledger.llm.decontamination import (
    OverlapRule,
    benchmark_overlap,
    remove_benchmark_passages,
    drop_contaminated,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    lowercase_ascii,
    create_repeated_rows_df,
    generate_text,
    count_rows_per_partition,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, table

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(text, items, ngram_size):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = (
            [
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
            ]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions |= set(range(start, start + size))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids)),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [10**8, 3000])
def test_overlap_matches_brute_force_regardless_of_broadcast_limit(
    spark, broadcast_bytes
):
    rng = random.Random(4)

    def generate_random_text(n_words):
        return "".join(
            rng.choice("aAbcÉé7") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    items = [(n, generate_random_text(n)) for n in range(2, 12)] + [
        (None, generate_random_text(3)),
        (0, "?"),
        (1, None),
        (4, "no"),
    ]
    rows = [
        (n % 50, generate_random_text(rng.randrange(150))) for n in range(60)
    ] + EDGE_CASE_ROWS
    rule = OverlapRule(window_words=4, broadcast_bytes=broadcast_bytes)
    benchmark_df = table(spark, ITEMS_SCHEMA, items * 2)
    overlap_rows = benchmark_overlap(
        create_documents_df(spark, rows), benchmark_df, rule
    ).collect()
    assert to_multiset(
        (*r[:3], tuple(r.item_ids), r.contaminated) for r in overlap_rows
    ) == to_multiset(
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_text(0, 13)
    rows = [
        (1, f"{generate_text(1, 247)} {item_text}"),
        (2, f"{generate_text(2, 248)} {item_text}"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, item_text)])
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert to_multiset(row[:2] for row in clean_rows) == to_multiset(
        rows[1:]
    ) and preserves_conflicting_columns(clean_rows)


def test_removes_passages_and_preserves_surrounding_text(spark):
    rows = [
        (1, "  Well: Two and TWO?\nFour! two and two"),
        (2, "two, and two. É"),
        *EDGE_CASE_ROWS,
    ]
    cleaned_df = remove_benchmark_passages(
        create_documents_df(spark, rows),
        table(spark, ITEMS_SCHEMA, [(1, "two and two")]),
    )
    assert to_multiset(cleaned_df) == to_multiset(
        [(1, "  Well: Four! "), (2, "É"), *EDGE_CASE_ROWS]
    )


def test_long_text_overlap_uses_broadcast_joins_without_python_udfs(spark):
    item_text = generate_text(0, 20)
    docs_df = create_documents_df(
        spark, [(1, f"{generate_text(1, 200_000)} {item_text}")]
    )
    overlap_df = benchmark_overlap(
        docs_df, table(spark, ITEMS_SCHEMA, [(1, item_text)])
    )
    plan = get_executed_plan(overlap_df)
    assert overlap_df.collect()[0].hit_spans == [(200_000, 200_020)]
    assert plan.count("BroadcastHashJoin") == 2 and "Python" not in plan


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    docs_df = create_repeated_rows_df(spark, "a known answer", 50_001)
    overlap_df = benchmark_overlap(
        docs_df, table(spark, ITEMS_SCHEMA, [(1, "known answer")])
    )
    assert to_multiset(overlap_df.select("n_hit", "contaminated")) == {
        (2, True): 50_001
    }
    assert max(count_rows_per_partition(overlap_df)) < 50_001 / 3
