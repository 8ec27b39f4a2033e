import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from dimledger.llm import exchange, plans
from dimledger.llm.class_lm import ClassModelConfig, fit_class_model
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    lowercase_ascii,
    split_on_whitespace,
    add_conflicting_columns,
)
from tests.support import settings

END_TOKEN = " "
# Vocabulary for a synthetic language of repeated subject-verb-object sentences.
WORD_CLASSES = [
    [f"{prefix}{n}" for n in range(6)] for prefix in ("Who", "does", "whät")
]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


TRAINING_ROWS = [
    (n, f"{generate_sentences(n, 20)} rare{n % 20}") for n in range(30)
] + EDGE_CASE_ROWS


def tokenize(text):
    return [*split_on_whitespace(lowercase_ascii(text)), END_TOKEN]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with blocks small enough that merging their counts takes two levels."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(exchange, "_PAIRS_AT_A_TIME", 400)
        patch.setattr(exchange, "_FAN_IN", 3)
        patch.setattr(exchange, "_FEWEST_WORDS_PER_BLOCK", 1)
        return fit_class_model(
            create_documents_df(spark, TRAINING_ROWS),
            ClassModelConfig(n_classes=6, steps=6),
        )


def make_class_lookup(model):
    class_by_word = dict(
        zip(model.frequent.to_pylist(), model.classes[exchange.N_FIXED :])
    )
    return lambda word: (
        exchange.EDGE if word == END_TOKEN else class_by_word.get(word, exchange.RARE)
    )


def test_classes_separate_parts_of_speech(model):
    get_class = make_class_lookup(model)
    subjects, verbs, objects = (
        {get_class(lowercase_ascii(word)) for word in word_class}
        for word_class in WORD_CLASSES
    )
    assert not subjects & verbs and not verbs & objects and not objects & subjects


def test_counts_all_bigrams(model):
    get_class = make_class_lookup(model)
    expected = np.zeros_like(model.bigrams)
    for _, text in TRAINING_ROWS:
        for prev_word, word in pairwise([END_TOKEN, *tokenize(text)]):
            expected[get_class(prev_word), get_class(word)] += 1
    assert (model.bigrams == expected).all()


def test_scores_match_normalized_distribution(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    get_class = make_class_lookup(model)
    vocabulary = [*counts, "unknown"]
    class_totals = Counter()
    for word in vocabulary:
        class_totals[get_class(word)] += counts[word] + 0.1

    def compute_probability(prev_word, word):
        emission = (counts[word] + 0.1) / class_totals[get_class(word)]
        return model.transitions[get_class(prev_word), get_class(word)] * emission

    assert sum(
        compute_probability("who1", word) for word in vocabulary
    ) == pytest.approx(1)
    rows = [
        (1, "WHO1 new word rare3 new WHÄT2"),
        (2, generate_sentences(-1, 20_000)),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = model.score(
        add_conflicting_columns(create_documents_df(spark, rows), "score")
    ).collect()
    assert len(scored_rows) == len(rows) and preserves_conflicting_columns(scored_rows)
    for row in scored_rows:
        tokens = tokenize(dict(rows)[row.doc_id])
        base_score = sum(
            math.log10((counts[word] + 0.1) / class_totals.total()) for word in tokens
        )
        score = sum(
            math.log10(compute_probability(*bigram))
            for bigram in pairwise([END_TOKEN, *tokens])
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(word in counts for word in tokens),
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


def test_best_classes_match_brute_force_likelihood():
    rng = np.random.default_rng(3)
    tokens = rng.integers(0, 12, 300).repeat(rng.integers(1, 3, 300))
    word_bigrams = np.zeros((12, 12))
    np.add.at(word_bigrams, (tokens, np.roll(tokens, -1)), 1)
    classes = np.array([0, 1, *rng.integers(2, 6, 10)])
    movable_words = np.arange(2, 12)

    def count_class_bigrams(assignments):
        return np.eye(6)[assignments].T @ word_bigrams @ np.eye(6)[assignments]

    def score_move(word, target):
        return exchange.log_likelihood(
            count_class_bigrams(np.where(np.arange(12) == word, target, classes))
        )

    contexts = (
        (counts @ np.eye(6)[classes])[movable_words]
        for counts in (word_bigrams, word_bigrams.T)
    )
    self_loops = word_bigrams[movable_words, movable_words]
    best_classes = exchange._best_classes(
        count_class_bigrams(classes), classes[movable_words], *contexts, self_loops
    )
    assert [
        score_move(word, target) for word, target in zip(movable_words, best_classes)
    ] == pytest.approx(
        [
            max(score_move(word, target) for target in range(2, 6))
            for word in movable_words
        ]
    )


def test_words_beyond_max_words_keep_exact_counts(spark):
    docs_df = create_documents_df(spark, [(n, f"w{n} " * (n // 2)) for n in range(60)])
    capped_model = fit_class_model(docs_df, ClassModelConfig(max_words=5))
    assert capped_model.frequent.to_pylist() == ["w58", "w59", "w56", "w57", "w54"]
    (row,) = capped_model.score(create_documents_df(spark, [(1, "w55")])).collect()
    smoothed_total = capped_model.n_tokens + 0.1 * (58 + 2)
    assert row.base_score == pytest.approx(
        math.log10(27.1 / smoothed_total) + math.log10(60.1 / smoothed_total)
    )


@pytest.mark.parametrize("max_words", [0, 7])
def test_clustering_is_independent_of_broadcast_vocabulary_size(
    spark, model, monkeypatch, max_words
):
    monkeypatch.setattr(exchange, "_PAIRS_AT_A_TIME", 100)
    monkeypatch.setattr(exchange, "_FAN_IN", 5)
    monkeypatch.setattr(exchange, "_FEWEST_WORDS_PER_BLOCK", 1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        training_df = create_documents_df(spark, TRAINING_ROWS).repartition(3)
        capped_model = fit_class_model(
            training_df, replace(model.settings, max_words=max_words)
        )
    assert len(capped_model.frequent) == max_words
    assert capped_model.classes.tolist() == model.classes.tolist()
    assert (capped_model.bigrams == model.bigrams).all()
    docs_df = create_documents_df(
        spark, [*TRAINING_ROWS, (-1, "WHO1 new does2 rare3 new WHÄT2 whät2")]
    )
    join_scores, broadcast_scores = (
        dict(lm.score(docs_df).select("doc_id", "score").collect())
        for lm in (capped_model, model)
    )
    assert join_scores == pytest.approx(broadcast_scores)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    (row,) = (
        fit_class_model(create_documents_df(spark, []))
        .score(create_documents_df(spark, [(1, "a b")]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0, abs=1e-9),
    )
    assert -math.inf < row.score < 0


def test_held_out_perplexity_is_lower_than_unigram_baseline(spark, data_dir):
    scored_df = plans.language_model_scores(spark, str(data_dir / "sf0.01")).where(
        "held_out"
    )
    n_tokens, base_score, score = (
        scored_df.groupBy().sum("n_tokens", "base_score", "score").first()
    )
    assert 10 ** ((base_score - score) / n_tokens) < 0.8
