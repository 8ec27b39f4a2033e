import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from dimledger.llm import plans, toxicity
from dimledger.llm.toxicity import TrainingConfig, fit_toxicity, sample_labelled_texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    to_multiset,
    get_executed_plan,
    settings,
    fetch_sql_rows,
    table,
)

EXAMPLES_SCHEMA = "text string, toxic int"
# The insults are synthetic test data.
TOXIC_EXAMPLES = [
    (f"{generate_text(n, 30)} NITWIT! {generate_text(-n, 9)}", 1) for n in range(40)
]
NON_TOXIC_EXAMPLES = [(generate_text(n, 40), 0) for n in range(100, 300)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        table(
            spark,
            EXAMPLES_SCHEMA,
            [*TOXIC_EXAMPLES, *NON_TOXIC_EXAMPLES, (None, 0), ("nitwit", None)],
        )
    )


def test_meets_recall_and_precision_targets_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = dict(fetch_sql_rows(folder, "SELECT doc_id, toxic FROM labels"))
    scored_rows = plans.toxicity_scores(spark, folder).where("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.85 * (true_positives + outcomes.count((1, 0)))
    assert true_positives > 0.95 * (true_positives + outcomes.count((0, 1)))


def test_shard_training_matches_reference_ftrl_proximal():
    rng = random.Random(1)
    config = TrainingConfig(hash_bits=10, l1=0.25, l2=0.1, passes=2)
    texts = [generate_text(n, rng.randrange(8), vocabulary=12) for n in range(40)]
    shard = pa.table({"text": texts, "label": [float("w3" in text) for text in texts]})
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(slot, l1):
        excess = max(abs(z[slot]) - (l1 if slot != config.bias_slot else 0), 0)
        denominator = (config.beta + math.sqrt(n[slot])) / config.alpha + config.l2
        return -math.copysign(excess, z[slot]) / denominator

    for l1 in (0.25, 0.5):
        for slots, label in zip(
            toxicity._build_examples(shard, config), shard["label"].to_pylist()
        ):
            x = dict(zip(slots.tolist(), toxicity._feature_values(slots, 10).tolist()))
            w = {slot: compute_weight(slot, l1) for slot in x}
            error = 1 / (1 + math.exp(-sum(w[slot] * x[slot] for slot in x))) - label
            for slot, value in x.items():
                g = error * value
                sigma = (math.sqrt(n[slot] + g * g) - math.sqrt(n[slot])) / config.alpha
                z[slot] += g - sigma * w[slot]
                n[slot] += g * g
    trained = toxicity._train_shard(shard, config).to_pydict()
    actual_weights = dict.fromkeys(z, 0.0) | dict(
        zip(trained["slot"], trained["weight"])
    )
    assert actual_weights == pytest.approx(
        {slot: compute_weight(slot, 0.5) for slot in list(z)}, abs=1e-3
    )


def test_model_weights_are_sparse(model):
    assert len(model.slots) < 100


def test_scores_edge_cases_and_detects_toxicity_in_long_document(spark, model):
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, "calm " * 500_000 + "nitwit")]
        ),
        "Score",
    )
    scored_df = model.score(docs_df)
    rows = scored_df.collect()
    assert [row.doc_id for row in rows if row.score >= 0.5] == [1]
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and preserves_conflicting_columns(rows)
    assert len({row.score for row in rows if row.doc_id in (900, 901, 902)}) == 1
    assert "Exchange" not in get_executed_plan(scored_df)


def test_skip_grams_capture_word_order(spark):
    def build_sentence(first_word, last_word, seed):
        return f"{generate_text(seed, 3)} {first_word} {generate_text(-seed, 1)} {last_word}"

    rows = [(build_sentence("you", "pig", n), 1) for n in range(150)]
    rows += [(build_sentence("pig", "you", n), 0) for n in range(150, 300)]
    sharded_model = fit_toxicity(
        table(spark, EXAMPLES_SCHEMA, rows), training=TrainingConfig(shard_bytes=4000)
    )
    docs_df = create_documents_df(spark, [(1, "you filthy pig"), (2, "pig that you")])
    assert [row.doc_id for row in sharded_model.drop_toxic(docs_df).collect()] == [2]


@pytest.mark.parametrize("rows", [[], [("a", 0)] * 500 + [("b", 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, rows):
    untrained_model = fit_toxicity(
        table(spark, EXAMPLES_SCHEMA, rows), training=TrainingConfig(max_examples=2)
    )
    assert untrained_model.drop_toxic(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).count() == len(EDGE_CASE_ROWS)


def test_large_label_table_is_sampled_before_join(spark, monkeypatch):
    monkeypatch.setattr("dimledger.llm.rows.BROADCAST_FILE_BYTES", 20_000)
    docs_df = spark.range(50_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.range(200_000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        examples_df = sample_labelled_texts(
            docs_df, labels_df, training=TrainingConfig(max_examples=500)
        )
        assert 400 < examples_df.count() < 600
        assert "hashpartitioning" not in get_executed_plan(examples_df)


def test_conflicting_labels_resolve_to_max_ignoring_nulls(spark):
    rows = [(900, 0), (900, 1), (900, None), (901, None), (903, 0), (None, 1), (7, 1)]
    labels_df = add_conflicting_columns(
        table(spark, "doc_id bigint, toxic int", rows), "text"
    )
    examples_df = sample_labelled_texts(
        add_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS), "toxic"),
        labels_df,
    )
    assert to_multiset(examples_df) == to_multiset(
        [(900, None, 1), (903, "twice", 0), (903, "twice", 0)]
    )
