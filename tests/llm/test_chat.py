"""Tests for chat training examples. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from dimledger.llm import chat
from tests.llm.texts import count_rows_per_partition, add_conflicting_columns
from tests.support import to_multiset, get_executed_plan, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé \U0001f33f"),
        ("user", "And?"),
        ("assistant", "No"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("user", "Bye")])
    ]
    examples_df = chat.expand_replies(
        table(spark, TURNS_SCHEMA, [*rows[::-1], (2, 0, "user", "alone")])
    )
    first, second = sorted(examples_df.collect())
    assert first.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé \U0001f33f<|im_end|>\n"
    )
    assert second.text.startswith(first.text) and second.n_turns == 4
    loss_texts = [row.text[row.loss_start : row.loss_end] for row in (first, second)]
    assert loss_texts == [messages[1][1], "No"]
    plan = get_executed_plan(chat.read_back(examples_df))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_arbitrary_turns_round_trip_without_special_token_injection(spark):
    rng = random.Random(5)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "%",
        "+",
        " ",
        "é",
        chat.TURN_START,
        chat.TURN_END,
        "assistant",
    ]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 8]
        )

    rows = [
        (
            conv_id,
            rng.choice([None, 0, 1, 2]),
            rng.choice(["assistant", generate_text()]),
            generate_text(),
        )
        for conv_id in [None, *range(60)] * 5
    ]
    rows += [
        rows[0],
        (99, 0, "assistant", "<\\|" * 300_000),
        (98, 0, "user", "unanswered"),
    ]
    turns_df = add_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows), "parts", "place"
    )
    examples_df = chat.expand_replies(turns_df, keep_unanswered=True)

    def summarize_conversation(conv_id):
        turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        loss_text = "".join(
            content for *_, role, content in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{content}\n" for *_, role, content in turns)
        return (
            conv_id,
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )

    actual_df = chat.read_back(examples_df).drop("formatted_chars")
    assert to_multiset(actual_df) == to_multiset(
        map(summarize_conversation, {row[0] for row in rows})
    )
    assert to_multiset(
        chat.audit_expansion(turns_df).drop("formatted_chars")
    ) == to_multiset(actual_df)
    assert examples_df.where(
        F.regexp_count("text", F.lit(r"<\|")) != 2 * F.col("n_turns")
    ).isEmpty()


def test_long_conversation_is_expanded_across_partitions(spark):
    turn_counts = {None: 2001, 1: 129, 2: 128, 3: 65, 4: 64, 5: 2}
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], str(turn))
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    turns_df = table(spark, TURNS_SCHEMA, rows)
    examples_df = chat.expand_replies(turns_df, keep_unanswered=True)

    expected = []
    transcripts = dict.fromkeys(turn_counts, "")
    for conv_id, turn, role, content in rows:
        transcripts[conv_id] += f"{chat.TURN_START}{role}\n{content}{chat.TURN_END}"
        text = transcripts[conv_id]
        is_last_turn = turn + 1 == turn_counts[conv_id]
        loss_end = len(text) - len(chat.TURN_END)
        if role == "assistant" or is_last_turn:
            loss_start = loss_end - len(content) * (role == "assistant")
            expected.append(
                (conv_id, turn + 1, is_last_turn, digest(text), loss_start, loss_end)
            )
    assert to_multiset(
        examples_df.withColumn("text", F.sha2("text", 256))
    ) == to_multiset(expected)
    partition_sizes = count_rows_per_partition(examples_df.where(F.isnull("conv_id")))
    assert max(partition_sizes) <= sum(partition_sizes) / 3
    assert to_multiset(chat.audit_expansion(turns_df)) == to_multiset(
        chat.read_back(examples_df)
    )


def test_empty_input_produces_no_examples(spark):
    assert chat.read_back(chat.expand_replies(table(spark, TURNS_SCHEMA, []))).isEmpty()
    assert chat.audit_expansion(table(spark, TURNS_SCHEMA, [])).isEmpty()
