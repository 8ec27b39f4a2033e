"""Convert conversations into training examples, one per assistant reply.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
To prevent special token injection, a backslash is inserted between every ``<`` and ``|``, even if
backslashes already separate them, so removing one restores the text. Roles are URL-encoded.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.operators.hot_keys import SLICES_PER_PARTITION
from dimledger.sizes import shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Output size is quadratic in conversation length, so longer conversations are expanded in slices.
_TURNS_PER_SLICE = 64


def escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example for each turn of ``target_role``, with all earlier turns as its context.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, and ignores other columns. Returns
    ``conv_id``, the example's ``n_turns`` and ``text``, ``is_whole`` if it ends the conversation,
    and the loss mask: the reply's code points from ``loss_start`` up to ``loss_end``.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form
    one conversation. The last example contains its whole conversation, which must therefore fit in
    one row. Turns are shuffled before expansion, and long conversations are spread across tasks.

    :param keep_unanswered: also return each conversation that doesn't end in a reply, in full and
        with an empty loss mask, so that no turn is missing from the output.
    """
    conversations = reduce(DataFrame.unionByName, _split_by_length(turns))
    return _build_examples(conversations, target_role, keep_unanswered)


def audit_expansion(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Expand all conversations, including unanswered ones, and summarize with :func:`read_back`.

    Short conversations are summarized in the task that expands them, avoiding another shuffle.
    """
    example_dfs = (
        _build_examples(df, target_role, keep_unanswered=True)
        for df in _split_by_length(turns)
    )
    return reduce(DataFrame.unionByName, map(read_back, example_dfs))


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape_special_tokens(F.substr("text", start + 1, end - start))


def parse_turns(text: Column) -> Column:
    """Parse an example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        header = F.substring_index(rendered_turn, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape_special_tokens(
                F.substr(rendered_turn, F.length(header) + 2)
            ).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts to audit examples against the source.

    Turns are parsed from the ``is_whole`` example, so expand with ``keep_unanswered``. The loss
    columns cover the masks of all examples in order, and ``formatted_chars`` is the total length
    of the example texts.
    """
    turns = F.col("turns")
    lines = F.transform(
        turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
    )
    summaries = parsed.select(
        "conv_id",
        F.array_size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.struct("n_turns", extract_loss_text().alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    conversations = summaries.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_by_length(turns: DataFrame) -> list[DataFrame]:
    """Render turns and return the short conversations, followed by slices of any long ones."""
    turn = F.struct(
        F.isnull("turn").alias("is_unplaced"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    conversations = sorted_turns.select(
        "conv_id",
        F.size("turns").alias("n_all"),
        F.lit(0).alias("n_before"),
        F.transform("turns", _render_turn).alias("parts"),
        F.col("turns.role").alias("roles"),
    )
    if (
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > _TURNS_PER_SLICE)
        .isEmpty()
    ):
        return [conversations]
    is_long = F.col("n_all") > _TURNS_PER_SLICE
    return [
        conversations.where(~is_long),
        _slice_conversations(conversations.where(is_long)),
    ]


def _slice_conversations(conversations: DataFrame) -> DataFrame:
    """Split conversations into slices of ``roles``, each with all ``parts`` up to its end.

    The number of slices is bounded, so the task that splits a conversation does only linear work.
    """
    n_partitions = shuffle_partitions(conversations.sparkSession)
    total_turns = F.col("n_all")
    offset = F.col("n_before")
    target_length = F.ceil(total_turns / (SLICES_PER_PARTITION * n_partitions)).cast(
        "int"
    )
    slice_length = F.greatest(target_length, F.lit(_TURNS_PER_SLICE))
    return (
        conversations.withColumn(
            "n_before", F.explode(F.sequence(F.lit(0), total_turns - 1, slice_length))
        )
        .withColumn("parts", F.slice("parts", 1, offset + slice_length))
        .withColumn("roles", F.slice("roles", offset + 1, slice_length))
        .repartition(n_partitions, "conv_id", "n_before")
    )


def _build_examples(
    conversations: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    n_turns = F.col("n_before") + F.col("place") + 1
    is_reply = F.col("role") == target_role
    is_last_turn = n_turns == F.col("n_all")
    reply_length = F.length(F.get("parts", n_turns - 1)) - F.length(
        _render_header(F.col("role"))
    )
    examples = (
        conversations.select("*", F.posexplode("roles").alias("place", "role"))
        .where(is_reply | (is_last_turn & F.lit(keep_unanswered)))
        .withColumn("text", F.concat_ws("", F.slice("parts", 1, n_turns)))
        .withColumn("loss_end", F.length("text") - len(TURN_END))
    )
    mask_length = F.when(is_reply, reply_length - len(TURN_END)).otherwise(0)
    return examples.select(
        "conv_id",
        n_turns.alias("n_turns"),
        is_last_turn.alias("is_whole"),
        "text",
        (F.col("loss_end") - mask_length).alias("loss_start"),
        "loss_end",
    )


def _render_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def _render_turn(turn: Column) -> Column:
    return F.concat(
        _render_header(turn.role), escape_special_tokens(turn.text), F.lit(TURN_END)
    )
