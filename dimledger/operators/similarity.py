"""Exact similarity self-join for strings within a Levenshtein distance of two.

Two edits leave at least two quarters of a string unchanged. Each string therefore gets a blocking
entry for every pair of quarters and every offset that edits could shift them to, bucketed by a hash
of their content. Strings within two edits are guaranteed to share a bucket.

Segment boundaries are based on the rounded length (the *width*) of the shorter string in a pair. An
entry is an *anchor* if it represents that shorter string. Entries are shuffled once, without their
text: a 64-bit *signature* filters out nearly all false positives within a bucket.

Skewed buckets, such as the residents of one city, are split by removing the shared substrings and
blocking on the thirds of the remainder (``rest``), one of which is unchanged. Larger tables have
more skewed buckets, so splitting is designed to emit few entries. No bucket is dropped or capped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.operators.hot_keys import HotKeys, semi_join_reduce
from dimledger.operators.joins import lookup_join, many_to_many_join
from dimledger.scratch import materialize
from dimledger.sizes import input_bytes, shuffle_partitions

MAX_EDIT_DISTANCE = 2

# Buckets with more anchors than this are split instead of compared pairwise. Up to about
# this size, comparing signatures is cheaper than generating and shuffling more entries.
ANCHORS_PER_BUCKET = 1024

# These settings affect only the execution plan, never the result.
_SAMPLES_PER_HOT_BLOCK = 16
_TEXTS_PER_TASK = 50_000
_BROADCAST_CROWD_BYTES = 8_000_000

# Indices of two unchanged quarters, and the shift of the inner ones caused by a preceding edit.
_QUARTER_PAIR_SHIFTS = [(0, 1, 0), (0, 3, 0), (2, 3, 0)] + [
    (first, second, shift)
    for first, second in ((0, 2), (1, 2), (1, 3))
    for shift in (-1, 0, 1)
]

# Index and shift of an unchanged third. The middle one is needed only if both others have an edit.
_THIRD_SEGMENT_SHIFTS = [(0, 0), (1, -1), (1, 0), (1, 1), (2, 0)]

# Shorter strings have too few characters to round down, so they are segmented by exact length.
_MIN_SHARED_WIDTH = 8


def find_similar_pairs(rows: DataFrame, text: str) -> DataFrame:
    """Return pairs of similar rows as structs ``a`` and ``b``, with their edit ``distance``.

    Texts must be distinct. Edits are counted in code points, and ``a`` has the text that sorts first.
    """
    rows_with_id = materialize(rows.withColumn("_id", F.monotonically_increasing_id()))
    pairs = candidates = materialize(
        _generate_candidate_pairs(rows_with_id.select("_id", F.col(text).alias("text")))
    )
    for side in "ab":
        key = f"id_{side}"
        lookup_df = rows_with_id.select(
            F.col("_id").alias(key), F.struct(*rows.columns).alias(side)
        )
        lookup_df = semi_join_reduce(lookup_df, candidates, [key])
        pairs = lookup_join(
            pairs, lookup_df, [key], "inner", HotKeys(candidates, [key])
        )
    a, b = F.col("a"), F.col("b")
    in_order = a[text] < b[text]
    return pairs.select(
        F.when(in_order, a).otherwise(b).alias("a"),
        F.when(in_order, b).otherwise(a).alias("b"),
        F.levenshtein(a[text], b[text], MAX_EDIT_DISTANCE).alias("distance"),
    ).where("distance >= 0")


def _generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    remainders = texts.select(
        "_id",
        _bigram_signature(F.col("text")).alias("signature"),
        F.lit(0).alias("bucket"),
        F.lit(True).alias("is_anchor"),
        F.col("text").alias("rest"),
    )
    candidate_dfs = []
    blocking_fn = _block_by_quarters
    while True:
        num_partitions = max(
            shuffle_partitions(texts.sparkSession),
            remainders.count() // _TEXTS_PER_TASK,
        )
        entries = blocking_fn(remainders)
        skewed_buckets = _find_skewed_buckets(remainders, blocking_fn)
        if skewed_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                candidate_dfs,
                _self_join_buckets(entries, num_partitions),
            ).distinct()
        candidate_dfs.append(
            _self_join_buckets(
                _join_skewed_buckets(entries, skewed_buckets, "left_anti"),
                num_partitions,
            )
        )
        skewed_entries = materialize(
            _join_skewed_buckets(entries, skewed_buckets, "left_semi")
        )
        skewed_buckets = _find_candidate_buckets(skewed_entries)
        to_split = skewed_buckets.where("is_divided")
        to_compare = skewed_buckets.where("NOT is_divided")
        if not to_compare.isEmpty():
            candidate_dfs.append(
                _self_join_skewed_buckets(
                    _join_skewed_buckets(skewed_entries, to_compare, "left_semi")
                )
            )
        if to_split.isEmpty():
            return reduce(DataFrame.union, candidate_dfs).distinct()
        trimmed_remainder = F.expr(
            "substring(rest, head + 1, length(rest) - head - tail)"
        )
        remainders = _join_skewed_buckets(skewed_entries, to_split, "inner").withColumn(
            "rest", trimmed_remainder
        )
        blocking_fn = _block_by_thirds


def _bigram_signature(text: Column) -> Column:
    """Compute a 64-bit signature. Each bigram flips one bit, so an edit changes at most four."""
    characters = F.split(text, "")
    bit_masks = F.zip_with(
        characters, F.slice(characters, 2, F.size(characters)), _bigram_bit_mask
    )
    return F.aggregate(
        bit_masks, F.lit(0).cast("bigint"), lambda acc, mask: acc.bitwiseXOR(mask)
    )


def _bigram_bit_mask(character: Column, following: Column) -> Column:
    bit_position = F.pmod(F.hash(character, following), 64)
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def _block_by_quarters(rests: DataFrame) -> DataFrame:
    """Emit a blocking entry for each candidate width, pair of unchanged quarters and shift.

    Offsets are relative to the start of the string, or to its end if no edit follows the quarter.
    """
    remainder = F.col("rest")
    length = F.col("length")
    width = F.col("width")
    first = F.col("first")
    second = F.col("second")
    shift = F.col("shift")

    def get_bounds(quarter: Column) -> tuple[Column, Column]:
        from_end = (quarter == 3) | (first == 2)
        offset = F.when(from_end, length - width).when(quarter > 0, shift).otherwise(0)
        return tuple(
            F.shiftright(width * i, 2) + offset for i in (quarter, quarter + 1)
        )

    def get_segment(start: Column, end: Column) -> Column:
        return F.substring(remainder, start + 1, end - start)

    alignments = F.array(
        *(F.struct(*map(F.lit, alignment)) for alignment in _QUARTER_PAIR_SHIFTS)
    )
    (start_1, end_1), (start_2, end_2) = get_bounds(first), get_bounds(second)
    key_segments = get_segment(start_1, end_1), get_segment(start_2, end_2)
    other_segments = (
        get_segment(F.lit(0), start_1),
        get_segment(end_1, start_2),
        get_segment(end_2, length),
    )
    return (
        rests.withColumn("length", F.length(remainder))
        .withColumn("width", F.explode(_candidate_segment_widths(length)))
        .select("*", F.inline(alignments).alias("first", "second", "shift"))
        .where((start_1 >= 0) & (end_1 <= start_2) & (end_2 <= length))
        .select(
            "_id",
            "signature",
            F.xxhash64("bucket", width, first, second, *key_segments).alias("bucket"),
            (F.col("is_anchor") & (shift == 0) & (width == _width(length))).alias(
                "is_anchor"
            ),
            F.concat(*other_segments).alias("rest"),
        )
    )


def _block_by_thirds(rests: DataFrame) -> DataFrame:
    """Emit a blocking entry for each third and shift, aligning the last third to the string's end.

    The thirds of a bucket's shortest anchor fit in all other anchors, so all can use ``least_width``.
    """
    remainder = F.col("rest")
    length = F.col("length")
    width = F.col("width")
    third, shift = F.col("third"), F.col("shift")
    use_shared_width = F.col("least_width") >= _MIN_SHARED_WIDTH
    widths = F.when(use_shared_width, F.array("least_width")).otherwise(
        _candidate_segment_widths(length)
    )
    is_anchor_alignment = (shift == 0) & (use_shared_width | (width == _width(length)))
    alignments = F.array(
        *(F.struct(*map(F.lit, alignment)) for alignment in _THIRD_SEGMENT_SHIFTS)
    )
    offset = F.when(third == 2, length - width).otherwise(shift)
    start, end = ((width * i / 3).cast("int") + offset for i in (third, third + 1))
    key_segment = F.substring(remainder, start + 1, end - start)
    return (
        rests.withColumn("length", F.length(remainder))
        .withColumn("width", F.explode(widths))
        .select("*", F.inline(alignments).alias("third", "shift"))
        .where((start >= 0) & (end <= length))
        .select(
            "_id",
            "signature",
            F.xxhash64("bucket", width, third, key_segment).alias("bucket"),
            (F.col("is_anchor") & is_anchor_alignment).alias("is_anchor"),
            F.concat(F.left(remainder, start), F.right(remainder, length - end)).alias(
                "rest"
            ),
        )
    )


def _width(length: Column) -> Column:
    """Round longer lengths down to a multiple of four, so one entry covers several lengths."""
    return F.when(length < _MIN_SHARED_WIDTH, length).otherwise(length - length % 4)


def _candidate_segment_widths(length: Column) -> Column:
    widths = (
        _width(F.greatest(length - deletions, F.lit(0)))
        for deletions in range(MAX_EDIT_DISTANCE + 1)
    )
    return F.array_distinct(F.array(*widths))


def _find_skewed_buckets(
    rests: DataFrame, blocking_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Use a sample to find buckets with too many ``entries`` for pairwise comparison."""
    stride = max(1, ANCHORS_PER_BUCKET // _SAMPLES_PER_HOT_BLOCK)
    sample = blocking_fn(rests.where(F.xxhash64("_id") % stride == 0))
    bucket_sizes = sample.groupBy("bucket").agg(
        (F.count("*") * stride).alias("entries")
    )
    return materialize(bucket_sizes.where(F.col("entries") > ANCHORS_PER_BUCKET))


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return buckets with an anchor and another string, flagging those to split as ``is_divided``.

    ``head`` and ``tail`` are the lengths of the remainders' common prefix and suffix, which do not
    affect edit distance. Anchors with at most two other characters always match each other.
    """
    remainder = F.col("rest")
    length = F.length("rest")
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("entries"),
        F.count_if("is_anchor").alias("anchors"),
        (F.min("_id") < F.max("_id")).alias("is_shared"),
        F.min(length).alias("shortest"),
        F.min(F.when(F.col("is_anchor"), length)).alias("shortest_anchor"),
        F.max(F.when(F.col("is_anchor"), length)).alias("longest_anchor"),
        F.least(_common_prefix_length(remainder), F.min(length)).alias("head"),
        _common_prefix_length(F.reverse(remainder)).alias("tail"),
    )
    is_splittable = F.expr("longest_anchor - head - tail") > MAX_EDIT_DISTANCE
    return materialize(
        bucket_stats.where("anchors > 0 AND is_shared")
        .withColumn("tail", F.expr("least(tail, shortest - head)"))
        .withColumn(
            "is_divided", (F.col("anchors") > ANCHORS_PER_BUCKET) & is_splittable
        )
        .withColumn("least_width", F.expr("shortest_anchor - head - tail"))
        .select("bucket", "entries", "head", "tail", "least_width", "is_divided")
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute a group's common prefix length from its lexicographic minimum and maximum."""
    min_chars, max_chars = (F.split(agg_fn(text), "") for agg_fn in (F.min, F.max))
    char_matches = F.zip_with(min_chars, max_chars, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _join_skewed_buckets(
    entries: DataFrame, skewed_buckets: DataFrame, how: str
) -> DataFrame:
    """Join entries to the skewed buckets, broadcasting the bucket table if it is small enough."""
    if input_bytes(skewed_buckets) <= _BROADCAST_CROWD_BYTES:
        return entries.join(F.broadcast(skewed_buckets), "bucket", how)
    hot_keys = HotKeys(skewed_buckets, ["bucket"], counted_in="entries")
    return lookup_join(entries, skewed_buckets, ["bucket"], how, hot_keys)


def _self_join_buckets(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Find candidate pairs within each bucket, reusing one shuffle for both sides of the join."""
    partitioned = entries.drop("rest").repartition(num_partitions, "bucket")
    pairs = _add_side_suffix(partitioned, "a").join(
        _add_side_suffix(partitioned, "b").hint("merge"), "bucket"
    )
    return _filter_by_signature(
        pairs.where("_id_a < _id_b AND (is_anchor_a OR is_anchor_b)")
    )


def _self_join_skewed_buckets(entries: DataFrame) -> DataFrame:
    """Find candidate pairs within skewed buckets, distributing large buckets across tasks."""
    entries = materialize(entries.drop("rest"))
    pairs = many_to_many_join(
        _add_side_suffix(entries, "a"),
        _add_side_suffix(entries.where("is_anchor"), "b"),
        ["bucket"],
    )
    return _filter_by_signature(pairs.where("_id_a != _id_b"))


def _add_side_suffix(entries: DataFrame, side: str) -> DataFrame:
    columns = "_id", "signature", "is_anchor"
    return entries.withColumnsRenamed({name: f"{name}_{side}" for name in columns})


def _filter_by_signature(pairs: DataFrame) -> DataFrame:
    hamming_distance = F.bit_count(
        F.col("signature_a").bitwiseXOR(F.col("signature_b"))
    )
    return pairs.where(hamming_distance <= 4 * MAX_EDIT_DISTANCE).select(
        F.least("_id_a", "_id_b").alias("id_a"),
        F.greatest("_id_a", "_id_b").alias("id_b"),
    )
