"""Skew-aware equi-joins that stay balanced when one key has a large share of the rows.

Broadcast joins need no skew handling, since the other side is not shuffled. Otherwise, the rows of
each hot key are salted across several tasks and the matching rows from the other side are
replicated to each of those tasks. Null keys never match.

If hot keys are not provided, they are detected by sampling the input, which recomputes it. Pass
them explicitly whenever the input is more expensive than a scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null
from dimledger.operators.hot_keys import HotKeys, JoinHotKeys, semi_join_reduce
from dimledger.sizes import estimated_bytes, can_broadcast, shuffle_partitions

# Limits for IN lists embedded in a query plan. Key tables over the byte limit are not scanned.
MAX_IN_LIST_KEYS = 1000
_MAX_IN_LIST_BYTES = 100 * MAX_IN_LIST_KEYS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with few rows per key.

    :param how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    :param hot: the hot keys of ``rows``.
    """
    hot = HotKeys(rows, keys) if hot is None else hot
    if can_broadcast(lookup) or not hot:
        return rows.join(lookup, list(keys), how)
    rows, lookup = salt_join_inputs(rows, lookup, hot, "_salt")
    return rows.join(lookup, [*keys, "_salt"], how).drop("_salt")


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    other_keys = other.select(*keys).distinct()
    return lookup_join(rows, other_keys, keys, "left_semi", hot).select(*rows.columns)


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    other_keys = semi_join_reduce(other.select(*keys), rows, keys)
    return lookup_join(rows, other_keys.distinct(), keys, "left_anti", hot).select(
        *rows.columns
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` before a join with ``keys_df``. Non-matching rows may remain.

    A small key set is pushed down as an IN filter, so the scan can skip pages without those keys.
    """
    if estimated_bytes(keys_df) > _MAX_IN_LIST_BYTES:
        return rows
    in_list = [
        value
        for (value,) in keys_df.select(keys[0]).distinct().take(MAX_IN_LIST_KEYS + 1)
    ]
    return (
        rows
        if len(in_list) > MAX_IN_LIST_KEYS
        else rows.where(F.col(keys[0]).isin(in_list))
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    crowded: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Join two DataFrames that may both have many rows per key.

    Keys with high fan-out are joined separately: the larger side is salted and the smaller side
    is replicated to each salt bucket. Their partition count is set explicitly, since Spark would
    otherwise size it for the small input rather than the large output.

    :param how: ``inner`` or ``left``.
    :param crowded: the hot keys to salt on each side, from :meth:`JoinHotKeys.to_slice`.
    """
    right = semi_join_reduce(right.where(all_not_null(keys)), left, keys)
    left_hot, right_hot = crowded or JoinHotKeys(left, right, keys).to_slice()
    repartition_args = shuffle_partitions(left.sparkSession), *keys, "_slice"
    salted_joins = []
    strategies = (left_hot, (_salt_round_robin, _replicate_across_salts), how), (
        right_hot,
        (_replicate_across_salts, _salt_round_robin),
        "inner",
    )
    for hot, salt_fns, join_type in strategies:
        if hot:
            sides = (
                salt_fn(df.where(hot.is_hot), hot)
                for salt_fn, df in zip(salt_fns, (left, right))
            )
            salted_left, salted_right = (
                side.repartition(*repartition_args) for side in sides
            )
            salted_joins.append(
                salted_left.join(salted_right, [*keys, "_slice"], join_type).drop(
                    "_slice"
                )
            )
            left, right = left.where(~hot.is_hot), right.where(~hot.is_hot)
    return reduce(
        DataFrame.unionByName, salted_joins, left.join(right, list(keys), how)
    )


def _salt_round_robin(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Salt rows round-robin to spread duplicates too. Sort first so retries are deterministic."""
    position = (
        F.xxhash64(F.spark_partition_id()) % hot.slices
        + F.monotonically_increasing_id()
    )
    sorted_rows = rows.sortWithinPartitions(*hot.keys, _content_hash(rows))
    return sorted_rows.withColumn("_slice", F.pmod(position, hot.slices).cast("int"))


def _replicate_across_salts(rows: DataFrame, hot: HotKeys) -> DataFrame:
    return rows.withColumn("_slice", F.explode(F.sequence(F.lit(0), hot.slices - 1)))


def salt_join_inputs(
    rows: DataFrame, other: DataFrame, hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each of ``rows`` one salt for its key and replicate ``other`` across all salts."""
    row_salt = F.when(
        hot.is_hot, F.pmod(_deterministic_salt(rows), hot.slices).cast("int")
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), hot.slices - 1))
    return rows.withColumn(salt_col, row_salt), other.withColumn(salt_col, all_salts)


def _deterministic_salt(rows: DataFrame) -> Column:
    """Hash the partition ID and row content to spread rows evenly, including exact duplicates.

    Unlike ``rand()``, this doesn't depend on row order within a partition, so a task retried
    after an executor failure assigns every row the same salt.
    """
    return F.xxhash64(F.spark_partition_id(), _content_hash(rows))


def _content_hash(rows: DataFrame) -> Column:
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*hashable_cols)
