"""Approximate statistics from mergeable sketches, for sizing loads without shuffling every key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import all_of, all_not_null
from dimledger.model import Dimension
from dimledger.operators.joins import lookup_join

# 2**14 HyperLogLog buckets have a standard error of 0.8%.
HLL_BUCKET_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Frequent-item sketches are merged in this many groups first, so that no task merges them all.
SKETCH_MERGE_GROUPS = 256

# These give the Bloom filter a false positive rate of about 0.5%.
FILTER_BITS_PER_KEY = 11
FILTER_NUM_HASHES = 7

# The size of Spark's bitmaps.
_BLOCK_BITS = 32_768


def estimate_distinct_keys_by_day(
    df: DataFrame, key: str, day: Column, trailing_days: int = 7
) -> DataFrame:
    """Estimate daily (``on_day``), rolling (``trailing``) and cumulative (``so_far``) distinct keys.

    The input is scanned once to build one sketch per ``day``. All counts come from those sketches.
    """
    sketches = (
        df.where(F.isnotnull(key))
        .groupBy(day.alias("day"))
        .agg(F.hll_sketch_agg(key, HLL_BUCKET_BITS).alias("sketch"))
    )
    day_window = Window.orderBy(F.unix_date("day"))
    windows = {
        "trailing": day_window.rangeBetween(1 - trailing_days, 0),
        "so_far": day_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    return sketches.select(
        "day",
        F.hll_sketch_estimate("sketch").alias("on_day"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def estimate_lifetime_quantiles(
    versions: DataFrame, dimension: Dimension, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of closed versions' lifetimes in days, per ``start_year``."""
    lifetime_days = F.datediff(dimension.end, dimension.start)
    estimates = F.percentile_approx(
        lifetime_days, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        versions.where(~F.col(dimension.current) & (lifetime_days >= 0))
        .groupBy(F.year(dimension.start).alias("start_year"))
        .agg(
            F.count("*").alias("n_versions"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_frequent_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return every key with at least ``min_fraction`` of the rows, and none below half of that.

    ``total_rows`` is exact. The error in ``est_rows`` is less than ``min_fraction * total_rows / 4``.
    """
    max_items_tracked = math.ceil(16 / min_fraction)
    k = math.ceil(2 / min_fraction)
    merge_group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_GROUPS))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(key), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k))
    return (
        df.where(F.isnotnull(key))
        .withColumn("group", merge_group)
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias(key, "est_rows"), "total_rows")
        .where(F.col("est_rows") >= 0.75 * min_fraction * F.col("total_rows"))
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a blocked Bloom filter of the input keys, using less than 1.5 bytes per key.

    All bits for a key fall in one 4 KB ``block``, so the filter is an ordinary table that can grow
    beyond the memory of a single machine.
    """
    non_null_df = df.where(all_not_null(keys))
    n_blocks = max(
        1, math.ceil(non_null_df.count() * FILTER_BITS_PER_KEY / _BLOCK_BITS)
    )
    block, bit_positions = _bloom_filter_positions(F.col("_hash"), n_blocks)
    # Shuffle the hashes instead of partial bitmaps, which would be nearly empty.
    return (
        non_null_df.select(_key_hash(keys).alias("_hash"))
        .distinct()
        .withColumn("block", block)
        .repartition("block")
        .select("block", F.explode(F.array(*bit_positions)).alias("place"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("place").alias("bits"))
        .withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add ``maybe_known`` by probing a :func:`build_bloom_filter` result (no false negatives)."""
    metadata = bloom_filter.select("n_blocks").first()
    block, bit_positions = _bloom_filter_positions(
        _key_hash(keys), metadata.n_blocks if metadata else 1
    )
    blocks = bloom_filter.select(
        F.col("block").alias("_block"), F.col("bits").alias("_bits")
    )

    def is_bit_set(position: Column) -> Column:
        byte = F.substr("_bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
        return (
            F.bit_get(
                F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
            )
            == 1
        )

    all_bits_set = all_of(map(is_bit_set, bit_positions)).eqNullSafe(True)
    return lookup_join(df.withColumn("_block", block), blocks, ["_block"]).select(
        *df.columns, (all_not_null(keys) & all_bits_set).alias("maybe_known")
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash keys as strings, so that the batch and the table can use different integer widths."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _bloom_filter_positions(
    key_hash: Column, n_blocks: int
) -> tuple[Column, list[Column]]:
    hashes = (F.xxhash64(key_hash, F.lit(i)) for i in range(FILTER_NUM_HASHES))
    return F.pmod(key_hash, F.lit(n_blocks)), [
        F.pmod(h, F.lit(_BLOCK_BITS)) for h in hashes
    ]
