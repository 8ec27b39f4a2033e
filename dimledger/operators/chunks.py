"""Split the ordered rows of hot keys into consecutive chunks of similar size.

This is range partitioning with the bounds embedded in the query plan as literals. Unlike
``repartitionByRange``, which resamples its bounds on every run, it assigns a row to the same chunk
in every branch of a plan and after every retry, so the result does not need to be materialized.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dimledger.functions.compare import as_positional_struct
from dimledger.operators.hot_keys import HotKeys
from dimledger.scratch import materialize
from dimledger.sizes import shuffle_partitions

# Chunks are hash partitioned, so an even distribution requires several chunks per partition.
CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 4096

_MIN_CHUNK_ROWS = 4
_SAMPLES_PER_CHUNK = 10


def with_chunks(df: DataFrame, sort_key: Column, hot_keys: HotKeys) -> DataFrame:
    """Add ``_chunk``, which is non-decreasing in ``sort_key`` and null for keys that are not hot.

    :param sort_key: a struct of the key and ordering columns. The bounds are sampled from
        ``hot_keys.rows``, which must also contain these columns.
    """
    bounds = _sample_bounds(
        hot_keys.rows.where(hot_keys.is_hot), sort_key, hot_keys.n_rows
    )
    if len(set(bounds)) == len(bounds):
        return _assign_chunks_by_bounds(df, sort_key, bounds, hot_keys)
    # Ties span whole chunks. Add a tiebreaker ID and materialize it so that it stays stable.
    tiebreaker = F.monotonically_increasing_id()
    hot_rows = materialize(df.where(hot_keys.is_hot).withColumn("_tie", tiebreaker))
    all_rows = df.where(~hot_keys.is_hot).unionByName(
        hot_rows, allowMissingColumns=True
    )
    sort_key = as_positional_struct(sort_key, "_tie")
    bounds = _sample_bounds(hot_rows, sort_key, hot_rows.count())
    return _assign_chunks_by_bounds(all_rows, sort_key, bounds, hot_keys).drop("_tie")


def _sample_bounds(df: DataFrame, sort_key: Column, n_rows: float) -> list[str]:
    """Sample range bounds, as JSON, that split the rows into a power-of-two number of chunks."""
    target_chunks = min(
        CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_CHUNKS
    )
    sample_size = target_chunks * _SAMPLES_PER_CHUNK
    fraction = sample_size / max(n_rows, sample_size)
    sample = (
        df.select(sort_key.alias("place")).sample(fraction, seed=0).orderBy("place")
    )
    sampled_keys = [
        text for (text,) in sample.select(F.to_json("place")).take(2 * sample_size)
    ]
    n_chunks = 2 ** int(
        math.log2(max(1, min(target_chunks, len(sampled_keys) // _MIN_CHUNK_ROWS)))
    )
    return [sampled_keys[len(sampled_keys) * i // n_chunks] for i in range(1, n_chunks)]


def _assign_chunks_by_bounds(
    df: DataFrame, sort_key: Column, bounds: list[str], hot_keys: HotKeys
) -> DataFrame:
    """Assign ``_chunk`` with an unrolled binary search over ``bounds``."""
    bounds_type = ArrayType(df.select(sort_key).schema[0].dataType)
    chunk, stride = F.col("_chunk"), len(bounds) + 1
    df = df.withColumn("_chunk", F.when(hot_keys.is_hot, 0))
    while stride > 1:
        midpoints = F.from_json(
            F.lit(f"[{','.join(bounds[stride // 2 - 1 :: stride])}]"), bounds_type
        )
        upper_half = F.when(sort_key >= F.get(midpoints, chunk), 1).otherwise(0)
        df = df.withColumn("_chunk", 2 * chunk + upper_half)
        stride = stride // 2
    return df
