"""Data skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from dimledger.functions.compare import as_positional_struct
from dimledger.sizes import (
    can_broadcast,
    input_bytes,
    is_small_input,
    shuffle_partitions,
)

HOT_ROWS_SETTING = "spark.dimledger.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# Cap the hot key list embedded in query plans. An omitted key fills less than a quarter of a
# partition, or 1/10,000 of the rows, and is still processed correctly as a regular key.
HOT_KEYS_PER_PARTITION = 4
MAX_HOT_KEYS = 10_000

# Salt buckets (slices) are hash partitioned, so an even distribution needs several per partition.
SLICES_PER_PARTITION = 8

_SAMPLES_PER_HOT_KEY = 100
_TYPICAL_ROW_BYTES = 100


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The hot keys of a DataFrame. Truthy if there are any.

    Counts are estimated lazily from a sample of the key columns and cached. Hot keys only affect
    how work is distributed, never the result, so detect them on a DataFrame that is cheap to scan
    and reuse them for DataFrames derived from it.

    :param counted_in: the row count column, if ``rows`` is already aggregated to one row per key.
    :param known: precomputed hot keys with their row counts, if available.
    """

    rows: DataFrame | None
    keys: Sequence[str]
    counted_in: str | None = None
    known: list[tuple[list, float]] | None = None

    def __bool__(self) -> bool:
        return bool(self._heaviest)

    @property
    def n_rows(self) -> float:
        """Estimated total row count across all hot keys."""
        return sum(n_rows for _, n_rows in self._heaviest)

    @cached_property
    def is_hot(self) -> Column:
        """Non-null hot key predicate that is pushed below aggregates and windows on the key."""
        return self._is_among([key for key, _ in self._heaviest])

    @cached_property
    def slices(self) -> Column:
        """Number of salt buckets for a row's key; 1 for a regular key.

        Bucket counts are rounded to powers of four so that a few IN lists cover all hot keys.
        """
        max_buckets = SLICES_PER_PARTITION * shuffle_partitions(self.rows.sparkSession)
        keys_by_buckets = defaultdict(list)
        for key, n_rows in self._heaviest:
            keys_by_buckets[
                min(max_buckets, 4 ** math.ceil(1 + math.log(n_rows / self._limit, 4)))
            ].append(key)
        cases = (
            F.when(self._is_among(keys), n_buckets)
            for n_buckets, keys in keys_by_buckets.items()
        )
        return F.coalesce(*cases, F.lit(1))

    @cached_property
    def _limit(self) -> int:
        return _get_hot_key_threshold(self.rows.sparkSession)

    @cached_property
    def _heaviest(self) -> list[tuple[list, float]]:
        """Hot keys with their row counts. Empty if the input is too small to contain one."""
        if self.known is not None:
            return self.known
        if self.counted_in:
            counts = self.rows.select(*self.keys, F.col(self.counted_in).alias("_rows"))
        elif (
            self.rows is None
            or input_bytes(self.rows) < self._limit * _TYPICAL_ROW_BYTES
        ):
            return []
        else:
            fraction = min(1.0, _SAMPLES_PER_HOT_KEY / self._limit)
            sample = self.rows.select(*self.keys).sample(fraction, seed=0)
            counts = sample.groupBy(*self.keys).agg(
                (F.count("*") / fraction).alias("_rows")
            )
        return [(key, n_rows) for *key, n_rows in _collect_top_hot_keys(counts)]

    def _is_among(self, key_values: Sequence[Sequence]) -> Column:
        """Build a null-safe IN predicate by comparing keys as structs."""
        key_struct = as_positional_struct(*self.keys)
        key_type = self.rows.select(key_struct).schema[0].dataType
        return key_struct.isin(
            *(_typed_literal(value, key_type) for value in key_values)
        )


class SortedHotKeys(HotKeys):
    """Hot keys of a DataFrame whose files may be sorted by key, such as a stream's logs."""

    @classmethod
    def of(cls, hot: HotKeys) -> SortedHotKeys:
        return cls(hot.rows, hot.keys, hot.counted_in, hot.known)

    @cached_property
    def is_hot(self) -> Column:
        """Hot key predicate with an extra filter on the first key column for page skipping."""
        first_col = F.col(self.keys[0])
        data_type = self.rows.select(self.keys[0]).schema[0].dataType
        values = [
            _typed_literal(key[0], data_type)
            for key, _ in self._heaviest
            if key[0] is not None
        ]
        pushdown_filter = first_col.isNull() | first_col.isin(*values)
        return pushdown_filter & self._is_among([key for key, _ in self._heaviest])


@dataclass(frozen=True, eq=False)
class JoinHotKeys:
    """Join keys that produce too many output rows for one task, even from few input rows.

    Counts are exact and computed lazily. Reuse them for joins of DataFrames derived from these
    inputs, provided that no right-side key has been dropped.

    :param right_power: 2 if each output row is repeated again for every row on the right.
    """

    left: DataFrame
    right: DataFrame
    keys: Sequence[str]
    right_power: int = 1

    def to_slice(self, flipped: bool = False) -> tuple[HotKeys, HotKeys]:
        """Return the keys to salt on the left side of the join and those to salt on the right.

        Each key is salted on the side with more rows. Keys containing a null never match and are
        always salted on the left.

        :param flipped: whether the join swaps the left and right inputs.
        """
        keys_by_side = [], []
        for *key, n_left, n_right, n_pairs in self._crowded:
            is_larger_on_right = n_left > n_right if flipped else n_right > n_left
            keys_by_side[is_larger_on_right and None not in key].append((key, n_pairs))
        return tuple(
            HotKeys(self._both, self.keys, known=side_keys)
            for side_keys in keys_by_side
        )

    def hot_on_left(self) -> HotKeys:
        """Return the left side's hot keys, reusing the exact counts instead of sampling."""
        threshold = _get_hot_key_threshold(self.left.sparkSession)
        hot_counts = [
            (key, n_left) for *key, n_left, _, _ in self._crowded if n_left > threshold
        ]
        return HotKeys(self.left, self.keys, known=hot_counts)

    @cached_property
    def _both(self) -> DataFrame:
        left = self.left.select(*self.keys)
        right = semi_join_reduce(self.right.select(*self.keys), left, self.keys)
        return left.withColumn("_is_left", F.lit(True)).union(
            right.select("*", F.lit(False))
        )

    @cached_property
    def _crowded(self) -> list:
        n_left = F.count_if("_is_left")
        n_right = F.count_if(~F.col("_is_left"))
        n_pairs = (
            F.greatest(n_left, F.lit(1))
            * F.greatest(n_right, F.lit(1)) ** self.right_power
        )
        # Coalesce small inputs to one partition to avoid a shuffle.
        combined = self._both.coalesce(1) if is_small_input(self._both) else self._both
        counts = combined.groupBy(*self.keys).agg(
            n_left, n_right, n_pairs.alias("_rows")
        )
        return _collect_top_hot_keys(counts)


def semi_join_reduce(
    large: DataFrame, small: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a join's large right side before the shuffle if only the left can be broadcast.

    Spark can't broadcast the left side of a left outer or anti join directly.
    """
    if can_broadcast(large) or not can_broadcast(small.select(*keys)):
        return large
    return large.join(small.select(*keys), list(keys), "left_semi")


def _typed_literal(value, data_type: DataType) -> Column:
    if value is None or not isinstance(data_type, StructType):
        return F.lit(value).cast(data_type)
    field_values = zip(value, data_type)
    return F.struct(
        *(
            _typed_literal(v, field.dataType).alias(field.name)
            for v, field in field_values
        )
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _collect_top_hot_keys(counts: DataFrame) -> list:
    spark = counts.sparkSession
    max_keys = min(HOT_KEYS_PER_PARTITION * shuffle_partitions(spark), MAX_HOT_KEYS)
    return (
        counts.where(F.col("_rows") > _get_hot_key_threshold(spark))
        .orderBy(F.desc("_rows"))
        .take(max_keys)
    )


# For inputs known to have few rows per key, such as those aggregated by key or by key and day.
NO_HOT_KEYS = HotKeys(None, ())
