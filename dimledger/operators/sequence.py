"""Skew-aware window functions that never process a hot key in a single task.

A regular key is one window partition. A hot key is split into chunks; each chunk is its own
partition, and its results are then combined with partial aggregates from the key's other chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dimledger.functions.compare import as_positional_struct, is_distinct_from
from dimledger.operators.chunks import with_chunks
from dimledger.operators.hot_keys import NO_HOT_KEYS, HotKeys

ColumnOrName = Column | str


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, keys, order, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    return _one_per_key(df, keys, order, F.min_by)


def last_per_day(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    order: Sequence[ColumnOrName],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Deduplicate to the last row per key and ``day_col``, which must not be null.

    Each key's row count is then bounded by the number of calendar days. Only hot keys are
    pre-aggregated before the shuffle by key, so downstream windows ordered by day need no
    additional shuffle or sort.
    """
    hot = HotKeys(df, keys) if hot is None else hot
    if hot:
        deduplicated = last_per_key(df.where(hot.is_hot), [*keys, day_col], order)
        df = df.where(~hot.is_hot).unionByName(deduplicated)
    next_day = F.lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col, *order))
    return (
        df.withColumn("_next_day", next_day)
        .where(is_distinct_from(day_col, "_next_day"))
        .drop("_next_day")
    )


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    selected_row = agg_fn(
        F.struct(*df.drop(*keys).columns), as_positional_struct(*order)
    )
    return (
        df.groupBy(*keys).agg(selected_row.alias("_picked")).select(*keys, "_picked.*")
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per chunk and merged across consecutive chunks.

    :param value: the input expression for each row.
    :param over: applies the calculation over a window of rows or of chunk summaries.
    :param summary: aggregates a chunk, given the value and ordering columns.
    :param combine: merges the within-chunk and cross-chunk results. The latter is null when no
        other chunk contributes.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the value in the previous row."""
    return WindowMeasure(
        as_positional_struct(value),
        lambda v, window: F.lag(v).over(window),
        F.max_by,
        _unwrap,
    )


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the value in the next row."""
    return WindowMeasure(
        as_positional_struct(value),
        lambda v, window: F.lead(v).over(window),
        F.min_by,
        _unwrap,
    )


def last_non_null_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        value,
        lambda v, window: F.last(v, ignorenulls=True).over(_preceding_frame(window)),
        lambda v, order: F.max_by(v, F.when(v.isNotNull(), order)),
        F.coalesce,
    )


def max_before(value: Column) -> WindowMeasure:
    return _aggregate_measure(value, F.max, _preceding_frame, F.greatest)


def min_before(value: Column) -> WindowMeasure:
    return _aggregate_measure(value, F.min, _preceding_frame, F.least)


def sum_before(value: Column) -> WindowMeasure:
    return _aggregate_measure(
        value, F.sum, _preceding_frame, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def row_index() -> WindowMeasure:
    """Return a measure for the zero-based row number."""
    return sum_before(F.lit(1))


def group_max(value: Column) -> WindowMeasure:
    return _aggregate_measure(value, F.max, _unbounded_frame, F.greatest)


def group_min(value: Column) -> WindowMeasure:
    return _aggregate_measure(value, F.min, _unbounded_frame, F.least)


def group_size() -> WindowMeasure:
    return _aggregate_measure(F.lit(1), F.sum, _unbounded_frame, F.greatest)


def _aggregate_measure(
    value: Column,
    agg_fn: Callable[[Column], Column],
    frame: Callable[[WindowSpec], WindowSpec],
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda v, window: agg_fn(v).over(frame(window)),
        lambda v, _: agg_fn(v),
        combine,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _unwrap(within: Column, across: Column) -> Column:
    """Unwrap a lag/lead value from the struct that distinguishes a null from a missing row."""
    return F.coalesce(within, across).getField("_0")


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within each key.

    Any chain of measures and filters shuffles the rows only once. Rows that tie on the sort order
    must have the same values for the measured expressions.
    """

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    hot: HotKeys = NO_HOT_KEYS

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        hot: HotKeys | None = None,
    ) -> OrderedRows:
        """Order ``df``. If given, ``hot`` must come from a DataFrame with the ``order`` columns."""
        hot = HotKeys(df, keys) if hot is None else hot
        chunked = (
            with_chunks(df, as_positional_struct(*keys, *order), hot) if hot else df
        )
        return cls(chunked, keys, order, hot)

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop("_chunk")

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, chunked=self.chunked.where(condition))

    def measure(self, measures: Mapping[str, WindowMeasure]) -> OrderedRows:
        """Add one column per measure."""
        partition_cols = [*self.keys, "_chunk"] if self.hot else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        within_chunk = {name: m.over(m.value, window) for name, m in measures.items()}
        df, cross_chunk = self.chunked.withColumns(within_chunk), dict.fromkeys(
            measures, F.lit(None)
        )
        if self.hot:
            df = df.withColumn("_key", as_positional_struct(*self.keys))
            df = df.join(
                F.broadcast(self._carries(measures)), ["_chunk", "_key"], "left"
            )
            cross_chunk = {name: F.col("_carry")[name] for name in measures}
        results = (
            m.combine(F.col(name), cross_chunk[name]).alias(name)
            for name, m in measures.items()
        )
        return replace(self, chunked=df.select(*self.chunked.columns, *results))

    def _carries(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Compute the cross-chunk results: at most one row per chunk plus one per hot key."""
        order = as_positional_struct(*self.order)
        chunk_window = Window.partitionBy("_key").orderBy("_chunk")
        carry = F.struct(
            *(
                m.over(F.col(name), chunk_window).alias(name)
                for name, m in measures.items()
            )
        )
        return (
            self.chunked.where(self.hot.is_hot)
            .groupBy(*self.keys, "_chunk")
            .agg(
                *(m.summary(m.value, order).alias(name) for name, m in measures.items())
            )
            .withColumn("_key", as_positional_struct(*self.keys))
            .select("_chunk", "_key", carry.alias("_carry"))
        )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``keys`` and sorted by ``order``."""
    return OrderedRows.of(df, keys, order, hot).measure(measures).rows
