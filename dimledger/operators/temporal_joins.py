"""As-of and interval overlap joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null
from dimledger.operators.hot_keys import NO_HOT_KEYS, HotKeys, SortedHotKeys
from dimledger.operators.joins import lookup_join, many_to_many_join, salt_join_inputs
from dimledger.operators.sequence import last_non_null_before, scan
from dimledger.scratch import materialize_if_needed

# A key is split into time bins when both sides have more periods than this.
PERIODS_PER_BIN = 16


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    fact_time: Column,
    event_time: Column,
    name: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each fact to its key's latest event at or before it, as the struct column ``name``.

    Facts and events are sorted into one timeline and scanned once, so the cost per fact is the same
    whether its key has one event or millions.

    :param tie_break: columns that order events with the same key and time. Events that also tie on
        these columns must be exact duplicates.
    """
    timeline = _build_timeline(facts, events, keys, fact_time, event_time)
    tie_break_cols = [F.col("_event")[column] for column in tie_break]
    hot_keys = SortedHotKeys(timeline, keys)
    return _forward_fill_events(timeline, keys, name, tie_break_cols, hot_keys).select(
        *facts.columns, name
    )


def as_of_lookup(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    fact_time: Column,
    event_time: Column,
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an :func:`as_of_join` optimized for few events per key, such as at most one a day.

    The facts' ``hot`` keys are salted and their events replicated across tasks, so the facts are
    read only once. Event times must be unique per key.
    """
    hot = HotKeys(facts, keys) if hot is None else hot
    output_columns = [*facts.columns, name]
    if hot:
        facts, events = salt_join_inputs(facts, events, hot, "_salt")
        keys = [*keys, "_salt"]
    timeline = _build_timeline(facts, events, keys, fact_time, event_time)
    return _forward_fill_events(timeline, keys, name, hot=NO_HOT_KEYS).select(
        *output_columns
    )


def _build_timeline(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    fact_time: Column,
    event_time: Column,
) -> DataFrame:
    """Union facts and events with a shared ``_time`` column, nesting event columns in ``_event``."""
    event_rows = events.where(all_not_null(keys)).select(
        *keys,
        event_time.alias("_time"),
        F.struct(*events.drop(*keys).columns).alias("_event"),
    )
    return facts.withColumn("_time", fact_time).unionByName(
        event_rows, allowMissingColumns=True
    )


def _forward_fill_events(
    timeline: DataFrame,
    keys: Sequence[str],
    name: str,
    tie_break: Sequence[Column] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the timeline's facts, each with its most recent preceding event."""
    is_fact = F.isnull("_event")
    measures = {name: last_non_null_before(F.col("_event"))}
    return scan(timeline, keys, ["_time", is_fact, *tie_break], measures, hot).where(
        is_fact
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_period: tuple[Column, Column],
    right_period: tuple[Column, Column],
) -> DataFrame:
    """Join rows with the same key whose periods overlap by at least one day.

    Periods are half-open ranges of day numbers. The result has the keys, both rows as structs
    ``left`` and ``right``, and the bounds of the overlap as ``since`` and ``until``.

    Keys with many periods on both sides are split into time bins. Each period is replicated to the
    bins it spans, and a pair is emitted only in the bin where its overlap starts.
    """
    sides = _prepare_periods(left, keys, left_period, "left"), _prepare_periods(
        right, keys, right_period, "right"
    )
    grids = materialize_if_needed(_compute_bin_grids(*sides, keys))
    binned_left = _explode_into_bins(sides[0], grids, keys, "left")
    binned_right = _explode_into_bins(sides[1], grids, keys, "right")
    overlap_start = F.greatest("_left_since", "_right_since")
    overlap_end = F.least("_left_until", "_right_until")
    return (
        many_to_many_join(binned_left, binned_right, [*keys, "_stretch"])
        .where(
            (F.col("_left_begins") | F.col("_right_begins"))
            & (overlap_start < overlap_end)
        )
        .select(
            *keys,
            "left",
            "right",
            overlap_start.alias("since"),
            overlap_end.alias("until"),
        )
    )


def _prepare_periods(
    df: DataFrame, keys: Sequence[str], period: tuple[Column, Column], side: str
) -> DataFrame:
    start, end = period
    periods = df.where(all_not_null(keys) & (start < end)).select(
        *keys,
        start.alias(f"_{side}_since"),
        end.alias(f"_{side}_until"),
        F.struct(*df.drop(*keys).columns).alias(side),
    )
    return materialize_if_needed(periods)


def _compute_bin_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the range of left start days and the bin width for each key that needs binning."""
    left_stats = left.groupBy(*keys).agg(
        F.count("*").alias("_n_left"),
        F.min("_left_since").alias("_first"),
        F.max("_left_since").alias("_last"),
    )
    right_counts = right.groupBy(*keys).agg(F.count("*").alias("_n_right"))
    num_bins = F.least("_n_left", "_n_right") / PERIODS_PER_BIN
    bin_width = F.ceil((F.col("_last") - F.col("_first") + 1) / num_bins)
    return (
        left_stats.where(F.col("_n_left") > PERIODS_PER_BIN)
        .join(right_counts.where(F.col("_n_right") > PERIODS_PER_BIN), list(keys))
        .select(*keys, "_first", "_last", bin_width.alias("_width"))
    )


def _explode_into_bins(
    df: DataFrame, grids: DataFrame, keys: Sequence[str], side: str
) -> DataFrame:
    def get_bin_index(day: Column) -> Column:
        offset = F.least(F.greatest(day, "_first"), "_last") - F.col("_first")
        return F.zeroifnull(F.floor(offset / F.col("_width")))

    first_bin = get_bin_index(F.col(f"_{side}_since"))
    last_bin = get_bin_index(F.col(f"_{side}_until") - 1)
    return (
        lookup_join(df, grids, keys)
        .withColumn("_stretch", F.explode(F.sequence(first_bin, last_bin)))
        .select(
            *df.columns,
            "_stretch",
            (F.col("_stretch") == first_bin).alias(f"_{side}_begins"),
        )
    )
