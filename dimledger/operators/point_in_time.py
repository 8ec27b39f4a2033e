"""Reading type 2 and type 4 tables as of a day, and looking facts up in them.

Stored history may be damaged. Where several versions of a key cover a day, the last in
:func:`~dimledger.functions.periods.version_order` wins, so no reading ever doubles a key or a fact.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import (
    all_not_null,
    as_positional_struct,
    is_distinct_from,
    nulls_last,
)
from dimledger.functions.periods import (
    MAX_EPOCH_DAY,
    is_valid_on,
    has_nonempty_period,
    to_epoch_day,
    end_epoch_day,
    epoch_day_to_date,
    version_order,
)
from dimledger.model import Dimension
from dimledger.operators.hot_keys import HotKeys
from dimledger.operators.sequence import first_per_key, last_per_day, last_per_key
from dimledger.operators.temporal_joins import as_of_lookup, overlap_join

_DAY_SPAN_BOUND = 2**30


def type2_as_of(versions: DataFrame, dimension: Dimension, day: date) -> DataFrame:
    """Each key's version on a day, with its validity dates."""
    valid = versions.where(all_not_null(dimension.keys) & is_valid_on(dimension, day))
    return _latest_version_per_key(valid, dimension)


def get_current_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Each key's one version that is flagged as current."""
    flagged = versions.where(all_not_null(dimension.keys) & F.col(dimension.current))
    return _latest_version_per_key(flagged, dimension)


def type4_as_of(
    current: DataFrame, history: DataFrame, dimension: Dimension, day: date
) -> DataFrame:
    """Each key's record on a day, and the day it was replaced as ``valid_until``.

    Type 4 doesn't say when a key was first loaded, so later keys appear with their first values.
    """
    later = history.where(F.col(dimension.replaced_on) > day)
    records = _union_type4_records(current, later, dimension)
    first = first_per_key(records, dimension.keys, _replacement_order(dimension))
    return first.withColumnRenamed(dimension.replaced_on, "valid_until")


def diff_between(
    versions: DataFrame, dimension: Dimension, old: date, new: date
) -> DataFrame:
    """The keys whose state differs between two days, with their values on both."""
    values = F.struct(*dimension.attributes)
    order = as_positional_struct(*version_order(dimension))
    on_old = is_valid_on(dimension, old)
    on_new = is_valid_on(dimension, new)
    states = (
        versions.where(all_not_null(dimension.keys) & (on_old | on_new))
        .groupBy(*dimension.keys)
        .agg(
            F.max_by(values, F.when(on_old, order)).alias("old"),
            F.max_by(values, F.when(on_new, order)).alias("new"),
        )
    )
    return states.where(is_distinct_from("old", "new")).select(
        *dimension.keys, *change_images(dimension)
    )


def change_images(dimension: Dimension) -> list[Column]:
    """Describes a change from the struct ``old`` to ``new``, either of which may be null."""
    kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    images = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in dimension.attributes
    ]
    return [kind.alias("change_kind"), *images]


def effective_periods(
    versions: DataFrame, dimension: Dimension, hot: HotKeys | None = None
) -> DataFrame:
    """Resolve overlaps: which ``version`` of a key wins from day number ``since`` to ``until``.

    Of the versions that start on one day only the longest can ever win, which leaves a key at most
    one row per calendar day. Each of those wins until it ends or the next one starts. If it ends
    first, earlier versions that are still valid take over, the most recent one first.

    A version that a later one outlasts can't take over after that one's start. So a row looks back
    only to the last version that reaches furthest, and only at those that outlast their successor.
    """
    keys = dimension.keys
    dated = versions.where(all_not_null(keys) & has_nonempty_period(dimension)).select(
        *dimension.record_columns,
        dimension.start,
        to_epoch_day(dimension.start).alias("since"),
        end_epoch_day(dimension).alias("until"),
    )
    order = ["until", *nulls_last(*dimension.attributes)]
    spans = last_per_day(dated, keys, "since", order, hot).select(
        *keys,
        "since",
        "until",
        F.struct(*dimension.attributes, dimension.start).alias("version"),
    )
    timeline = Window.partitionBy(*keys).orderBy("since")
    next_start = F.col("_next_start")
    outlasts = F.when(
        F.col("until") > F.col("_next_until"), F.struct("until", "version")
    )
    furthest = F.max(F.col("until") * _DAY_SPAN_BOUND + F.col("since"))
    neighbours = {
        "_next_start": F.lead("since", default=MAX_EPOCH_DAY).over(timeline),
        "_next_until": F.lead("until").over(timeline),
        "_era": furthest.over(timeline.rowsBetween(Window.unboundedPreceding, 0)),
    }
    era = Window.partitionBy(*keys, "_era").orderBy("since")
    earlier = era.rowsBetween(Window.unboundedPreceding, -1)

    def piece(since: Column, until: Column, version: Column) -> Column:
        until = F.least(until, next_start)
        return F.struct(
            since.alias("since"), until.alias("until"), version.alias("version")
        )

    def resume(pieces: Column, span: Column) -> Column:
        added = piece(F.element_at(pieces, -1)["until"], span["until"], span["version"])
        is_needed = added["since"] < added["until"]
        return F.when(is_needed, F.concat(pieces, F.array(added))).otherwise(pieces)

    own = F.array(piece(F.col("since"), F.col("until"), F.col("version")))
    return (
        spans.withColumns(neighbours)
        .withColumn("_outlasting", F.collect_list(outlasts).over(earlier))
        .select(*keys, F.inline(F.aggregate(F.reverse("_outlasting"), own, resume)))
    )


def with_version(
    facts: DataFrame,
    periods: DataFrame,
    dimension: Dimension,
    at: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Give each fact the ``version`` valid on the day of its column ``at``, or null.

    :param periods: from :func:`effective_periods`.
    """
    day = to_epoch_day(at)
    joined = as_of_lookup(
        facts,
        periods,
        dimension.keys,
        fact_time=day,
        event_time=F.col("since"),
        name="_period",
        hot=hot,
    )
    version = F.when(day < F.col("_period.until"), F.col("_period.version"))
    return joined.select(*facts.columns, version.alias("version"))


def with_version_key(
    facts: DataFrame, keyed: DataFrame, dimension: Dimension, at: str
) -> DataFrame:
    """Give each fact the ``version_key`` valid on the day of its column ``at``, or null.

    Facts that store it find their version by a plain join from then on.

    :param keyed: a type 2 table with surrogate keys.
    """
    key = dimension.surrogate
    ranked = replace(
        dimension, attributes=(*dimension.attributes, dimension.current, key)
    )
    periods = effective_periods(keyed, ranked).withColumn(
        "version", F.col("version")[key]
    )
    return with_version(facts, periods, dimension, at).withColumnRenamed("version", key)


def with_type4_record(
    facts: DataFrame,
    current: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    at: str,
) -> DataFrame:
    """Give each fact the attributes valid on the day of its column ``at``.

    They are those of the first record replaced after that day, or else the current ones;
    ``found_in`` is ``history``, ``current`` or ``none``. This is an as-of join backwards in time.
    """
    keys = dimension.keys
    replaced_on = dimension.replaced_on
    records = _union_type4_records(current, history, dimension)
    last_valid_day = F.coalesce(to_epoch_day(replaced_on) - 1, F.lit(MAX_EPOCH_DAY))
    joined = as_of_lookup(
        facts,
        first_per_key(records, [*keys, replaced_on], _replacement_order(dimension)),
        keys,
        fact_time=-to_epoch_day(at),
        event_time=-last_valid_day,
        name="_record",
    )
    record = F.col("_record")
    found_in = F.when(record.isNull(), "none").when(
        record[replaced_on].isNull(), "current"
    )
    return joined.select(
        *facts.columns,
        *(record[name].alias(name) for name in dimension.attributes),
        found_in.otherwise("history").alias("found_in"),
    )


def combine_timelines(
    left: DataFrame,
    left_dimension: Dimension,
    right: DataFrame,
    right_dimension: Dimension,
) -> DataFrame:
    """The distinct periods in which a version of each table holds, with the values of both.

    The key of the right table must be a part of the left table's key. Periods that only touch
    give nothing, and neighbouring periods are not merged.
    """
    keys = right_dimension.keys

    def periods(versions: DataFrame, dimension: Dimension) -> DataFrame:
        since = to_epoch_day(dimension.start)
        until = end_epoch_day(dimension)
        columns = (
            *dimension.record_columns,
            since.alias("_since"),
            until.alias("_until"),
        )
        return versions.select(*columns).distinct()

    period = F.col("_since"), F.col("_until")
    pairs = overlap_join(
        periods(left, left_dimension),
        periods(right, right_dimension),
        keys,
        left_period=period,
        right_period=period,
    )
    return pairs.select(
        *keys,
        *(f"left.{name}" for name in left_dimension.record_columns if name not in keys),
        *(f"right.{name}" for name in right_dimension.attributes),
        epoch_day_to_date(F.col("since")).alias(left_dimension.start),
        epoch_day_to_date(F.col("until")).alias(left_dimension.end),
    ).distinct()


def _latest_version_per_key(versions: DataFrame, dimension: Dimension) -> DataFrame:
    rows = versions.select(*dimension.record_columns, dimension.start, dimension.end)
    return last_per_key(rows, dimension.keys, version_order(dimension))


def _union_type4_records(
    current: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    replaced = history.select(*dimension.record_columns, dimension.replaced_on)
    present = current.select(*dimension.record_columns)
    return replaced.unionByName(present, allowMissingColumns=True).where(
        all_not_null(dimension.keys)
    )


def _replacement_order(dimension: Dimension) -> list[Column]:
    return nulls_last(dimension.replaced_on, *dimension.attributes)
