"""Corrections and housekeeping on stored history."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null, as_positional_struct, is_true
from dimledger.functions.periods import (
    has_nonempty_period,
    to_epoch_day,
    end_epoch_day,
    epoch_day_to_date,
    version_order,
)
from dimledger.model import Dimension, LoadRules
from dimledger.operators import type1
from dimledger.operators.joins import lookup_join, semi_join
from dimledger.operators.schema import conform_to_schema, has_column
from dimledger.operators.sequence import first_per_key, lead_value, max_before, scan
from dimledger.operators.temporal_joins import as_of_lookup
from dimledger.scratch import materialize, materialize_if_needed


@dataclass(frozen=True)
class SplitResult:
    """The rows that a job keeps, and those that it sets aside."""

    kept: DataFrame
    set_aside: DataFrame


def repair(versions: DataFrame, dimension: Dimension) -> SplitResult:
    """Give every key one unbroken timeline with at most one current row.

    Of the rows that start on one day the last is kept, and it ends where the next one starts. A
    key's latest version stays open if anything said so. Rows without a key or a start, and those
    not kept, are set aside as they were. Repairing the result changes nothing.
    """
    start, end, flag = map(F.col, (dimension.start, dimension.end, dimension.current))
    is_dated = all_not_null([*dimension.keys, dimension.start])
    order = [*version_order(dimension), flag, *_identifier_columns(versions, dimension)]
    measures = {
        "_successor": lead_value(start),
        "_flagged_on": max_before(F.when(flag, start)),
    }
    steps = materialize(scan(versions.where(is_dated), dimension.keys, order, measures))

    successor = F.col("_successor")
    is_outranked = successor.eqNullSafe(start)
    is_flagged = is_true(dimension.current) | start.eqNullSafe(F.col("_flagged_on"))
    is_open = successor.isNull() & (end.isNull() | is_flagged)
    repaired = steps.where(~is_outranked).withColumns(
        {
            dimension.end: F.when(
                ~is_open, F.coalesce(successor, F.greatest(start, end))
            ),
            dimension.current: is_open,
        }
    )
    outranked = steps.where(is_outranked).select(*versions.columns)
    return SplitResult(
        conform_to_schema(repaired, versions.schema),
        versions.where(~is_dated).union(outranked),
    )


def compact(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge equal versions that overlap or touch, and drop those that never held for a day.

    Gaps are not bridged, so every day keeps its values. Rows without a key or a start pass
    unchanged. Columns outside the dimension must be equal too. A merged version keeps the
    surrogate key and the number of its first part.
    """
    is_dated = all_not_null([*dimension.keys, dimension.start])
    values = _compared_columns(versions, dimension)
    start = F.col(dimension.start)
    summary = (
        F.min("_first").alias("_first"),
        F.max("_until").alias("_until"),
        F.bool_or(is_true(dimension.current)).alias(dimension.current),
    )
    timeline = Window.partitionBy(*values).orderBy(start)
    reach = F.max("_until").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    continues = F.col("_reach") >= to_epoch_day(start)
    merged = (
        versions.where(is_dated & has_nonempty_period(dimension))
        .withColumn("_until", end_epoch_day(dimension))
        .withColumn(
            "_first", F.struct(start, *_identifier_columns(versions, dimension))
        )
        .groupBy(*values, start)
        .agg(*summary)
        .withColumn("_reach", reach)
        .withColumn("_run", F.sum(F.when(continues, 0).otherwise(1)).over(timeline))
        .groupBy(*values, "_run")
        .agg(*summary)
        .select(
            "*", "_first.*", epoch_day_to_date(F.col("_until")).alias(dimension.end)
        )
    )
    return conform_to_schema(merged, versions.schema).unionByName(
        versions.where(~is_dated)
    )


def map_compacted_keys(
    versions: DataFrame, compacted: DataFrame, dimension: Dimension
) -> DataFrame:
    """Each ``old_key`` that compaction has removed, with the ``new_key`` that covers its days.

    That is null for a version that never held and lies in no version with its values.
    """
    key = dimension.surrogate
    start = to_epoch_day(dimension.start).alias("_since")
    values = as_positional_struct(*_compared_columns(versions, dimension)).alias(
        "_values"
    )
    removed = versions.join(compacted.select(key), key, "left_anti")
    found = as_of_lookup(
        removed.select(F.col(key).alias("old_key"), values, start),
        compacted.select(key, values, start, end_epoch_day(dimension).alias("_until")),
        ["_values"],
        fact_time=F.col("_since"),
        event_time=F.col("_since"),
        name="_into",
    )
    new_key = F.when(F.col("_since") <= F.col("_into._until"), F.col("_into")[key])
    return found.select("old_key", new_key.alias("new_key"))


def _identifier_columns(versions: DataFrame, dimension: Dimension) -> list[str]:
    return [
        name
        for name in (dimension.surrogate, dimension.number)
        if has_column(versions, name)
    ]


def _compared_columns(versions: DataFrame, dimension: Dimension) -> list[str]:
    validity = dimension.start, dimension.end, dimension.current
    return versions.drop(*validity, *_identifier_columns(versions, dimension)).columns


def roll_back(
    versions: DataFrame, dimension: Dimension, first_bad_day: date
) -> DataFrame:
    """Undo the loads from a day on: remove the rows they opened and reopen those they closed."""
    start, end, flag = map(F.col, (dimension.start, dimension.end, dimension.current))
    reopens = ~flag & (end >= first_bad_day)
    rows = versions.where(start.isNull() | (start < first_bad_day)).withColumns(
        {
            dimension.end: F.when(reopens, None).otherwise(end),
            dimension.current: F.when(reopens, True).otherwise(flag),
        }
    )
    return conform_to_schema(rows, versions.schema)


def restore_from_history(
    current: DataFrame, archived: DataFrame, dimension: Dimension
) -> SplitResult:
    """A type 4 current table in which each key of ``archived`` has its first record there.

    History doesn't say in which order the records of one day were replaced. A key with different
    records on its first day therefore stays as it is, and those records are set aside.
    """
    keys = dimension.keys
    day = dimension.replaced_on
    values = F.struct(*dimension.attributes)
    days = archived.groupBy(*keys, day).agg(
        F.min(values).alias("_record"),
        (F.min(values) == F.max(values)).alias("_is_certain"),
    )
    firsts = materialize_if_needed(first_per_key(days, keys, [day]))
    records = firsts.where("_is_certain").select(*keys, "_record.*")
    as_archived = replace(dimension, batch_names={})
    return SplitResult(
        kept=type1.merge(current, records, as_archived, LoadRules("unchecked")).table,
        set_aside=semi_join(archived, firsts.where("NOT _is_certain"), [*keys, day]),
    )


def close_keys(
    versions: DataFrame, requests: DataFrame, dimension: Dimension, dated_by: str
) -> DataFrame:
    """End the current rows of the requested keys on their earliest request, without a successor.

    No row is made to end before it starts.
    """
    closings = requests.groupBy(*dimension.keys).agg(
        F.min(dated_by).alias("_closed_on")
    )
    closes = F.col(dimension.current) & F.isnotnull("_closed_on")
    end = F.greatest("_closed_on", dimension.start)
    rows = lookup_join(versions, closings, dimension.keys).withColumns(
        {
            dimension.end: F.when(closes, end).otherwise(F.col(dimension.end)),
            dimension.current: F.when(closes, False).otherwise(
                F.col(dimension.current)
            ),
        }
    )
    return conform_to_schema(rows, versions.schema)


def expire_history(
    history: DataFrame, dimension: Dimension, cutoff: date
) -> SplitResult:
    """Set aside the type 4 history before a day, except for each key's last day of history."""
    day = F.col(dimension.replaced_on)
    latest = history.groupBy(*dimension.keys).agg(F.max(day).alias("_latest"))
    dormant = materialize_if_needed(latest.where(F.col("_latest") < cutoff))
    old = lookup_join(history.where(day < cutoff), dormant, dimension.keys)
    is_latest = day.eqNullSafe(F.col("_latest"))
    recent = history.where(day.isNull() | (day >= cutoff))
    return SplitResult(
        kept=recent.unionByName(old.where(is_latest).drop("_latest")),
        set_aside=old.where(~is_latest).select(*history.columns),
    )


def infer_members(
    facts: DataFrame, versions: DataFrame, dimension: Dimension, at: str
) -> DataFrame:
    """A placeholder version for each key with facts before its first version, or without one.

    It runs from the key's earliest fact to its first version; ``n_facts`` counts those facts.
    """
    keys = dimension.keys
    known = versions.groupBy(*keys).agg(
        F.min(dimension.start).alias(dimension.end),
        F.bool_or(dimension.current).alias("_has_current"),
    )
    daily = (
        facts.where(all_not_null(keys))
        .groupBy(*keys, F.to_date(at).alias("_day"))
        .count()
    )
    first_day = F.col(dimension.end)
    return (
        daily.join(known, list(keys), "left")
        .where(first_day.isNull() | (F.col("_day") < first_day))
        .withColumn(dimension.current, first_day.isNull() & ~is_true("_has_current"))
        .groupBy(*keys, dimension.end, dimension.current)
        .agg(F.min("_day").alias(dimension.start), F.sum("count").alias("n_facts"))
        .select(*keys, dimension.start, dimension.end, dimension.current, "n_facts")
    )
