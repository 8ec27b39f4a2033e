"""Build effective-dated history from a change feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import is_distinct_from
from dimledger.functions.periods import (
    MIN_EPOCH_DAY,
    MAX_EPOCH_DAY,
    filter_date_range,
    has_nonempty_period,
    to_epoch_day,
    end_epoch_day,
    epoch_day_to_date,
)
from dimledger.model import Dimension, Feed
from dimledger.operators.batch import stored_column_exprs, dated_records
from dimledger.operators.hot_keys import NO_HOT_KEYS, HotKeys
from dimledger.operators.joins import lookup_join, semi_join, anti_join
from dimledger.operators.point_in_time import effective_periods, with_version
from dimledger.operators.schema import conform_to_schema
from dimledger.operators.sequence import (
    OrderedRows,
    lead_value,
    last_per_day,
    last_per_key,
    lag_value,
)
from dimledger.operators.temporal_joins import as_of_lookup, overlap_join
from dimledger.scratch import materialize


def build_type2(
    changes: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Build a type 2 table from scratch, with one version per change in end-of-day values."""
    records = _with_effective_day(changes, dimension, feed)
    end_date = F.lead("day").over(Window.partitionBy(*dimension.keys).orderBy("day"))
    return daily_changes(
        records, dimension.keys, dimension.attributes, feed.effect_order
    ).select(
        *dimension.record_columns,
        F.col("day").alias(dimension.start),
        end_date.alias(dimension.end),
        end_date.isNull().alias(dimension.current),
    )


def daily_changes(
    records: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the last record per key and ``day``, skipping those with unchanged ``value_cols``."""
    prev_values = F.lag(F.struct(*value_cols)).over(
        Window.partitionBy(*keys).orderBy("day")
    )
    return (
        last_per_day(records, keys, "day", order_by)
        .withColumn("_repeats", prev_values.eqNullSafe(F.struct(*value_cols)))
        .where("NOT _repeats")
        .drop("_repeats")
    )


def _with_effective_day(
    changes: DataFrame, dimension: Dimension, feed: Feed
) -> DataFrame:
    """Return the changes with the target column names and their effective date as ``day``."""
    records = dated_records(
        changes, dimension, F.to_date(feed.changed_at), feed.effect_order
    )
    return records.select(*stored_column_exprs(dimension), "day", *feed.effect_order)


def build_timestamped_versions(
    records: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Build timestamp-grain versions from deduplicated changes with the target column names."""
    with_values = records.withColumn("_values", F.struct(*dimension.attributes))
    versions = (
        OrderedRows.of(with_values, dimension.keys, feed.effect_order)
        .measure({"_previous": lag_value("_values")})
        .where(is_distinct_from("_values", "_previous"))
        .measure({"valid_to": lead_value(feed.changed_at)})
    )
    return versions.rows.select(
        feed.change_id,
        *dimension.keys,
        "_values.*",
        F.col(feed.changed_at).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias(dimension.current),
    )


def find_backdated_corrections(
    changes: DataFrame, dimension: Dimension, load_date: date, feed: Feed = Feed()
) -> DataFrame:
    """Return the last record per key and ``day`` for changes effective before ``load_date``."""
    backdated_changes = filter_date_range(changes, feed.changed_at, None, load_date)
    records = _with_effective_day(backdated_changes, dimension, feed)
    group_cols = [*dimension.keys, "day"]
    return materialize(
        last_per_key(records, group_cols, feed.effect_order).drop(feed.changed_at)
    )


@dataclass(frozen=True)
class CorrectionResult:
    """The corrected ``table``, and the corrections dated outside every version's validity period."""

    table: DataFrame
    uncovered: DataFrame


def apply_corrections(
    versions: DataFrame, corrections: DataFrame, dimension: Dimension
) -> CorrectionResult:
    """Split each version at the dates of the corrections within its validity period.

    The corrections, from :func:`find_backdated_corrections`, divide a key's history into periods,
    and each overlap with a version is a segment. The first segment, even if empty, keeps the
    existing values and surrogate key; the last inherits the version's end date and current flag.
    """
    keys = dimension.keys
    corrected_keys = (
        corrections.select(*keys).distinct().withColumn("_corrected", F.lit(True))
    )
    flagged = lookup_join(versions, corrected_keys, keys)
    needs_split = F.isnotnull("_corrected") & has_nonempty_period(dimension)
    segments = materialize(
        overlap_join(
            flagged.where(needs_split).drop("_corrected"),
            _correction_periods(corrections, dimension),
            keys,
            left_period=(to_epoch_day(dimension.start), end_epoch_day(dimension)),
            right_period=(F.col("cut"), F.col("next_cut")),
        )
    )
    start, end = F.col("since"), F.col("until")
    starts_at_correction = F.col("right.cut") == start
    segments = segments.select(*keys, "left.*", "right", start, end)
    current_flag = F.when(
        end == end_epoch_day(dimension), F.col(dimension.current)
    ).otherwise(False)
    first_segments = segments.where(start == to_epoch_day(dimension.start)).withColumns(
        {
            dimension.end: epoch_day_to_date(
                F.when(starts_at_correction, start).otherwise(end)
            ),
            dimension.current: F.when(starts_at_correction, False).otherwise(
                current_flag
            ),
        }
    )
    without_surrogates = segments.drop(dimension.surrogate, dimension.number)
    inserted = without_surrogates.where(starts_at_correction).withColumns(
        {name: F.col("right.values")[name] for name in dimension.attributes}
        | {
            dimension.start: epoch_day_to_date(start),
            dimension.end: epoch_day_to_date(end),
            dimension.current: current_flag,
        }
    )
    unchanged, first_segments, inserted = (
        conform_to_schema(df, versions.schema)
        for df in (flagged.where(~needs_split), first_segments, inserted)
    )
    applied = inserted.select(*keys, F.col(dimension.start).alias("day"))
    unmatched = anti_join(corrections, applied, [*keys, "day"], NO_HOT_KEYS)
    return CorrectionResult(
        unchanged.unionByName(first_segments).unionByName(inserted), unmatched
    )


def _correction_periods(corrections: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the period from each correction to the next, plus the one before each key's first."""
    keys = dimension.keys
    split_points = corrections.select(
        *keys,
        to_epoch_day("day").alias("cut"),
        F.struct(*dimension.attributes).alias("values"),
    )
    sentinel_rows = (
        corrections.select(*keys).distinct().withColumn("cut", F.lit(MIN_EPOCH_DAY))
    )
    period_end = F.lead("cut", default=MAX_EPOCH_DAY).over(
        Window.partitionBy(*keys).orderBy("cut")
    )
    return split_points.unionByName(sentinel_rows, allowMissingColumns=True).withColumn(
        "next_cut", period_end
    )


def find_affected_facts(
    facts: DataFrame,
    versions: DataFrame,
    corrections: DataFrame,
    dimension: Dimension,
    at: str,
) -> DataFrame:
    """Return facts whose ``version`` is superseded by a ``correction`` as of the date in ``at``."""
    keys = dimension.keys
    fact_hot_keys = HotKeys(facts, keys)
    version_hot_keys = HotKeys(versions, keys)
    affected_versions = semi_join(versions, corrections, keys, version_hot_keys)
    periods = effective_periods(affected_versions, dimension, version_hot_keys)
    facts_with_correction = as_of_lookup(
        semi_join(facts, corrections, keys, fact_hot_keys),
        corrections,
        keys,
        fact_time=F.to_date(at),
        event_time=F.col("day"),
        name="correction",
        hot=fact_hot_keys,
    ).where(F.isnotnull("correction"))
    enriched_facts = with_version(
        facts_with_correction, periods, dimension, at, fact_hot_keys
    )
    return enriched_facts.where(
        F.col("correction.day") >= F.col("version")[dimension.start]
    )
