"""Sessionize each key's changes into bursts and keep the latest record of each burst."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import as_positional_struct
from dimledger.functions.periods import microseconds_between
from dimledger.model import Dimension, Feed


def to_singleton_bursts(
    records: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Convert each change to a single-change burst. Expects the target column names."""
    return records.select(
        *dimension.keys,
        F.col(feed.changed_at).alias("first_at"),
        F.col(feed.changed_at).alias("last_at"),
        F.lit(1).cast("bigint").alias("n_changes"),
        *dimension.attributes,
        F.col(feed.change_id).alias("last_change"),
    )


def merge(bursts: DataFrame, dimension: Dimension, max_gap: timedelta) -> DataFrame:
    """Merge a key's bursts that overlap or are at most ``max_gap`` apart.

    Bursts that start in the same time bucket of width ``max_gap`` always merge. They are
    pre-aggregated before the shuffle, so the window processes one row per bucket even for hot keys.
    """
    keys = dimension.keys
    gap_us = max_gap // timedelta(microseconds=1)
    epoch = F.lit("1970-01-01").cast(bursts.schema["first_at"].dataType)
    start_us = microseconds_between(epoch, F.col("first_at"))
    bucket = start_us - F.pmod(start_us, F.lit(gap_us))
    window = Window.partitionBy(*keys).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = microseconds_between(F.col("_reach"), F.col("first_at")) <= gap_us
    sessionized = (
        _merge_bursts(bursts.withColumn("_run", bucket), dimension)
        .withColumn("_reach", prev_max_end)
        .withColumn("_run", F.sum(F.when(is_within_gap, 0).otherwise(1)).over(window))
    )
    return _merge_bursts(sessionized, dimension)


def _merge_bursts(bursts: DataFrame, dimension: Dimension) -> DataFrame:
    record = F.struct(*dimension.attributes, "last_change")
    return (
        bursts.groupBy(*dimension.keys, "_run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_changes").alias("n_changes"),
            F.max_by(record, as_positional_struct("last_at", "last_change")).alias(
                "_final"
            ),
        )
        .select(*dimension.keys, "first_at", "last_at", "n_changes", "_final.*")
    )
