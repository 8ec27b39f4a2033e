"""Streaming jobs that clean, monitor and sessionize the change feed before it is loaded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimledger.functions.compare import all_not_null
from dimledger.functions.periods import microseconds_between
from dimledger.model import Dimension, Feed
from dimledger.operators import bursts
from dimledger.operators.hot_keys import NO_HOT_KEYS
from dimledger.operators.joins import lookup_join, anti_join
from dimledger.scratch import materialize, materialize_if_needed
from dimledger.sources.store import Append, Changes, Replace, Snapshot, Store
from dimledger.streaming.change_log import (
    deduplicate_changes,
    unseen,
    select_valid_changes,
)
from dimledger.streaming.runner import StreamSettings, commit_each_batch


def build_landing_rows(
    changes: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Deduplicate changes and add the ``batch_date``, ``status`` and ``zone`` columns.

    ``null_key`` and ``null_time`` rows are routed to the ``quarantine`` zone. ``on_time`` rows and
    ``late`` rows (effective before their arrival date) are routed to the ``batches`` zone.
    """
    batch_date = F.to_date(feed.received_at)
    quarantine_reason = F.when(
        ~all_not_null(dimension.delivered_keys), "null_key"
    ).when(F.isnull(feed.changed_at), "null_time")
    arrival_status = F.when(F.to_date(feed.changed_at) < batch_date, "late").otherwise(
        "on_time"
    )
    columns = (
        feed.change_id,
        *map(dimension.delivered, dimension.record_columns),
        feed.changed_at,
    )
    return deduplicate_changes(changes.select(*columns, feed.received_at), feed).select(
        *columns,
        F.coalesce(quarantine_reason, arrival_status).alias("status"),
        F.when(quarantine_reason.isNull(), "batches")
        .otherwise("quarantine")
        .alias("zone"),
        batch_date.alias("batch_date"),
    )


def land(
    changes: DataFrame,
    folder: str,
    dimension: Dimension,
    settings: StreamSettings,
    feed: Feed = Feed(),
) -> StreamingQuery:
    """Write the output of :func:`build_landing_rows` to ``folder/zone=.../batch_date=...``.

    Read from the root ``folder`` and filter on the partition columns, so that Spark's file sink
    metadata log excludes files from uncommitted batches.
    """
    landing_df = build_landing_rows(changes, dimension, feed)
    writer = landing_df.writeStream.format("parquet").partitionBy("zone", "batch_date")
    return settings.start(changes.sparkSession, writer.option("path", folder))


def monitor(
    changes: DataFrame,
    store: Store,
    table: str,
    dimension: Dimension,
    settings: StreamSettings,
    *,
    sender: str,
    late_after: timedelta = timedelta(hours=1),
    feed: Feed = Feed(),
) -> StreamingQuery:
    """Upsert the feed's volume, null key and delay metrics per arrival hour and ``sender``."""
    delay_us = microseconds_between(F.col(feed.changed_at), F.col(feed.received_at))
    required_columns = (
        *feed.effect_order,
        feed.received_at,
        *dimension.delivered_keys,
        sender,
    )
    metrics_df = (
        deduplicate_changes(changes.select(*required_columns), feed)
        .groupBy(
            F.window(feed.received_at, "1 hour")["start"].alias("hour_start"),
            F.coalesce(sender, F.lit("")).alias(sender),
        )
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(~all_not_null(dimension.delivered_keys)).alias("n_null_keys"),
            F.count_if(delay_us > late_after // timedelta(microseconds=1)).alias(
                "n_late"
            ),
            F.max(delay_us).alias("max_delay_us"),
        )
    )

    def plan_changes(snapshot: Snapshot, updates_df: DataFrame) -> Changes:
        if not snapshot.has(table):
            return {table: Replace(updates_df)}
        updates_df = materialize(updates_df)
        unchanged_df = anti_join(
            snapshot.read(table), updates_df, ["hour_start", sender], NO_HOT_KEYS
        )
        return {table: Replace(updates_df.unionByName(unchanged_df))}

    return commit_each_batch(metrics_df, store, settings, plan_changes)


def collapse_bursts(
    changes: DataFrame,
    store: Store,
    table: str,
    dimension: Dimension,
    settings: StreamSettings,
    *,
    gap: timedelta = timedelta(minutes=30),
    feed: Feed = Feed(),
) -> StreamingQuery:
    """Sessionize each key's changes into bursts of changes at most ``gap`` apart.

    Maintains one row per burst, including open bursts. A late-arriving change may extend a stored
    burst or merge two of them.
    """
    keys, seen_table = dimension.keys, f"{table}_seen"
    is_merge_candidate = (F.col("last_at") >= F.col("_reach")).eqNullSafe(True)

    def plan_changes(snapshot: Snapshot, batch_df: DataFrame) -> Changes:
        new_changes_df = unseen(batch_df, snapshot, seen_table, feed)
        seen_append = Append(new_changes_df.select(feed.change_id, feed.received_at))
        new_bursts_df = bursts.to_singleton_bursts(new_changes_df, dimension, feed)
        if not snapshot.has(seen_table):
            return {
                table: Append(bursts.merge(new_bursts_df, dimension, gap)),
                seen_table: seen_append,
            }
        cutoffs_df = materialize_if_needed(
            new_bursts_df.groupBy(*keys).agg((F.min("first_at") - gap).alias("_reach"))
        )
        excerpt = snapshot.excerpt(table, cutoffs_df, keys, is_merge_candidate)
        existing_df = lookup_join(excerpt.rows, cutoffs_df, keys)
        candidates_df, unchanged_df = (
            existing_df.where(c).drop("_reach")
            for c in (is_merge_candidate, ~is_merge_candidate)
        )
        merged_df = bursts.merge(
            new_bursts_df.unionByName(candidates_df), dimension, gap
        )
        return {
            table: Replace(merged_df.unionByName(unchanged_df), excerpt.extent),
            seen_table: seen_append,
        }

    stream_df = select_valid_changes(changes, dimension, feed, feed.effect_order)
    return commit_each_batch(stream_df, store, settings, plan_changes)
