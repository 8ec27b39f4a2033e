"""Streams of facts that read a dimension or its change feed."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimledger.functions.compare import all_not_null
from dimledger.model import Dimension, Feed
from dimledger.operators import rollups
from dimledger.operators.hot_keys import NO_HOT_KEYS
from dimledger.operators.joins import (
    lookup_join,
    semi_join,
    prefilter_by_keys,
    anti_join,
)
from dimledger.operators.temporal_joins import as_of_join
from dimledger.scratch import materialize, materialize_if_needed
from dimledger.sources.store import Append, Changes, Replace, Snapshot, Store
from dimledger.streaming.change_log import (
    build_sorted_append,
    filter_by_keys,
    filter_by_date_range,
    select_valid_changes,
)
from dimledger.streaming.runner import StreamSettings, commit_each_batch


def keep_daily_totals(
    facts: DataFrame,
    versions: DataFrame,
    store: Store,
    table: str,
    dimension: Dimension,
    category: rollups.Category,
    settings: StreamSettings,
    *,
    at: str,
    amount: str,
) -> StreamingQuery:
    """Keep ``n_facts`` and their ``total`` per ``day`` and the ``category`` valid on that day.

    The type 2 table is resolved once, as it is when the stream starts.
    """
    periods = materialize(rollups.category_periods(versions, dimension, category))

    def plan(stored: Snapshot, batch: DataFrame) -> Changes:
        needed = semi_join(periods, batch, dimension.keys, NO_HOT_KEYS)
        daily = rollups.daily_totals(
            batch, needed, dimension, category, at=at, amount=amount
        )
        rows = daily.drop(*dimension.keys)
        rows = rows.unionByName(stored.read(table)) if stored.has(table) else rows
        sums = (F.sum(name).alias(name) for name in ("n_facts", "total"))
        return {table: Replace(rows.groupBy("day", "category").agg(*sums))}

    return commit_each_batch(
        facts.select(*dimension.keys, at, amount), store, settings, plan
    )


def match_recent_changes(
    facts: DataFrame,
    changes: DataFrame,
    store: Store,
    table: str,
    dimension: Dimension,
    settings: StreamSettings,
    *,
    fact_id: str,
    at: str,
    within: timedelta = timedelta(hours=24),
    feed: Feed = Feed(),
) -> StreamingQuery:
    """Keep each fact that happened ``within`` a while after a change, with the last such change.

    A stream-stream join would pair every fact of a busy key with every recent change. Here both
    streams are logged, and a micro-batch sweeps only the facts that are new or near a new change.
    """
    keys = dimension.keys
    fact_log = f"{table}_facts"
    change_log = f"{table}_changes"
    days = math.ceil(within / timedelta(days=1))

    def near(logged: DataFrame, new_changes: DataFrame) -> DataFrame:
        spans = new_changes.groupBy(*keys).agg(
            F.min(feed.changed_at).alias("_from"),
            (F.max(feed.changed_at) + within).alias("_to"),
        )
        recent = filter_by_date_range(
            logged, at, new_changes, feed.changed_at, after=days
        )
        recent = prefilter_by_keys(recent, spans, keys)
        in_span = F.col(at).between(F.col("_from"), F.col("_to"))
        return (
            lookup_join(recent, spans, keys, "inner")
            .where(in_span)
            .select(*logged.columns)
        )

    def match(due: DataFrame, known: DataFrame) -> DataFrame:
        times = {"fact_time": F.col(at), "event_time": F.col(feed.changed_at)}
        joined = as_of_join(
            due, known, keys, **times, name="change", tie_break=[feed.change_id]
        )
        is_recent = F.col("change")[feed.changed_at] + within >= F.col(at)
        return joined.where(is_recent).select(fact_id, *keys, "change.*")

    def plan(stored: Snapshot, batch: DataFrame) -> Changes:
        # Any use of the batch reads all of both streams, so later steps read its logged rows.
        logs = {}
        for log, side in ((fact_log, "fact"), (change_log, "change")):
            rows = batch.where(F.isnotnull(side)).select(f"{side}.*")
            logs[log] = stored.write_ahead(log, build_sorted_append(rows, keys))
        new_facts = logs[fact_log].rows
        new_changes = logs[change_log].rows
        if not stored.has(table):
            return {table: Append(match(new_facts, new_changes)), **logs}
        due = materialize(
            new_facts.unionByName(near(stored.read(fact_log), new_changes))
        )
        logged = filter_by_date_range(
            stored.read(change_log), feed.changed_at, due, at, before=days
        )
        found = match(
            due,
            new_changes.unionByName(
                materialize_if_needed(filter_by_keys(logged, due, keys))
            ),
        )
        part = stored.excerpt(table, due.select(*keys, fact_id), [*keys, fact_id])
        others = anti_join(part.rows, due, [fact_id], NO_HOT_KEYS)
        return {table: Replace(found.unionByName(others), part.extent), **logs}

    facts = facts.where(all_not_null(keys)).select(
        F.struct(fact_id, *keys, at).alias("fact")
    )
    changes = select_valid_changes(changes, dimension, feed, feed.effect_order).drop(
        feed.received_at
    )
    changes = changes.select(F.struct("*").alias("change"))
    both = facts.unionByName(changes, allowMissingColumns=True)
    return commit_each_batch(both, store, settings, plan)
