"""Streaming jobs that maintain dimension tables from a change feed or CSV files.

Each stream keeps its state tables in the same store, prefixed with the target table's name. It
must be the only job that modifies the keys it has processed.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimledger.jobs.loads import type2_changes
from dimledger.model import Dimension, Feed, LoadRules
from dimledger.operators import type3, type4
from dimledger.operators.feed import build_timestamped_versions
from dimledger.operators.hot_keys import NO_HOT_KEYS, HotKeys, semi_join_reduce
from dimledger.operators.joins import (
    lookup_join,
    semi_join,
    prefilter_by_keys,
    anti_join,
)
from dimledger.operators.sequence import first_per_key, last_per_key
from dimledger.scratch import materialize, materialize_if_needed
from dimledger.sources import csv
from dimledger.sources.store import (
    Append,
    Changes,
    TableSlice,
    Replace,
    Snapshot,
    Store,
)
from dimledger.streaming.change_log import (
    build_sorted_append,
    filter_by_keys,
    filter_by_date_range,
    unseen,
    select_valid_changes,
)
from dimledger.streaming.runner import StreamSettings, commit_each_batch


def maintain_type2(
    changes: DataFrame,
    store: Store,
    table: str,
    dimension: Dimension,
    settings: StreamSettings,
    feed: Feed = Feed(),
) -> StreamingQuery:
    """Maintain an SCD Type 2 table, inserting late-arriving changes at their effective time.

    Versions run from ``valid_from`` to ``valid_to``. Each micro-batch rebuilds a key's versions
    only from its earliest new change onward.
    """
    keys = dimension.keys
    log_table = f"{table}_changes"
    columns = [feed.change_id, *dimension.record_columns, feed.changed_at]
    rebuild_from = F.col("_since")
    valid_to = F.col("valid_to")
    needs_rebuild = rebuild_from.isNotNull() & (
        valid_to.isNull() | (valid_to >= rebuild_from)
    )

    def plan_batch(snapshot: Snapshot, batch: DataFrame) -> Changes:
        new_changes = unseen(batch, snapshot, log_table, feed)
        log_append = build_sorted_append(new_changes, keys)
        if not snapshot.has(log_table):
            return {
                table: Append(build_timestamped_versions(new_changes, dimension, feed)),
                log_table: log_append,
            }
        earliest_per_key = materialize_if_needed(
            new_changes.groupBy(*keys).agg(F.min(feed.changed_at).alias("_since"))
        )
        table_slice = snapshot.excerpt(table, earliest_per_key, keys, needs_rebuild)
        versions = lookup_join(table_slice.rows, earliest_per_key, keys)
        active_at_start = versions.where(
            needs_rebuild & (F.col("valid_from") < rebuild_from)
        )
        recent_changes = filter_by_date_range(
            snapshot.read(log_table),
            feed.changed_at,
            new_changes,
            feed.changed_at,
            after=None,
        )
        candidate_changes = lookup_join(
            prefilter_by_keys(recent_changes, earliest_per_key, keys),
            earliest_per_key,
            keys,
            "inner",
        )
        changes_to_replay = (
            active_at_start.withColumnRenamed("valid_from", feed.changed_at)
            .select(*columns)
            .union(
                candidate_changes.where(F.col(feed.changed_at) >= rebuild_from).select(
                    *columns
                )
            )
            .union(new_changes.select(*columns))
        )
        rebuilt_versions = build_timestamped_versions(
            materialize_if_needed(changes_to_replay), dimension, feed
        )
        unchanged_versions = versions.where(~needs_rebuild).drop("_since")
        return {
            table: Replace(
                rebuilt_versions.unionByName(unchanged_versions), table_slice.extent
            ),
            log_table: log_append,
        }

    stream = select_valid_changes(changes, dimension, feed, feed.effect_order)
    return commit_each_batch(stream, store, settings, plan_batch)


def maintain_type3(
    changes: DataFrame,
    store: Store,
    table: str,
    dimension: Dimension,
    settings: StreamSettings,
    feed: Feed = Feed(),
) -> StreamingQuery:
    """Maintain an existing SCD Type 3 table as if all changes were applied in effective-time order.

    A key's rows are derived from their state when the stream first saw the key, its first change
    and its last two. Only those are stored, so state grows with key count, not stream length.
    """
    keys = dimension.keys
    state_table = f"{table}_landmarks"
    originals_table = f"{table}_originals"
    target_dimension = replace(dimension, batch_names={})
    rules = LoadRules("chain", feed.effect_order, null_keys="skip")

    def update_state(
        snapshot: Snapshot,
        batch: DataFrame,
        state_slice: TableSlice,
        keys_df: DataFrame,
    ) -> tuple[DataFrame, Replace]:
        """Return the first and last two changes per key in ``keys_df``, and the state table update."""
        previous_changes, other_changes = _split_by_keys(
            state_slice, keys_df, keys, NO_HOT_KEYS
        )
        retained_changes = _get_first_and_last_two(
            batch.unionByName(previous_changes), keys, feed.effect_order
        )
        if state_slice.exact:
            staged_update = snapshot.write_ahead(
                state_table, Replace(retained_changes, state_slice.extent)
            )
            return staged_update.rows, staged_update
        retained_changes = materialize(retained_changes)
        return retained_changes, Replace(
            retained_changes.unionByName(other_changes), state_slice.extent
        )

    def plan_batch(snapshot: Snapshot, batch: DataFrame) -> Changes:
        keys_df = materialize_if_needed(batch.select(*keys).distinct())
        table_slice = snapshot.excerpt(table, keys_df, keys)
        # A Type 3 merge preserves row counts per key, so the originals are skewed only if these are.
        hot_keys = HotKeys(table_slice.rows, keys)
        first_seen_rows, other_rows = _split_by_keys(
            table_slice, keys_df, keys, hot_keys
        )
        state_slice = TableSlice(batch.limit(0), exact=True)
        if snapshot.has(state_table):
            state_slice = snapshot.excerpt(state_table, keys_df, keys)
            first_seen_rows = anti_join(
                first_seen_rows, state_slice.rows, keys, hot_keys
            )
        originals_append = snapshot.write_ahead(
            originals_table, build_sorted_append(first_seen_rows, keys)
        )
        original_rows = originals_append.rows
        if snapshot.has(state_table):
            original_rows = materialize_if_needed(
                original_rows.unionByName(
                    filter_by_keys(
                        snapshot.read(originals_table), keys_df, keys, hot_keys
                    )
                )
            )
        retained_changes, state_update = update_state(
            snapshot, batch, state_slice, keys_df
        )
        rebuilt_rows = type3.merge(
            original_rows,
            retained_changes,
            target_dimension,
            rules,
            (hot_keys, NO_HOT_KEYS),
        ).table
        return {
            table: Replace(rebuilt_rows.unionByName(other_rows), table_slice.extent),
            state_table: state_update,
            originals_table: originals_append,
        }

    stream = select_valid_changes(changes, dimension, feed, feed.effect_order)
    return commit_each_batch(stream, store, settings, plan_batch)


def _split_by_keys(
    table_slice: TableSlice,
    keys_df: DataFrame,
    keys: tuple[str, ...],
    hot_keys: HotKeys,
) -> tuple[DataFrame, DataFrame]:
    """Split a slice into the rows that match the requested keys and the remaining rows."""
    if table_slice.exact:
        return table_slice.rows, table_slice.rows.limit(0)
    return semi_join(table_slice.rows, keys_df, keys, hot_keys), anti_join(
        table_slice.rows, keys_df, keys, hot_keys
    )


def _get_first_and_last_two(
    changes: DataFrame, keys: tuple[str, ...], order_by: tuple[str, ...]
) -> DataFrame:
    """Return the first change and the last two changes for each key.

    Spark also applies the ``row_number`` limit before the shuffle, so hot keys don't cause skew.
    """
    distinct_changes = changes.distinct()
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    last_two = distinct_changes.withColumn(
        "_nth", F.row_number().over(latest_first)
    ).where("_nth <= 2")
    return (
        last_two.drop("_nth")
        .unionByName(first_per_key(distinct_changes, keys, order_by))
        .distinct()
    )


def maintain_type4(
    changes: DataFrame,
    store: Store,
    current: str,
    history: str,
    dimension: Dimension,
    settings: StreamSettings,
    feed: Feed = Feed(),
) -> StreamingQuery:
    """Maintain existing SCD Type 4 tables as if all changes were applied in arrival order.

    The history table is normally append-only. If a key's changes are read out of order, the
    history rows the stream wrote for that key are retracted and rebuilt.
    """
    keys = dimension.keys
    log_table = f"{current}_changes"
    originals_table = f"{current}_originals"
    seen_keys_table = f"{current}_keys"
    target_dimension = replace(dimension, batch_names={})
    rules = LoadRules("chain", feed.arrival_order, null_keys="skip")

    def merge_changes(
        snapshot: Snapshot, current_df: DataFrame, changes_df: DataFrame
    ) -> type4.Type4Load:
        load_date = F.to_date(feed.received_at)
        return type4.merge(
            current_df,
            snapshot.shape(history),
            changes_df,
            target_dimension,
            rules,
            load_date,
        )

    def replay_changes(
        snapshot: Snapshot,
        current_slice: TableSlice,
        new_changes: DataFrame,
        out_of_order_keys: DataFrame,
    ) -> Changes:
        original_rows = materialize_if_needed(
            filter_by_keys(snapshot.read(originals_table), out_of_order_keys, keys)
        )
        logged_changes = materialize_if_needed(
            filter_by_keys(snapshot.read(log_table), out_of_order_keys, keys)
        )
        restored_rows = anti_join(
            current_slice.rows, out_of_order_keys, keys
        ).unionByName(original_rows)
        load = merge_changes(
            snapshot, restored_rows, new_changes.unionByName(logged_changes)
        )
        history_slice = snapshot.excerpt(history, out_of_order_keys, keys)
        retracted_history = merge_changes(
            snapshot, original_rows, logged_changes
        ).archived
        preexisting_history = semi_join(
            history_slice.rows, out_of_order_keys, keys
        ).exceptAll(retracted_history)
        retained_history = preexisting_history.unionByName(
            anti_join(history_slice.rows, out_of_order_keys, keys)
        )
        return {
            current: Replace(load.current, current_slice.extent),
            history: Replace(
                retained_history.unionByName(load.archived), history_slice.extent
            ),
        }

    def plan_batch(snapshot: Snapshot, batch: DataFrame) -> Changes:
        log_append = snapshot.write_ahead(
            log_table,
            build_sorted_append(unseen(batch, snapshot, log_table, feed), keys),
        )
        new_changes = log_append.rows
        current_slice = snapshot.excerpt(current, new_changes.select(*keys), keys)
        new_keys = new_changes.select(*keys).distinct()
        out_of_order_keys = None
        if snapshot.has(log_table):
            seen_keys = prefilter_by_keys(
                snapshot.read(seen_keys_table), new_keys, keys
            )
            new_keys = anti_join(new_keys, seen_keys, keys, NO_HOT_KEYS)
            out_of_order_keys = _find_out_of_order_keys(
                new_changes, snapshot.read(log_table), keys, feed
            )
        keys_append = snapshot.write_ahead(
            seen_keys_table, build_sorted_append(new_keys, keys)
        )
        if out_of_order_keys is not None and not out_of_order_keys.isEmpty():
            table_changes = replay_changes(
                snapshot, current_slice, new_changes, out_of_order_keys
            )
            hot_keys = None
        else:
            load = merge_changes(snapshot, current_slice.rows, new_changes)
            table_changes = {
                current: Replace(load.current, current_slice.extent),
                history: Append(load.archived),
            }
            hot_keys = load.upsert.batch.hot_stored
        first_seen_rows = semi_join(
            current_slice.rows, keys_append.rows, keys, hot_keys
        )
        return {
            **table_changes,
            log_table: log_append,
            seen_keys_table: keys_append,
            originals_table: build_sorted_append(first_seen_rows, keys),
        }

    stream = select_valid_changes(changes, dimension, feed, feed.arrival_order)
    return commit_each_batch(stream, store, settings, plan_batch)


def _find_out_of_order_keys(
    new_changes: DataFrame, logged_changes: DataFrame, keys: tuple[str, ...], feed: Feed
) -> DataFrame:
    """Return the keys with a logged change that arrived later than one of their new changes.

    Usually few keys were logged that recently, so the join with the batch avoids a shuffle.
    """
    arrival = F.struct(*feed.arrival_order)
    recent_changes = filter_by_date_range(
        logged_changes, feed.received_at, new_changes, feed.received_at, after=None
    )
    latest_arrivals = (
        semi_join_reduce(recent_changes, new_changes, keys)
        .groupBy(*keys)
        .agg(F.max(arrival).alias("_latest"))
    )
    out_of_order_changes = lookup_join(
        new_changes, materialize_if_needed(latest_arrivals), keys, "inner"
    ).where(arrival < F.col("_latest"))
    return materialize(out_of_order_changes.select(*keys).distinct())


def load_csv_folder(
    folder: str,
    layout: csv.CsvLayout,
    store: Store,
    table: str,
    dimension: Dimension,
    settings: StreamSettings,
    *,
    quarantine: str,
    load_date: date | None = None,
) -> StreamingQuery:
    """Load each new CSV file in a folder into an SCD Type 2 table exactly once, as its own batch.

    Files discovered together are applied in file name order, in a single pass. Rejected lines are
    appended to the ``quarantine`` table in the same commit.
    """
    rules = LoadRules("chain", ("file_name",), null_keys="skip")

    def plan_batch(snapshot: Snapshot, batch: DataFrame) -> Changes:
        parsed = csv.read_delivery(batch, layout, require_keys=True)
        latest_records = last_per_key(
            parsed.records, [*dimension.delivered_keys, "file_name"], ["line_no"]
        )
        changes = type2_changes(
            snapshot, table, latest_records, dimension, rules, load_date
        )
        return {**changes, quarantine: Append(parsed.rejects)}

    stream = csv.scan_folder(store.spark.readStream, folder)
    return commit_each_batch(stream, store, settings, plan_batch)
