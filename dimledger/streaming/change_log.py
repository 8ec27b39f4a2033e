"""A log of the changes a stream has processed, stored as a table alongside its output.

A late-arriving change can affect rows written long ago, so adjacent changes must stay available.
Unlike a single state store entry per key, rows in a table can be pruned and partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null
from dimledger.functions.periods import filter_date_range
from dimledger.model import Dimension, Feed
from dimledger.operators.batch import stored_column_exprs
from dimledger.operators.hot_keys import NO_HOT_KEYS, HotKeys
from dimledger.operators.joins import semi_join, prefilter_by_keys, anti_join
from dimledger.scratch import materialize
from dimledger.sources.store import Append, Snapshot


def select_valid_changes(
    changes: DataFrame, dimension: Dimension, feed: Feed, order_by: Sequence[str]
) -> DataFrame:
    """Select changes with non-null key and ``order_by`` columns, using the target column names."""
    return changes.where(all_not_null([*dimension.delivered_keys, *order_by])).select(
        feed.change_id,
        *stored_column_exprs(dimension),
        feed.changed_at,
        feed.received_at,
    )


def deduplicate_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate by change ID using Spark's state store, for streams that need no change log.

    Spark sends all duplicates of a change to one task, so each Arrow batch is deduplicated before
    the shuffle to limit skew.
    """
    change_id = feed.change_id

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(change_id)
            yield batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    return changes.mapInArrow(deduplicate_batches, changes.schema).dropDuplicates(
        [change_id]
    )


def unseen(
    batch: DataFrame, snapshot: Snapshot, log_table: str, feed: Feed
) -> DataFrame:
    """Return the distinct changes in a micro-batch that are not yet in ``log_table``.

    Duplicates share their original arrival time, so only that date range of the log is scanned.
    """
    new_changes = batch.distinct()
    if snapshot.has(log_table):
        logged_changes = filter_by_date_range(
            snapshot.read(log_table), feed.received_at, batch, feed.received_at
        )
        new_changes = anti_join(
            new_changes, logged_changes, [feed.change_id], NO_HOT_KEYS
        )
    return materialize(new_changes)


def build_sorted_append(df: DataFrame, keys: Sequence[str]) -> Append:
    """Build an append sorted by key, so :func:`filter_by_keys` reads few pages of each file."""
    return Append(df.sortWithinPartitions(*keys))


def filter_by_keys(
    log_df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the log rows whose key is in ``keys_df``."""
    return semi_join(
        prefilter_by_keys(log_df, keys_df.select(*keys), keys), keys_df, keys, hot_keys
    )


def filter_by_date_range(
    df: DataFrame,
    column: str,
    reference_df: DataFrame,
    reference_column: str,
    before: int = 0,
    after: int | None = 0,
) -> DataFrame:
    """Filter ``df`` to the date range of ``reference_df``, with a predicate that can skip files.

    :param before: extra days to include before the range.
    :param after: extra days to include after the range; None for no upper bound.
    """
    reference_date = F.to_date(reference_column)
    min_date, max_date = reference_df.agg(
        F.min(reference_date), F.max(reference_date)
    ).first()
    if min_date is None:
        return df.limit(0)
    end_date = None if after is None else F.date_add(F.lit(max_date), after + 1)
    return filter_date_range(df, column, F.date_sub(F.lit(min_date), before), end_date)
