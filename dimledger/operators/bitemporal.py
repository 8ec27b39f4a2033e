"""Bitemporal history: valid time (when a change applied) and system time (when it was known).

A change is valid until the next change known at the time. Each incoming change therefore needs its
predecessor and successor among those already received: it closes the predecessor's validity
interval and is itself valid until the successor.

To find them without a pairwise self-join, each key's changes are indexed in valid-time order, and
the indexes form the leaves of a tree with branching factor ``BRANCHES``. Each node scans its
changes once in arrival order, tracking the nearest known change in the branches on either side.
This costs O(n log n) for a key with n changes, and most keys need only one node.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null
from dimledger.model import Dimension, Feed
from dimledger.operators.batch import stored_column_exprs
from dimledger.operators.hot_keys import HotKeys
from dimledger.operators.joins import lookup_join
from dimledger.operators.sequence import (
    lead_value,
    group_size,
    max_before,
    min_before,
    row_index,
    scan,
)
from dimledger.scratch import materialize

BRANCH_BITS = 3
BRANCHES = 2**BRANCH_BITS


def build_bitemporal_history(
    changes: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Return one row per change and system-time interval in which its ``valid_to`` was constant.

    System time is ``known_from`` to ``known_to``; valid time is ``valid_from`` to ``valid_to``.
    """
    keys = dimension.keys
    valid_changes = changes.where(
        all_not_null([*dimension.delivered_keys, feed.changed_at])
    ).select(
        feed.change_id,
        *stored_column_exprs(dimension),
        F.col(feed.changed_at).alias("valid_from"),
        F.col(feed.received_at).alias("_received"),
    )
    hot_keys = HotKeys(valid_changes, keys)
    index_measures = {"_place": row_index(), "_size": group_size()}
    indexed = scan(
        valid_changes.distinct(),
        keys,
        ["valid_from", feed.change_id],
        index_measures,
        hot_keys,
    )
    indexed = materialize(indexed)
    revisions = materialize(
        _derive_end_revisions(_neighbours_on_arrival(indexed, keys), keys)
    )

    change_keys = [*keys, "_place"]
    known_from = F.col("_arrival._received")
    end_measures = {"known_to": lead_value(known_from)}
    revision_hot_keys = HotKeys(revisions, change_keys)
    intervals = scan(
        revisions, change_keys, ["_arrival"], end_measures, revision_hot_keys
    )
    intervals = intervals.where(~known_from.eqNullSafe(F.col("known_to")))
    return lookup_join(
        intervals, indexed, change_keys, "inner", revision_hot_keys
    ).select(
        feed.change_id,
        known_from.alias("known_from"),
        "known_to",
        *dimension.record_columns,
        "valid_from",
        "valid_to",
    )


def bitemporal_as_of(
    history: DataFrame, *, valid_at: datetime, known_at: datetime
) -> DataFrame:
    """Return each key's record as of valid time ``valid_at`` and system time ``known_at``.

    :param history: the output of :func:`build_bitemporal_history`.
    """

    def interval_contains(axis: str, timestamp: datetime) -> Column:
        start = F.col(f"{axis}_from")
        end = F.col(f"{axis}_to")
        as_of = F.lit(timestamp.isoformat()).cast(
            history.schema[f"{axis}_from"].dataType
        )
        return (start <= as_of) & (end.isNull() | (end > as_of))

    return history.where(
        interval_contains("valid", valid_at) & interval_contains("known", known_at)
    )


def _neighbours_on_arrival(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each change's predecessor index and successor ``valid_from``, as known on arrival."""
    root_level = F.floor((F.length(F.bin(F.col("_size") - 1)) - 1) / BRANCH_BITS).cast(
        "int"
    )
    path = F.call_function("shiftright", F.col("_place"), F.col("_level") * BRANCH_BITS)
    change_cols = [*keys, "_place", "valid_from", "_received"]
    node_rows = indexed.select(
        *change_cols, F.explode(F.sequence(F.lit(0), root_level)).alias("_level")
    ).withColumns(
        {
            "_node": F.shiftright(path, BRANCH_BITS),
            "_branch": path.bitwiseAND(BRANCHES - 1),
        }
    )
    branch = F.col("_branch")
    predecessors = {
        b: max_before(F.when(branch < b, F.col("_place"))) for b in range(1, BRANCHES)
    }
    successors = {
        b: min_before(F.when(branch > b, F.col("valid_from")))
        for b in range(BRANCHES - 1)
    }
    measures = {f"_before_{b}": measure for b, measure in predecessors.items()}
    measures |= {f"_after_{b}": measure for b, measure in successors.items()}
    scanned = scan(
        node_rows, [*keys, "_level", "_node"], ["_received", "_place"], measures
    )
    prev_index = F.coalesce(
        *(F.when(branch == b, F.col(f"_before_{b}")) for b in predecessors)
    )
    next_start = F.coalesce(
        *(F.when(branch == b, F.col(f"_after_{b}")) for b in successors)
    )
    return scanned.groupBy(*change_cols).agg(
        F.max(prev_index).alias("_before"), F.min(next_start).alias("_after")
    )


def _derive_end_revisions(neighbours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct ``valid_to`` per change, with the earliest ``_arrival`` that set it."""
    revisions = F.stack(F.lit(2), "_place", "_after", "_before", "valid_from")
    return (
        neighbours.select(
            *keys,
            F.struct("_received", "_place").alias("_arrival"),
            revisions.alias("_of", "valid_to"),
        )
        .where(F.isnotnull("_of"))
        .groupBy(*keys, F.col("_of").alias("_place"), "valid_to")
        .agg(F.min("_arrival").alias("_arrival"))
    )
