"""Daily load that applies one batch to tables of several SCD types in a single commit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null
from dimledger.jobs.loads import type2_changes, type3_changes, type4_changes
from dimledger.model import Dimension, LoadRules
from dimledger.operators.batch import (
    select_batch_keys,
    find_rejected_rows,
    require_batch_columns,
    resolve_load_date,
    cast_keys_to_stored_types,
)
from dimledger.operators.joins import semi_join
from dimledger.operators.sequence import last_per_key
from dimledger.scratch import materialize
from dimledger.sources.store import (
    Append,
    BatchId,
    Changes,
    LoadMarker,
    Snapshot,
    Store,
)


@dataclass(frozen=True)
class DailyTables:
    """Target tables of the daily load. SCD types without a table are skipped.

    :param type4: the current table and the history table.
    """

    type2: str | None = None
    type3: str | None = None
    type4: tuple[str, str] | None = None
    quarantine: str = "quarantine"

    def __post_init__(self) -> None:
        if not self.keyed:
            raise ValueError("name a table for at least one policy")

    @property
    def keyed(self) -> list[str]:
        """Names of the tables that a load updates by key; the others are append-only."""
        current = self.type4[0] if self.type4 else None
        return [name for name in (self.type2, self.type3, current) if name]

    @property
    def names(self) -> list[str]:
        history = [self.type4[1]] if self.type4 else []
        return [*self.keyed, *history, self.quarantine]


def daily_load(
    store: Store,
    tables: DailyTables,
    batch: DataFrame,
    dimension: Dimension,
    *,
    sequence: tuple[str, ...] = ("row_no",),
    load_date: date | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the latest record per key for each configured SCD type, and quarantine the other rows.

    Returns one row per table with ``rows_before``, ``rows_updated``, ``rows_inserted`` and
    ``rows_after``. The before and after counts are measured on the stored tables, not predicted.
    """
    require_batch_columns(batch, dimension, sequence)
    as_of = resolve_load_date(store.spark, load_date)
    before = store.snapshot()
    batch = cast_keys_to_stored_types(batch, before.shape(tables.keyed[0]), dimension)
    before_dfs = {name: before.read(name) for name in tables.names if before.has(name)}
    already_applied = batch_id is not None and before.has_applied(BatchId(batch_id))

    def plan_changes(snapshot: Snapshot) -> Changes:
        return _changes(snapshot, tables, batch, dimension, sequence, as_of)

    after = store.update(plan_changes, batch_id, dating=LoadMarker(as_of), base=before)
    after_dfs = {name: after.read(name) for name in tables.names}
    metrics = _compute_load_metrics(before_dfs, after_dfs, tables, dimension)
    if tables.type3 and not already_applied:
        # Type 3 updates are in place and add no rows to count, so count the matched keys instead.
        stored_keys = before_dfs[tables.type3].select(*dimension.keys)
        matched_keys = semi_join(
            stored_keys,
            select_batch_keys(batch, stored_keys, dimension),
            dimension.keys,
        )
        metrics.append(_row_count_metrics(matched_keys, tables.type3, updated=1))
    return _build_load_report(store.spark, tables, metrics)


def _changes(
    snapshot: Snapshot,
    tables: DailyTables,
    batch: DataFrame,
    dimension: Dimension,
    sequence: tuple[str, ...],
    as_of: date,
) -> Changes:
    """Plan the writes for all SCD types, deduplicating once to the latest record per key."""
    keys = dimension.delivered_keys
    rules = LoadRules("unchecked")
    records = batch.select(
        *map(dimension.delivered, dimension.record_columns), *sequence
    )
    accepted = materialize(
        last_per_key(records.where(all_not_null(keys)), keys, sequence)
    )
    rejected = find_rejected_rows(batch, dimension, sequence).withColumn(
        "load_date", F.lit(as_of)
    )
    changes = {tables.quarantine: Append(rejected)}
    if tables.type2:
        changes |= type2_changes(
            snapshot, tables.type2, accepted, dimension, rules, as_of
        )
    if tables.type3:
        changes |= type3_changes(snapshot, tables.type3, accepted, dimension, rules)
    if tables.type4:
        changes |= type4_changes(
            snapshot, *tables.type4, accepted, dimension, rules, as_of
        )
    return changes


def _compute_load_metrics(
    before_dfs: Mapping[str, DataFrame],
    after_dfs: Mapping[str, DataFrame],
    tables: DailyTables,
    dimension: Dimension,
) -> list[DataFrame]:
    """Build row count metrics, counting new closed (type 2) or history (type 4) rows as updates."""
    metrics = []
    for metric_name, sign, table_dfs in (
        ("before", -1, before_dfs),
        ("after", 1, after_dfs),
    ):
        for name, rows in table_dfs.items():
            closed_delta = (
                F.when(~F.col(dimension.current), sign) if name == tables.type2 else 0
            )
            metrics.append(
                _row_count_metrics(rows, name, updated=closed_delta, **{metric_name: 1})
            )
        if tables.type4:
            current, history = tables.type4
            metrics.append(
                _row_count_metrics(table_dfs[history], current, updated=sign)
            )
    return metrics


def _row_count_metrics(
    rows: DataFrame,
    table: Column | str,
    before: int = 0,
    updated: Column | int = 0,
    after: int = 0,
) -> DataFrame:
    """Return each row's contribution to a table's before, updated and after counts."""
    return rows.select(*map(F.lit, (table, before, updated, after)))


def _build_load_report(
    spark: SparkSession, tables: DailyTables, metrics: list[DataFrame]
) -> DataFrame:
    names_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(tables.names)).alias("name")
    )
    zero_counts = _row_count_metrics(names_df, F.col("name")).toDF(
        "table_name", "before", "updated", "after"
    )
    return (
        reduce(DataFrame.union, metrics, zero_counts)
        .groupBy("table_name")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("updated").alias("rows_updated"),
            (F.sum("after") - F.sum("before")).alias("rows_inserted"),
            F.sum("after").alias("rows_after"),
        )
    )
