"""Load a single batch into dimension tables.

Every load takes the batch as a DataFrame or a list of dicts, computes the new state from the
existing one, commits it atomically, and returns the rows read back from the store. Passing a
``batch_id`` makes the load idempotent: a batch that has already been applied is skipped.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null
from dimledger.jobs.version_keys import assign_version_keys
from dimledger.model import Dimension, LoadRules
from dimledger.operators import type1, type2, type3, type4
from dimledger.operators.batch import (
    BatchInput,
    LoadDate,
    batch_to_dataframe,
    stored_column_exprs,
    select_batch_keys,
    resolve_load_date,
)
from dimledger.operators.hot_keys import semi_join_reduce
from dimledger.operators.joins import lookup_join
from dimledger.operators.schema import conform_to_schema, has_column
from dimledger.scratch import scratch_scope
from dimledger.sources import csv
from dimledger.sources.store import (
    Append,
    BatchId,
    Changes,
    TableSlice,
    LoadMarker,
    Replace,
    ReplaceCurrent,
    Snapshot,
    Store,
)


def load_type1(
    store: Store,
    table: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    *,
    batch_id: str | None = None,
) -> DataFrame:
    """Upsert the batch into the table without keeping history."""

    def plan_changes(stored: Snapshot) -> Changes:
        return type1_changes(stored, table, batch, dimension, rules)

    return store.update(plan_changes, batch_id).read(table)


def load_type1_with_actions(
    store: Store,
    table: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    """Run a type 1 load and label each result row as kept, updated or inserted in ``action``.

    A row counts as updated if its key already existed and is in the batch, even if nothing changed.
    """
    before = store.snapshot()
    keys = dimension.keys
    has_key = all_not_null(dimension.keys)
    before_df = before.read(table)
    batch_df = batch_to_dataframe(batch, before_df, dimension, rules.sequence)

    def plan_changes(stored: Snapshot) -> Changes:
        return type1_changes(stored, table, batch_df, dimension, rules)

    def with_action(df: DataFrame, action: str) -> DataFrame:
        return df.withColumn("action", F.lit(action))

    after_df = store.update(plan_changes, base=before).read(table)
    batch_keys = with_action(
        select_batch_keys(batch_df, before_df, dimension), "inserted"
    )
    existing_keys = with_action(
        semi_join_reduce(before_df.select(*keys), batch_keys, keys), "updated"
    )
    action = F.when(F.min("action") == "inserted", F.max("action")).alias("action")
    actions_df = batch_keys.union(existing_keys).groupBy(*keys).agg(action).dropna()
    keyed_df = lookup_join(after_df.where(has_key), actions_df, keys).select(
        *after_df.columns, F.coalesce("action", F.lit("kept")).alias("action")
    )
    # Null-key rows can't be identified after the write, so derive their actions from the inputs.
    retained_df = before_df.where(~has_key & F.lit(rules.untouched == "keep"))
    conformed_df = conform_to_schema(
        batch_df.select(*stored_column_exprs(dimension, after_df)), after_df.schema
    )
    inserted_df = conformed_df.where(~has_key & F.lit(rules.null_keys == "insert"))
    null_key_df = with_action(
        conform_to_schema(retained_df, after_df.schema), "kept"
    ).union(with_action(inserted_df, "inserted"))
    return keyed_df.union(null_key_df)


def load_type2(
    store: Store,
    table: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    *,
    load_date: LoadDate = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Close the current versions of the batch's keys and open new ones, by default as of today."""
    as_of = resolve_load_date(store.spark, load_date)
    before = store.snapshot()
    batch_df = batch_to_dataframe(batch, before.shape(table), dimension, rules.sequence)

    def plan_changes(stored: Snapshot) -> Changes:
        return type2_changes(stored, table, batch_df, dimension, rules, as_of)

    return store.update(
        plan_changes, batch_id, dating=_resolve_batch_date(as_of, batch_df), base=before
    ).read(table)


def load_type2_from_csv(
    store: Store,
    table: str,
    folder: str,
    layout: csv.CsvLayout | None,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    *,
    quarantine: str,
    load_date: LoadDate = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load all CSV files in a folder as one batch, ordered by file name and line number.

    Invalid lines are appended to the ``quarantine`` table in the same commit.

    :param layout: the CSV layout; if None, read the dimension's columns using the target's types.
    :param load_date: if a Column, it may reference the layout's columns and ``file_name``.
    """
    as_of = resolve_load_date(store.spark, load_date)
    before = store.snapshot()
    if batch_id is not None and before.has_applied(BatchId(batch_id)):
        return before.read(table)
    csv_rules = replace(rules, sequence=csv.LINE_ORDER)
    csv_layout = layout or csv.CsvLayout.of_table(before.shape(table), dimension)
    with scratch_scope(store.spark):
        parsed = csv.read_delivery(
            csv.scan_folder(store.spark.read, folder), csv_layout
        )

        def plan_changes(stored: Snapshot) -> Changes:
            changes = type2_changes(
                stored, table, parsed.records, dimension, csv_rules, as_of
            )
            return {**changes, quarantine: Append(parsed.rejects)}

        after = store.update(
            plan_changes,
            batch_id,
            dating=_resolve_batch_date(as_of, parsed.records),
            base=before,
        )
    return after.read(table)


def load_type3(
    store: Store,
    table: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    *,
    batch_id: str | None = None,
) -> DataFrame:
    """Upsert the batch, moving the current values of matched keys to the previous-value columns."""

    def plan_changes(stored: Snapshot) -> Changes:
        return type3_changes(stored, table, batch, dimension, rules)

    return store.update(plan_changes, batch_id).read(table)


def load_type4(
    store: Store,
    current: str,
    history: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    *,
    load_date: LoadDate = None,
    batch_id: str | None = None,
) -> Snapshot:
    """Upsert into the ``current`` table and append the replaced rows to the ``history`` table.

    Returns the new snapshot, from which both tables can be read as of this batch.
    """
    as_of = resolve_load_date(store.spark, load_date)
    before = store.snapshot()
    batch_df = batch_to_dataframe(
        batch, before.shape(current), dimension, rules.sequence
    )

    def plan_changes(stored: Snapshot) -> Changes:
        return type4_changes(
            stored, current, history, batch_df, dimension, rules, as_of
        )

    return store.update(
        plan_changes, batch_id, dating=_resolve_batch_date(as_of, batch_df), base=before
    )


def type1_changes(
    stored: Snapshot,
    table: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules,
) -> Changes:
    """Plan the writes for a type 1 load."""
    batch_df = batch_to_dataframe(batch, stored.shape(table), dimension, rules.sequence)
    affected = _read_affected_subset(stored, table, batch_df, dimension, rules)
    return {
        table: Replace(
            type1.merge(affected.rows, batch_df, dimension, rules).table,
            affected.extent,
        )
    }


def type2_changes(
    stored: Snapshot,
    table: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules,
    load_date: LoadDate,
) -> Changes:
    """Plan the writes for a type 2 load, rewriting closed versions only if they can change."""
    schema_df = stored.shape(table)
    if rules.on_duplicate == "fanout" and has_column(schema_df, dimension.surrogate):
        raise ValueError("a fanout load would store some surrogate keys twice")
    batch_df = batch_to_dataframe(batch, schema_df, dimension, rules.sequence)
    alters_history = rules.untouched == "drop" or dimension.overwritten
    row_filter = None if alters_history else F.col(dimension.current)
    affected = _read_affected_subset(
        stored, table, batch_df, dimension, rules, row_filter
    )
    merged = type2.merge(affected.rows, batch_df, dimension, rules, load_date)
    if alters_history:
        change = Replace(merged.table, affected.extent, dimension.current)
    else:
        change = ReplaceCurrent(merged.successors, dimension.current, affected.extent)
    return assign_version_keys(stored, table, change, dimension)


def type3_changes(
    stored: Snapshot,
    table: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules,
) -> Changes:
    """Plan the writes for a type 3 load."""
    schema_df = type3.as_records(stored.shape(table), dimension)
    batch_df = batch_to_dataframe(batch, schema_df, dimension, rules.sequence)
    affected = _read_affected_subset(stored, table, batch_df, dimension, rules)
    return {
        table: Replace(
            type3.merge(affected.rows, batch_df, dimension, rules).table,
            affected.extent,
        )
    }


def type4_changes(
    stored: Snapshot,
    current: str,
    history: str,
    batch: BatchInput,
    dimension: Dimension,
    rules: LoadRules,
    load_date: LoadDate,
) -> Changes:
    """Plan the writes for a type 4 load. Existing history rows are neither read nor rewritten."""
    batch_df = batch_to_dataframe(
        batch, stored.shape(current), dimension, rules.sequence
    )
    affected = _read_affected_subset(stored, current, batch_df, dimension, rules)
    merged = type4.merge(
        affected.rows, stored.shape(history), batch_df, dimension, rules, load_date
    )
    return {
        current: Replace(merged.current, affected.extent),
        history: Append(merged.archived),
    }


def _read_affected_subset(
    stored: Snapshot,
    table: str,
    batch_df: DataFrame,
    dimension: Dimension,
    rules: LoadRules,
    condition: Column | None = None,
) -> TableSlice:
    """Read the slice of a table that a load can modify. For a small batch, this is a few files."""
    if rules.untouched != "keep":
        return TableSlice(stored.read(table))
    batch_keys = select_batch_keys(batch_df, stored.shape(table), dimension)
    return stored.excerpt(table, batch_keys, dimension.keys, condition)


def _resolve_batch_date(
    load_date: date | Column, batch_df: DataFrame
) -> LoadMarker | None:
    """Return the batch's load marker, using the earliest date if load dates vary by record.

    Only a rollback from that date or earlier undoes the whole batch and allows it to be reloaded.
    """
    if isinstance(load_date, Column):
        (load_date,) = batch_df.agg(F.min(load_date).cast("date")).first()
    return LoadMarker(load_date) if isinstance(load_date, date) else None
