"""Maintenance jobs for stored history. Each job commits all of its writes atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import as_positional_struct
from dimledger.jobs.loads import load_type2
from dimledger.jobs.version_keys import KEY_COUNTER, KEY_MAP, assign_version_keys
from dimledger.model import Dimension, Feed, LoadRules
from dimledger.operators import extracts, upkeep
from dimledger.operators.feed import find_backdated_corrections, apply_corrections
from dimledger.operators.joins import anti_join
from dimledger.operators.schema import conform_to_schema, has_column, require_columns
from dimledger.scratch import materialize
from dimledger.sources.folder_store import FolderStore, Version
from dimledger.sources.store import (
    Append,
    Changes,
    SliceBounds,
    Replace,
    ReplaceCurrent,
    Snapshot,
    Store,
    RollbackMarker,
)


def sync_with_extract(
    store: Store,
    table: str,
    full_extracts: DataFrame,
    dimension: Dimension,
    date_col: str,
) -> DataFrame:
    """Sync a type 2 table with the latest full extract, soft-deleting keys missing from it."""
    latest_date = full_extracts.agg(F.max(date_col)).first()[0]
    if latest_date is None:
        return store.read(table)
    rank = as_positional_struct(*extracts.record_order(dimension))
    records = full_extracts.where(F.col(date_col) == latest_date).withColumn(
        "_rank", rank
    )
    rules = LoadRules(
        "last", ("_rank",), "close", null_keys="skip", skip_unchanged=True
    )
    return load_type2(store, table, records, dimension, rules, load_date=latest_date)


def soft_delete_keys(
    store: Store, table: str, requests: DataFrame, dimension: Dimension, date_col: str
) -> DataFrame:
    """Soft-delete the requested keys of a type 2 table and keep their history."""

    def build_changes(snapshot: Snapshot) -> Changes:
        keys = dimension.keys
        is_current = F.col(dimension.current)
        table_slice = snapshot.excerpt(table, requests.select(*keys), keys, is_current)
        closed = upkeep.close_keys(
            table_slice.rows.where(is_current), requests, dimension, date_col
        )
        return {table: ReplaceCurrent(closed, dimension.current, table_slice.extent)}

    return store.update(build_changes).read(table)


def apply_backdated_corrections(
    store: Store,
    table: str,
    changes: DataFrame,
    dimension: Dimension,
    *,
    before: date,
    quarantine: str,
    feed: Feed = Feed(),
    batch_id: str | None = None,
) -> DataFrame:
    """Apply changes with an effective date earlier than ``before`` to type 2 history.

    Changes that no version's validity period covers are appended to the ``quarantine`` table.
    """

    def build_changes(snapshot: Snapshot) -> Changes:
        corrections = find_backdated_corrections(changes, dimension, before, feed)
        table_slice = snapshot.excerpt(
            table, corrections.select(*dimension.keys), dimension.keys
        )
        result = apply_corrections(table_slice.rows, corrections, dimension)
        table_changes = _build_replace_changes(
            snapshot, table, result.table, dimension, table_slice.extent
        )
        return {**table_changes, quarantine: Append(result.uncovered)}

    return store.update(build_changes, batch_id).read(table)


def repair(
    store: Store, table: str, dimension: Dimension, *, quarantine: str
) -> DataFrame:
    """Repair a type 2 table, appending the removed rows to the ``quarantine`` table."""

    def build_changes(snapshot: Snapshot) -> Changes:
        result = upkeep.repair(snapshot.read(table), dimension)
        table_changes = _build_replace_changes(snapshot, table, result.kept, dimension)
        return {**table_changes, quarantine: Append(result.set_aside)}

    return store.update(build_changes).read(table)


def compact(store: Store, table: str, dimension: Dimension) -> DataFrame:
    """Merge consecutive unchanged versions of a type 2 table.

    Retired surrogate keys are appended to ``<table>_key_map`` so that facts can be remapped.
    """

    def build_changes(snapshot: Snapshot) -> Changes:
        versions = snapshot.read(table)
        compacted = upkeep.compact(versions, dimension)
        key_map_changes = {}
        if has_column(versions, dimension.surrogate):
            compacted = materialize(compacted)
            key_map_changes[table + KEY_MAP] = Append(
                upkeep.map_compacted_keys(versions, compacted, dimension)
            )
        return {
            **_build_replace_changes(snapshot, table, compacted, dimension),
            **key_map_changes,
        }

    return store.update(build_changes).read(table)


def roll_back(
    store: Store, table: str, dimension: Dimension, first_bad_day: date
) -> DataFrame:
    """Roll back type 2 loads on or after ``first_bad_day``. Their batches can then be reloaded."""

    def build_changes(snapshot: Snapshot) -> Changes:
        restored = upkeep.roll_back(snapshot.read(table), dimension, first_bad_day)
        return _build_replace_changes(snapshot, table, restored, dimension)

    return store.update(
        build_changes, dating=RollbackMarker(first_bad_day, table)
    ).read(table)


def roll_back_type4(
    store: Store,
    current_table: str,
    history_table: str,
    dimension: Dimension,
    first_bad_day: date,
    *,
    quarantine: str,
) -> Snapshot:
    """Roll back type 4 loads on or after ``first_bad_day``. Their batches can then be reloaded.

    Loads applied by a folder store are reverted exactly, using the snapshot that precedes them.
    Other loads can only be reverted from the history table. In that case, keys they inserted are
    retained, as is any key whose previous record is ambiguous; its conflicting records are
    appended to the ``quarantine`` table.
    """
    is_rolled_back = F.col(dimension.replaced_on) >= first_bad_day

    def build_changes(snapshot: Snapshot) -> Changes:
        prior_snapshot = snapshot.before_loads(current_table, first_bad_day)
        archived = prior_snapshot.read(history_table).where(is_rolled_back)
        result = upkeep.restore_from_history(
            prior_snapshot.read(current_table), archived, dimension
        )
        return {
            current_table: Replace(result.kept),
            history_table: Replace(
                snapshot.read(history_table).where(~is_rolled_back.eqNullSafe(True))
            ),
            quarantine: Append(result.set_aside),
        }

    return store.update(
        build_changes, dating=RollbackMarker(first_bad_day, current_table)
    )


def archive_history(
    store: Store,
    history_table: str,
    archive_table: str,
    dimension: Dimension,
    cutoff: date,
) -> Snapshot:
    """Move type 4 history before ``cutoff`` to ``archive_table``, except each key's latest row."""

    def build_changes(snapshot: Snapshot) -> Changes:
        result = upkeep.expire_history(snapshot.read(history_table), dimension, cutoff)
        return {
            history_table: Replace(result.kept),
            archive_table: Append(result.set_aside),
        }

    return store.update(build_changes)


def add_inferred_members(
    store: Store, table: str, facts: DataFrame, dimension: Dimension, at: str
) -> DataFrame:
    """Append and return placeholder versions with null attributes for early-arriving facts."""
    base_snapshot = store.snapshot()
    versions = base_snapshot.read(table)
    placeholders = materialize(upkeep.infer_members(facts, versions, dimension, at))
    change = Append(conform_to_schema(placeholders, versions.schema))
    store.update(
        lambda snapshot: assign_version_keys(snapshot, table, change, dimension),
        base=base_snapshot,
    )
    return placeholders


def erase_keys(
    source: Store,
    target: Store,
    tables: Sequence[str],
    erased: DataFrame,
    keys: Sequence[str],
    *,
    other_keys: Mapping[str, Sequence[str]] | None = None,
) -> Snapshot:
    """Hard-delete the ``erased`` keys by rewriting tables without their rows.

    A database can be rewritten in place. A folder store retains erased rows in its earlier
    versions, so it must be rewritten into a new store; the owner is responsible for removing the
    old folder. All of its tables are copied, including quarantine tables and streaming logs, even
    if they are not listed in ``tables``. The new store inherits the applied batch ids, so replaying
    a batch cannot restore erased rows.

    :param other_keys: per-table overrides of the key column names. Use an empty sequence for a
        table with no personal data. If any other table lacks the ``keys`` columns, the job fails
        before writing.
    """
    snapshot = source.snapshot()
    all_tables = (
        [*tables, *snapshot.tables] if isinstance(snapshot, Version) else tables
    )
    keys_by_table = {
        name: () if name.endswith((KEY_COUNTER, KEY_MAP)) else keys
        for name in all_tables
    }
    keys_by_table |= other_keys or {}
    for name, table_keys in keys_by_table.items():
        require_columns(snapshot.shape(name), table_keys, f"table {name}")
    if isinstance(target, FolderStore):
        if target.snapshot().tables:
            raise ValueError(
                "erase into an empty store, so that no version keeps erased rows"
            )
        if isinstance(snapshot, Version):
            target.inherit_batches(snapshot)

    def build_replacement(name: str) -> Replace:
        df = snapshot.read(name)
        table_keys = keys_by_table[name]
        if table_keys:
            df = anti_join(df, erased.select(*keys).toDF(*table_keys), table_keys)
        return Replace(
            df,
            flag=snapshot.tables[name].flag if isinstance(snapshot, Version) else None,
        )

    return target.update(
        lambda _: {name: build_replacement(name) for name in keys_by_table}
    )


def _build_replace_changes(
    snapshot: Snapshot,
    table: str,
    df: DataFrame,
    dimension: Dimension,
    bounds: SliceBounds = None,
) -> Changes:
    return assign_version_keys(
        snapshot, table, Replace(df, bounds, dimension.current), dimension
    )
