"""Versioned Parquet tables in a directory, committed atomically through a manifest.

Spark writes every change to a new subdirectory of ``data``. A small JSON manifest in ``versions``
then lists the subdirectories that make up each table. Readers resolve tables through the
manifest, so they never see a partial load, and a load never overwrites its own input.

Small streaming updates use merge-on-read. They append their rows along with position deletes for
the rows they replace, until enough deletes accumulate to trigger a full table rewrite.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimledger.errors import CommitFailed
from dimledger.functions.compare import all_of, is_true
from dimledger.operators.joins import prefilter_by_keys
from dimledger.operators.schema import empty_dataframe
from dimledger.scratch import materialize
from dimledger.sizes import estimated_bytes, can_broadcast, input_bytes
from dimledger.sources import files
from dimledger.sources.store import (
    Append,
    BatchId,
    Change,
    Changes,
    CommitMarker,
    TableSlice,
    LoadMarker,
    Replace,
    ReplaceCurrent,
    Snapshot,
    Store,
    RollbackMarker,
    get_replaced_tables,
)

PARALLEL_WRITES = 8

# Which rows a part contributes to its table. Settled rows are those not flagged as current.
ANY_ROWS = "any"
CURRENT_ROWS = "current"
SETTLED_ROWS = "settled"

# The partition directories written by an SCD Type 2 load.
CURRENT_FOLDER = "_current=true"
SETTLED_FOLDER = "_current=false"

# Minimum ratio of table size to batch key size for file pruning. Below it, keys hit every file.
MIN_EXCERPT_RATIO = 10_000

# A table is fully rewritten before its retired files exceed this count or fraction of its bytes.
MAX_RETIRED_FILES = 10_000
MAX_RETIRED_SHARE = 0.25

# The equivalent thresholds for position deletes, which take about a tenth of their rows' bytes.
MIN_STRIKING_RATIO = 20
MAX_STRUCK_LISTS = 1000
MAX_STRUCK_SHARE = 0.03

_ROW_POSITION_COLUMNS = ["_struck_file", "_struck_row"]


class Load(NamedTuple):
    """A load history entry for one table and load date.

    :param base: the version the load started from; None once the table changes in any other way.
    """

    table: str
    day: str
    batch: str | None
    base: int | None


@dataclass(frozen=True)
class TableFiles:
    """The manifest entry that describes a table's files.

    :param parts: maps each Parquet location to the kind of rows it contributes.
    :param retired: maps the name of each logically deleted file in those locations to its size.
    :param flag: the column that flags current rows.
    :param struck: maps each position delete location to the kind of rows it deletes.
    """

    schema: dict
    parts: dict[str, str]
    retired: dict[str, int] = field(default_factory=dict)
    flag: str | None = None
    struck: dict[str, str] = field(default_factory=dict)

    @property
    def locations(self) -> list[str]:
        return [*self.parts, *self.struck]

    def with_parts(self, new_parts: Mapping[str, str]) -> TableFiles:
        return replace(self, parts={**self.parts, **new_parts})

    def without(self, replaced_files: Mapping[str, int]) -> TableFiles:
        return replace(self, retired={**self.retired, **replaced_files})

    def without_current(self) -> tuple[TableFiles, TableFiles]:
        """Split the parts with non-current rows into those to retain and those to rewrite.

        An adopted table can't be expired anyway, so its history isn't copied. The retired file
        list is reset, so all history is rewritten if any retired file may contain some of it.
        """
        history_parts = {
            part: row_kind
            for part, row_kind in self.parts.items()
            if row_kind != CURRENT_ROWS
        }
        retained_parts = [
            part
            for part in history_parts
            if history_parts[part] == SETTLED_ROWS or not _is_managed_part(part)
        ]
        if any(not name.startswith(CURRENT_FOLDER) for name in self.retired):
            retained_parts = []
        parts_to_rewrite = {
            part: row_kind
            for part, row_kind in history_parts.items()
            if part not in retained_parts
        }
        deletes = {
            part: row_kind
            for part, row_kind in self.struck.items()
            if retained_parts and row_kind == ANY_ROWS
        }
        retained_files = replace(
            self,
            parts=dict.fromkeys(retained_parts, SETTLED_ROWS),
            retired={},
            struck=deletes,
        )
        return retained_files, replace(self, parts=parts_to_rewrite)


@dataclass(frozen=True)
class Version(Snapshot):
    """A committed snapshot. It stays readable while later versions are written."""

    store: FolderStore
    number: int
    tables: Mapping[str, TableFiles]
    batches: Mapping[str, int]
    loads: Sequence[Load] = ()
    strikes_rows: bool = False

    def has(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        return self.store.scan(self._files(table))

    def shape(self, table: str) -> DataFrame:
        return empty_dataframe(
            self.store.spark, StructType.fromJson(self._files(table).schema)
        )

    def has_applied(self, batch: BatchId) -> bool:
        return batch.name in self.batches and self.batches[batch.name] >= batch.number

    def excerpt(
        self,
        table: str,
        keys_df: DataFrame,
        keys: Sequence[str],
        condition: Column | None = None,
    ) -> TableSlice:
        """Prune the table to the files with matching rows, if a key column scan finds only a few."""
        if self.strikes_rows:
            return self._single_rows(table, keys_df, keys, condition)
        table_files = self._files(table)
        full_table = TableSlice(self.read(table))
        table_bytes = input_bytes(full_table.rows)
        if estimated_bytes(
            keys_df
        ) * MIN_EXCERPT_RATIO >= table_bytes or not can_broadcast(keys_df):
            return full_table
        file_columns = _file_name().alias("_file"), F.col("_metadata.file_size").alias(
            "_bytes"
        )
        matched_df = self.store.scan(table_files, extra=file_columns).join(
            keys_df.distinct(), list(keys)
        )
        matched_df = matched_df if condition is None else matched_df.where(condition)
        matched_files = dict(
            matched_df.groupBy("_file").agg(F.max("_bytes")).take(MAX_RETIRED_FILES + 1)
        )
        retired = table_files.without(matched_files).retired
        too_large = sum(retired.values()) > MAX_RETIRED_SHARE * table_bytes
        if too_large or len(retired) > MAX_RETIRED_FILES:
            return full_table
        return TableSlice(self.store.scan(table_files, matched_files), matched_files)

    def write_ahead(self, table: str, change: Append | Replace) -> Append | Replace:
        """Stage the rows at their final location, so the commit only has to record the path."""
        rows, folder = change.rows, _new_data_path(table)
        location = self.store._location(folder)
        rows.write.parquet(location)
        staged_df = rows.sparkSession.read.schema(rows.schema).parquet(location)
        return replace(change, rows=staged_df, parts={folder: ANY_ROWS})

    def for_small_changes(self) -> Version:
        return replace(self, strikes_rows=True)

    def before_loads(self, table: str, day: date) -> Version:
        table_loads = [load for load in self.loads if load.table == table]
        reverted_loads = [load for load in table_loads if load.day >= day.isoformat()]
        if (
            not reverted_loads
            or reverted_loads != table_loads[-len(reverted_loads) :]
            or reverted_loads[0].base is None
        ):
            return self
        base_version = self.store.snapshot(reverted_loads[0].base)
        return base_version if self.store.has_files_of(base_version) else self

    def dated(
        self, changes: Changes, batch: BatchId | None, dating: CommitMarker
    ) -> Version:
        """Return a copy with loads and batches updated for a commit, except for the new batch ID."""
        match dating:
            case LoadMarker(day):
                entry = day.isoformat(), batch and batch.name, self.number
                new_loads = [
                    Load(table, *entry) for table in get_replaced_tables(changes)
                ]
                return replace(self, loads=[*self.loads, *new_loads])
            case RollbackMarker(day, table):
                cutoff = day.isoformat()
                remaining_loads = [
                    load
                    for load in self.loads
                    if load.table != table or load.day < cutoff
                ]
                reverted_batches = {load.batch for load in self.loads} - {
                    load.batch for load in remaining_loads
                }
                batches = {
                    name: n
                    for name, n in self.batches.items()
                    if name not in reverted_batches
                }
                return replace(self, loads=remaining_loads, batches=batches)
        return self.changed_otherwise(changes)

    def changed_otherwise(self, tables: Container[str]) -> Version:
        """Clear these tables' rollback versions, as restoring one would now undo more than loads."""
        loads = [
            load._replace(base=None) if load.table in tables else load
            for load in self.loads
        ]
        return replace(self, loads=loads)

    def _single_rows(
        self,
        table: str,
        keys_df: DataFrame,
        keys: Sequence[str],
        condition: Column | None,
    ) -> TableSlice:
        """Return only the matching rows, with their file positions as the extent.

        Falls back to the full table once a position delete threshold is reached.
        """
        table_files = self._files(table)
        full_table = TableSlice(self.read(table))
        table_bytes = input_bytes(full_table.rows)
        delete_bytes = input_bytes(self.store.struck(table_files))
        if (
            estimated_bytes(keys_df) * MIN_STRIKING_RATIO >= table_bytes
            or delete_bytes > MAX_STRUCK_SHARE * table_bytes
            or len(table_files.struck) >= MAX_STRUCK_LISTS
        ):
            return full_table
        key_conditions = [F.col(key) == F.col(f"_named_{key}") for key in keys]
        matched_df = prefilter_by_keys(
            self.store.scan(table_files, with_places=True), keys_df, keys
        ).join(
            keys_df.distinct().withColumnsRenamed(
                {key: f"_named_{key}" for key in keys}
            ),
            all_of(
                key_conditions if condition is None else [*key_conditions, condition]
            ),
            "left_semi",
        )
        matched_df = materialize(matched_df.hint("rebalance"))
        return TableSlice(
            matched_df.drop(*_ROW_POSITION_COLUMNS),
            matched_df.select(_ROW_POSITION_COLUMNS),
            exact=True,
        )

    def _files(self, table: str) -> TableFiles:
        if not self.has(table):
            raise KeyError(f"no table {table!r} in {self.store.root}")
        return self.tables[table]


class FolderStore(Store):
    """Versioned Parquet tables under ``root``. Existing files are never modified or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.root}/versions")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def snapshot(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 has no tables."""
        number = max(self.versions(), default=0) if number is None else number
        if number == 0:
            return Version(self, 0, {}, {})
        manifest = json.loads(files.read_text(self.spark, self._manifest(number)))
        tables = {
            name: TableFiles(**table) for name, table in manifest["tables"].items()
        }
        loads = [Load(*load) for load in manifest.get("loads", ())]
        return Version(self, number, tables, manifest["batches"], loads)

    def adopt(self, locations: Mapping[str, str]) -> Version:
        """Register external Parquet tables in the store without copying or modifying them."""

        @inheritable_thread_target(self.spark)
        def describe_table(location: str) -> TableFiles:
            schema = self.spark.read.parquet(location).schema.jsonValue()
            return TableFiles(
                schema, {files.qualify_path(self.spark, location): ANY_ROWS}
            )

        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            tables = dict(zip(locations, pool.map(describe_table, locations.values())))
        return self._publish(self.snapshot().changed_otherwise(tables), tables, None)

    def inherit_batches(self, source: Version) -> Version:
        """Mark another store's batches as applied when migrating its tables into this one."""
        base = self.snapshot()
        batches = {**base.batches, **source.batches}
        loads = [*base.loads, *(load._replace(base=None) for load in source.loads)]
        return self._publish(replace(base, batches=batches, loads=loads), {}, None)

    def has_files_of(self, version: Version) -> bool:
        """Return True if none of the version's directories has been expired."""
        parts = (part for table in version.tables.values() for part in table.locations)
        return all(files.list_names(self.spark, self._location(part)) for part in parts)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories the latest versions don't reference, for the caller to expire.

        These include replaced data, output of aborted loads, and any load still in progress.
        """
        retained_versions = map(self.snapshot, self.versions()[-keep_versions:])
        referenced = {
            part
            for version in retained_versions
            for t in version.tables.values()
            for part in t.locations
        }
        unused = []
        for name in files.list_names(self.spark, f"{self.root}/data"):
            folder = f"data/{name}"
            if any(
                f"{folder}/{partition}" in referenced
                for partition in (CURRENT_FOLDER, SETTLED_FOLDER)
            ):
                unused += [
                    part
                    for part in self._sorted_parts(folder)
                    if part not in referenced
                ]
            elif folder not in referenced:
                unused.append(folder)
        return [self._location(folder) for folder in unused]

    def scan(
        self,
        table: TableFiles,
        file_names: Iterable[str] | None = None,
        extra: Sequence[Column] = (),
        with_places: bool = False,
    ) -> DataFrame:
        """Read a table, optionally limited to ``file_names``. Spark doesn't open the other files.

        :param extra: additional columns, which may reference the file ``_metadata`` column.
        :param with_places: include the row position columns used for position deletes.
        """
        schema = StructType.fromJson(table.schema)
        if not table.parts:
            return empty_dataframe(self.spark, schema)

        def read_parts(parts: list[str], non_current_only: bool) -> DataFrame:
            rows = self.spark.read.schema(schema).parquet(*map(self._location, parts))
            rows = (
                rows.where(~_file_name().isin(*table.retired))
                if table.retired
                else rows
            )
            rows = (
                rows
                if file_names is None
                else rows.where(_file_name().isin(*file_names))
            )
            position_columns = _place(parts[0]) if with_places or table.struck else []
            rows = rows.select(*schema.names, *extra, *position_columns)
            return _filter_non_current(rows, table.flag) if non_current_only else rows

        # An adopted table may be partitioned, and partition discovery requires a single root path.
        part_groups = defaultdict(list)
        for part, row_kind in table.parts.items():
            part_groups[
                self.root if _is_managed_part(part) else part, row_kind == SETTLED_ROWS
            ].append(part)
        dfs = [
            read_parts(parts, non_current_only)
            for (_, non_current_only), parts in part_groups.items()
        ]
        rows = reduce(DataFrame.union, dfs)
        rows = (
            rows.join(self.struck(table), _ROW_POSITION_COLUMNS, "left_anti")
            if table.struck
            else rows
        )
        return (
            rows.drop(*_ROW_POSITION_COLUMNS)
            if table.struck and not with_places
            else rows
        )

    def struck(self, table: TableFiles) -> DataFrame:
        """Read the position deletes, which identify deleted rows still in the table's files."""
        reader = self.spark.read.schema(
            "{} string, {} bigint".format(*_ROW_POSITION_COLUMNS)
        )
        return reader.parquet(*map(self._location, table.struck))

    def _commit(
        self,
        base: Version,
        changes: Changes,
        batch: BatchId | None,
        dating: CommitMarker,
    ) -> Version:
        written_tables = self._write_all(base, changes)
        return self._publish(base.dated(changes, batch, dating), written_tables, batch)

    def _write_all(self, base: Version, changes: Changes) -> dict[str, TableFiles]:
        """Write the tables concurrently, so that a small one doesn't leave the cluster idle."""
        futures = {}
        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            for name, change in changes.items():
                write = inheritable_thread_target(self.spark)(self._write)
                futures[name] = pool.submit(write, name, change, base.tables.get(name))
        return {name: future.result() for name, future in futures.items()}

    def _write(
        self, name: str, change: Change, table_files: TableFiles | None
    ) -> TableFiles:
        schema = change.rows.schema
        folder = _new_data_path(name)
        if table_files is None or (
            isinstance(change, Replace) and change.extent is None
        ):
            table_files = TableFiles(schema.jsonValue(), {})
        _require_compatible_schema(
            name, StructType.fromJson(table_files.schema), schema
        )
        table_files = replace(table_files, schema=schema.jsonValue())
        rows = change.rows
        flag, extent = (
            (None, None) if isinstance(change, Append) else (change.flag, change.extent)
        )
        if flag and (table_files.flag or flag).lower() != flag.lower():
            raise CommitFailed(
                f"the table's current rows are flagged by {table_files.flag}, not {flag}"
            )
        table_files = replace(table_files, flag=flag or table_files.flag)

        if isinstance(extent, DataFrame):
            extent.write.parquet(self._location(f"{folder}-struck"))
            row_kind = CURRENT_ROWS if isinstance(change, ReplaceCurrent) else ANY_ROWS
            retained_files = replace(
                table_files, struck={**table_files.struck, f"{folder}-struck": row_kind}
            )
            rows = rows.hint("rebalance")
        elif isinstance(change, ReplaceCurrent):
            is_full_table = extent is None
            retained_files, files_to_rewrite = (
                table_files.without_current()
                if is_full_table
                else (table_files.without(extent), table_files)
            )
            rows = rows.union(
                _filter_non_current(self.scan(files_to_rewrite, extent), flag)
            )
        else:
            retained_files = table_files.without(extent or {})
        staged_parts = None if isinstance(change, ReplaceCurrent) else change.parts
        return retained_files.with_parts(
            staged_parts or self._write_parts(rows, folder, flag)
        )

    def _write_parts(
        self, rows: DataFrame, folder: str, flag: str | None
    ) -> dict[str, str]:
        """Write rows, partitioned by ``flag`` if given so later loads needn't rewrite history."""
        location = self._location(folder)
        if flag is None:
            rows.write.parquet(location)
            return {folder: ANY_ROWS}
        rows.withColumn("_current", is_true(flag)).write.partitionBy(
            "_current"
        ).parquet(location)
        return self._sorted_parts(folder)

    def _sorted_parts(self, folder: str) -> dict[str, str]:
        """Map each partition written by an SCD Type 2 load to the kind of rows it holds."""
        row_kinds = {CURRENT_FOLDER: CURRENT_ROWS, SETTLED_FOLDER: SETTLED_ROWS}
        names = files.list_names(self.spark, self._location(folder))
        return {
            f"{folder}/{name}": row_kinds[name] for name in names if name in row_kinds
        }

    def _publish(
        self,
        base: Version,
        written_tables: Mapping[str, TableFiles],
        batch: BatchId | None,
    ) -> Version:
        tables = {**base.tables, **written_tables}
        batches = {**base.batches, **({batch.name: batch.number} if batch else {})}
        manifest = {
            "tables": {name: asdict(t) for name, t in tables.items()},
            "batches": batches,
        }
        manifest["loads"], number = base.loads, base.number + 1
        if not files.write_text_atomically(
            self.spark, self._manifest(number), json.dumps(manifest)
        ):
            raise CommitFailed(
                f"another writer has published version {number} of {self.root}"
            )
        return Version(self, number, tables, batches, base.loads)

    def _manifest(self, number: int) -> str:
        return f"{self.root}/versions/{number:012d}.json"

    def _location(self, part: str) -> str:
        return f"{self.root}/{part}" if _is_managed_part(part) else part


def _new_data_path(table: str) -> str:
    return f"data/{table}-{uuid.uuid4().hex}"


def _is_managed_part(part: str) -> bool:
    """Return True for managed parts, whose paths are root-relative; adopted paths are absolute."""
    return part.startswith("data/")


def _file_name() -> Column:
    """Return a row's file name with its parent directory, as tasks reuse names across partitions."""
    return F.substring_index("_metadata.file_path", "/", -2)


def _place(part: str) -> list[Column]:
    """Return the file and row index columns that identify a row's position.

    Adopted files use their full path, since directory names repeat across nested partitions.
    """
    file_column = (
        _file_name() if _is_managed_part(part) else F.col("_metadata.file_path")
    )
    return [
        column.alias(name)
        for column, name in zip(
            (file_column, F.col("_metadata.row_index")), _ROW_POSITION_COLUMNS
        )
    ]


def _filter_non_current(rows: DataFrame, flag: str) -> DataFrame:
    """Return the rows that are not flagged as current.

    The flag is rewritten so that the optimizer can infer it is never true. Queries for current
    rows then skip these files entirely.
    """
    flag_column = next(name for name in rows.columns if name.lower() == flag.lower())
    return rows.where(~is_true(flag_column)).withColumn(
        flag_column, F.when(F.isnotnull(flag_column), False)
    )


def _require_compatible_schema(
    table: str, existing_schema: StructType, new_schema: StructType
) -> None:
    """Raise if the new schema drops a column or changes its type. Adding columns is allowed."""
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    incompatible_columns = [
        f.name
        for f in existing_schema
        if new_types.get(f.name) != f.dataType.simpleString()
    ]
    if incompatible_columns:
        raise CommitFailed(
            f"the new rows of {table} lack or retype the columns {incompatible_columns}"
        )
