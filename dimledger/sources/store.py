"""The interface between jobs and table storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from dimledger.scratch import materialize, scratch_scope

# Identifies a slice of a table: either file names mapped to sizes, or a DataFrame of keys or
# row positions. None means the whole table.
SliceBounds = Mapping[str, int] | DataFrame | None


@dataclass(frozen=True)
class TableSlice:
    """A subset of a table's rows that can be replaced without rewriting the rest.

    :param exact: whether the slice is known to contain only the requested rows.
    """

    rows: DataFrame
    extent: SliceBounds = None
    exact: bool = False


@dataclass(frozen=True)
class Replace:
    """Overwrite the whole table, or the slice identified by ``extent``, with ``rows``.

    :param flag: the current-row flag of an SCD Type 2 table, used to store those rows separately.
    :param parts: the locations where :meth:`Snapshot.write_ahead` staged the rows.
    """

    rows: DataFrame
    extent: SliceBounds = None
    flag: str | None = None
    parts: Mapping[str, str] | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` without rewriting existing data.

    :param parts: the locations where :meth:`Snapshot.write_ahead` staged the rows.
    """

    rows: DataFrame
    parts: Mapping[str, str] | None = None


@dataclass(frozen=True)
class ReplaceCurrent:
    """Overwrite the rows whose ``flag`` is true with ``rows``, without rewriting the rest.

    :param extent: the bounds of a slice selected with that flag as its condition.
    """

    rows: DataFrame
    flag: str
    extent: SliceBounds = None


Change = Replace | Append | ReplaceCurrent
Changes = Mapping[str, Change]


@dataclass(frozen=True)
class BatchId:
    """An idempotency key that ensures a batch is applied only once, even if resubmitted.

    A stream numbers its batches under one name, and only the highest number is stored.
    """

    name: str
    number: int = 0


@dataclass(frozen=True)
class LoadMarker:
    """Tags a commit with its load date, so that a rollback can tell whether to revert it."""

    day: date


@dataclass(frozen=True)
class RollbackMarker:
    """Tags a commit as a rollback of a table's loads on or after ``day``.

    A batch is no longer considered applied once every table it replaced rows in is rolled back.
    """

    day: date
    table: str


CommitMarker = LoadMarker | RollbackMarker | None


def get_replaced_tables(changes: Changes) -> list[str]:
    return [
        table for table, change in changes.items() if not isinstance(change, Append)
    ]


class Snapshot(ABC):
    """A point-in-time view of a store's tables."""

    @abstractmethod
    def has(self, table: str) -> bool: ...

    @abstractmethod
    def read(self, table: str) -> DataFrame: ...

    @abstractmethod
    def has_applied(self, batch: BatchId) -> bool: ...

    @abstractmethod
    def shape(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""

    @abstractmethod
    def excerpt(
        self,
        table: str,
        keys_df: DataFrame,
        keys: Sequence[str],
        condition: Column | None = None,
    ) -> TableSlice:
        """Return a slice with at least the rows whose key is in ``keys_df``, and possibly all rows.

        :param condition: further filters the required rows. It may use columns from both sides.
        """

    def write_ahead(self, table: str, change: Append | Replace) -> Append | Replace:
        """Return the change with its rows materialized, so a plan can reuse them.

        The table is not modified until the returned change is committed.
        """
        return replace(change, rows=materialize(change.rows))

    def for_small_changes(self) -> Snapshot:
        """Return this snapshot configured for frequent small commits, at the cost of slower reads."""
        return self

    def before_loads(self, table: str, day: date) -> Snapshot:
        """Return the snapshot before the table's loads from ``day`` on, or this one if unavailable."""
        return self


class Store(ABC):
    """A set of tables that are committed together atomically. Supports one writer at a time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""

    @abstractmethod
    def _commit(
        self,
        base: Snapshot,
        changes: Changes,
        batch: BatchId | None,
        dating: CommitMarker,
    ) -> Snapshot: ...

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def update(
        self,
        plan: Callable[[Snapshot], Changes],
        batch: BatchId | str | None = None,
        *,
        dating: CommitMarker = None,
        base: Snapshot | None = None,
    ) -> Snapshot:
        """Compute changes from the current snapshot, commit them and return the new snapshot.

        The changes may read the tables that they replace. If ``batch`` has already been applied,
        nothing is computed or written.

        :param base: the snapshot to start from, if the caller has already read it.
        """
        batch = BatchId(batch) if isinstance(batch, str) else batch
        base = base or self.snapshot()
        if batch and base.has_applied(batch):
            return base
        with scratch_scope(self.spark):
            return self._commit(base, plan(base), batch, dating)

    def write(self, changes: Changes, batch: BatchId | str | None = None) -> Snapshot:
        """Commit changes that don't depend on the current snapshot."""
        return self.update(lambda _: changes, batch)

    def rewrite(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite a table with the result of applying ``transform`` to it, and read it back."""
        return self.update(
            lambda snapshot: {table: Replace(transform(snapshot.read(table)))}
        ).read(table)

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table, and read it back."""
        return self.write({table: Replace(rows)}).read(table)
