"""What a dimension looks like and by which rules a batch is loaded into it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Literal, get_args

from pyspark.sql import Column

OnDuplicate = Literal["error", "unchecked", "last", "chain", "fanout", "rowwise"]
UntouchedPolicy = Literal["keep", "drop", "close"]
NullKeyPolicy = Literal["insert", "skip", "error"]


@dataclass(frozen=True)
class Dimension:
    """The roles of a dimension's columns, under their stored names.

    :param keys: the business key. A key with a null in any part matches nothing.
    :param attributes: the values that a batch delivers for a key.
    :param batch_names: the delivered name of each column that batches call differently.
    :param overwritten: type 2 only. Attributes that are corrected throughout a key's history
        instead of starting a version.
    :param shifted: type 3 only. For each attribute that keeps its previous value, the names of
        its current and its previous column. Other attributes stay as first loaded.
    :param start: type 2, first day of a version.
    :param end: type 2, first day on which a version no longer holds; null while it is open.
    :param current: type 2, the flag that loads match on.
    :param replaced_on: type 4, the day on which a history row left the current table.
    :param surrogate: type 2. If the table has this column, every new version gets a key in it.
    :param number: type 2, a version's place among those of its key, where a table has it.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    batch_names: Mapping[str, str] = field(default_factory=dict)
    overwritten: tuple[str, ...] = ()
    shifted: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    start: str = "start_date"
    end: str = "end_date"
    current: str = "is_current"
    replaced_on: str = "modify_on"
    surrogate: str = "version_key"
    number: str = "version_no"

    def __post_init__(self) -> None:
        if not self.keys or not self.versioned:
            raise ValueError(
                "a dimension needs a key and an attribute that is not overwritten"
            )
        unknown = {*self.overwritten, *self.shifted} - set(self.attributes)
        unknown |= set(self.batch_names) - set(self.record_columns)
        if unknown:
            raise ValueError(f"not columns of the dimension: {sorted(unknown)}")

    @property
    def versioned(self) -> tuple[str, ...]:
        """The attributes whose change starts a type 2 version."""
        return tuple(name for name in self.attributes if name not in self.overwritten)

    @property
    def record_columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.attributes)

    @property
    def version_columns(self) -> tuple[str, ...]:
        return (*self.record_columns, self.start, self.end, self.current)

    @property
    def delivered_keys(self) -> tuple[str, ...]:
        return tuple(self.delivered(key) for key in self.keys)

    def delivered(self, column: str) -> str:
        """The name that batches use for a stored column."""
        return self.batch_names.get(column, column)


@dataclass(frozen=True)
class LoadRules:
    """How a load treats repeated, null, unchanged and missing keys.

    :param on_duplicate: what a key that comes several times, or is stored several times, does.

        * ``error``: the batch is refused.
        * ``unchecked``: the caller vouches that no key comes twice, which saves a shuffle.
        * ``last``: only the key's last record counts.
        * ``chain``: the records apply one after another, each on the result of the one before.
        * ``fanout``: every record meets every stored row of its key, as in a plain join.
        * ``rowwise``: the result of matching the batch once and then running one keyed UPDATE
          per match and one INSERT per unmatched record.

        The last two can leave a key with several current rows. They exist to continue tables
        that have always been loaded in one of those ways.
    :param sequence: the batch columns that put a key's records in order, without ties.
    :param untouched: what happens to current rows whose key the batch doesn't name. ``close``
        is for type 2 loads from a full extract.
    :param null_keys: whether records without a full key are inserted, skipped or refused.
    :param skip_unchanged: ignore records that repeat the stored values.
    :param compare_as: maps a text to the form in which ``skip_unchanged`` compares it.
    :param add_columns: let the table gain attributes that only the batch has so far.
    """

    on_duplicate: OnDuplicate = "error"
    sequence: tuple[str, ...] = ("row_no",)
    untouched: UntouchedPolicy = "keep"
    null_keys: NullKeyPolicy = "insert"
    skip_unchanged: bool = False
    compare_as: Callable[[Column], Column] | None = None
    add_columns: bool = False

    def __post_init__(self) -> None:
        for name, kind in (
            ("on_duplicate", OnDuplicate),
            ("untouched", UntouchedPolicy),
            ("null_keys", NullKeyPolicy),
        ):
            if getattr(self, name) not in get_args(kind):
                raise ValueError(f"{name} must be one of {get_args(kind)}")
        if self.skip_unchanged and self.multiplies:
            raise ValueError(
                f"on_duplicate={self.on_duplicate!r} never compares values"
            )
        if self.compare_as and not (self.skip_unchanged and self.one_record_per_key):
            raise ValueError("compare_as needs skip_unchanged and one record per key")
        if self.is_ordered and not self.sequence:
            raise ValueError(
                f"on_duplicate={self.on_duplicate!r} needs sequence columns"
            )

    @property
    def is_ordered(self) -> bool:
        return self.on_duplicate in ("last", "chain", "rowwise")

    @property
    def one_record_per_key(self) -> bool:
        return self.on_duplicate in ("error", "unchecked", "last")

    @property
    def multiplies(self) -> bool:
        return self.on_duplicate in ("fanout", "rowwise")


@dataclass(frozen=True)
class Feed:
    """The bookkeeping columns of a change feed.

    :param change_id: identifies a change. Rows that share it are redelivered copies.
    :param changed_at: when the change took effect.
    :param received_at: when it first arrived; never null.
    """

    change_id: str = "change_id"
    changed_at: str = "changed_at"
    received_at: str = "received_at"

    @property
    def effect_order(self) -> tuple[str, str]:
        return self.changed_at, self.change_id

    @property
    def arrival_order(self) -> tuple[str, str]:
        return self.received_at, self.change_id
