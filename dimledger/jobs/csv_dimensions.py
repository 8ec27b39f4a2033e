"""Load multiple SCD type 2 dimensions from untyped CSV files in a single run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from dimledger.jobs.loads import type2_changes
from dimledger.model import Dimension, LoadRules
from dimledger.operators.batch import resolve_load_date
from dimledger.sources import csv
from dimledger.sources.store import Append, Changes, LoadMarker, Snapshot, Store

_SCD_METADATA_COLUMNS = (
    Dimension.start,
    Dimension.end,
    Dimension.current,
    Dimension.surrogate,
    Dimension.number,
)


@dataclass(frozen=True)
class CsvDelivery:
    """A CSV folder and its target table. All columns except keys and SCD metadata are tracked.

    :param batch_names: maps target column names to source column names where they differ.
    """

    folder: str
    table: str
    keys: tuple[str, ...]
    batch_names: Mapping[str, str] = field(default_factory=dict)


def load_csv_dimensions(
    store: Store,
    deliveries: Sequence[CsvDelivery],
    rules: LoadRules = LoadRules(),
    *,
    line_breaks: bool = False,
    load_date: date | None = None,
    batch_id: str | None = None,
) -> Snapshot:
    """Load all deliveries in a single commit with the same load date (today by default).

    Fields are cast to the target column types. Invalid records are appended to the
    ``<table>_quarantine`` table.

    :param line_breaks: whether quoted fields may span multiple lines.
    """
    if len({delivery.table for delivery in deliveries}) < len(deliveries):
        raise ValueError("give each table one delivery")
    as_of = resolve_load_date(store.spark, load_date)
    csv_rules = replace(rules, sequence=csv.LINE_ORDER)

    def plan_changes(snapshot: Snapshot) -> Changes:
        changes = {}
        for delivery in deliveries:
            table = delivery.table
            schema_df = snapshot.shape(delivery.table)
            tracked_columns = tuple(
                schema_df.drop(*delivery.keys, *_SCD_METADATA_COLUMNS).columns
            )
            dimension = Dimension(delivery.keys, tracked_columns, delivery.batch_names)
            layout = csv.CsvLayout.of_table(schema_df, dimension, line_breaks)
            parsed = csv.read_delivery(
                csv.scan_folder(store.spark.read, delivery.folder), layout
            )
            changes |= type2_changes(
                snapshot, table, parsed.records, dimension, csv_rules, as_of
            )
            changes[f"{table}_quarantine"] = Append(parsed.rejects)
        return changes

    return store.update(plan_changes, batch_id, dating=LoadMarker(as_of))
