"""TOML job configuration that defines where a dimension is stored and how it is loaded."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dimledger.functions.text import without_cosmetics
from dimledger.jobs import loads, upkeep
from dimledger.model import Dimension, LoadRules
from dimledger.operators import audit
from dimledger.operators.batch import resolve_load_date
from dimledger.sources import csv
from dimledger.sources.database import Database
from dimledger.sources.database_store import DatabaseStore
from dimledger.sources.folder_store import FolderStore
from dimledger.sources.store import Append, Changes, LoadMarker, Snapshot, Store

# Normalizers that a job file can select by name for ``LoadRules.compare_as``.
TEXT_NORMALIZERS = {"without_cosmetics": without_cosmetics}


@dataclass(frozen=True)
class JobFile:
    """A parsed job file, with methods to run jobs on its dimension.

    :param type: the SCD type, from 1 to 4.
    :param layout: the column layout of the source CSV files; None if batches are Parquet tables.
    :param history: the name of the type 4 history table.
    """

    store: Store
    type: int
    table: str
    dimension: Dimension
    rules: LoadRules
    layout: csv.CsvLayout | None
    history: str | None = None
    quarantine: str = "quarantine"

    def __post_init__(self) -> None:
        if self.type not in (1, 2, 3, 4) or (self.type == 4) != bool(self.history):
            raise ValueError("type must be 1, 2, 3, or 4 together with a history table")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> JobFile:
        """Parse a job file. If no ``store`` folder is set, use the session's database config."""
        config = _list_to_tuple(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        store = _open_store(spark, config.pop("store", None))
        options = config.pop("rules", {})
        if "compare_as" in options:
            options["compare_as"] = TEXT_NORMALIZERS[options["compare_as"]]
        dimension = Dimension(**config.pop("dimension"))
        rules = LoadRules(**options)
        layout = csv.CsvLayout(**config.pop("csv")) if "csv" in config else None
        rules = replace(rules, sequence=csv.LINE_ORDER) if layout else rules
        return cls(store, dimension=dimension, rules=rules, layout=layout, **config)

    def load(
        self, batch: str, load_date: date | None = None, batch_id: str | None = None
    ) -> None:
        """Load the Parquet table or folder of CSV files at the path ``batch``."""
        spark = self.store.spark
        load_date = resolve_load_date(spark, load_date)

        def plan_changes(snapshot: Snapshot) -> Changes:
            if self.layout is None:
                return self._changes(snapshot, spark.read.parquet(batch), load_date)
            parsed = csv.read_delivery(csv.scan_folder(spark.read, batch), self.layout)
            changes = self._changes(snapshot, parsed.records, load_date)
            return {**changes, self.quarantine: Append(parsed.rejects)}

        self.store.update(plan_changes, batch_id, dating=LoadMarker(load_date))

    def audit(self) -> DataFrame:
        """Return one row per key and violated invariant."""
        self._require_type(2, 4)
        snapshot = self.store.snapshot()
        if self.type == 2:
            return audit.find_type2_violations(
                snapshot.read(self.table), self.dimension
            )
        tables = snapshot.read(self.table), snapshot.read(self.history)
        return audit.find_type4_violations(*tables, self.dimension)

    def repair(self) -> None:
        """Repair the type 2 table, quarantining removed rows in ``<table>_set_aside``."""
        self._require_type(2)
        upkeep.repair(
            self.store, self.table, self.dimension, quarantine=f"{self.table}_set_aside"
        )

    def compact(self) -> None:
        self._require_type(2)
        upkeep.compact(self.store, self.table, self.dimension)

    def roll_back(self, first_bad_day: date) -> None:
        """Roll back loads, quarantining type 4 key conflicts in ``<history>_set_aside``."""
        self._require_type(2, 4)
        if self.type == 2:
            upkeep.roll_back(self.store, self.table, self.dimension, first_bad_day)
        else:
            args = self.store, self.table, self.history, self.dimension
            upkeep.roll_back_type4(
                *args, first_bad_day, quarantine=f"{self.history}_set_aside"
            )

    def _require_type(self, *allowed_types: int) -> None:
        if self.type not in allowed_types:
            raise ValueError(f"this can't be done to a table of type {self.type}")

    def _changes(
        self, snapshot: Snapshot, batch: DataFrame, load_date: date | None
    ) -> Changes:
        args = batch, self.dimension, self.rules
        match self.type:
            case 1:
                return loads.type1_changes(snapshot, self.table, *args)
            case 2:
                return loads.type2_changes(snapshot, self.table, *args, load_date)
            case 3:
                return loads.type3_changes(snapshot, self.table, *args)
            case _:
                return loads.type4_changes(
                    snapshot, self.table, self.history, *args, load_date
                )


def _open_store(spark: SparkSession, folder: str | None) -> Store:
    return (
        FolderStore(spark, folder)
        if folder
        else DatabaseStore(Database.from_session(spark))
    )


def _list_to_tuple(value):
    if isinstance(value, dict):
        return {name: _list_to_tuple(item) for name, item in value.items()}
    return tuple(value) if isinstance(value, list) else value
