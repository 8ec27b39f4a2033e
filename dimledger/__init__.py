"""Slowly changing dimensions on Spark."""

from dimledger.errors import BatchRefused, CommitFailed, MissingColumns
from dimledger.jobs.csv_dimensions import CsvDelivery, load_csv_dimensions
from dimledger.jobs.daily import DailyTables, daily_load
from dimledger.jobs.loads import (
    load_type1,
    load_type2,
    load_type2_from_csv,
    load_type3,
    load_type4,
)
from dimledger.jobs.version_keys import add_version_keys, load_facts
from dimledger.model import Dimension, Feed, LoadRules
from dimledger.sources.csv import CsvLayout
from dimledger.sources.database import Database
from dimledger.sources.folder_store import FolderStore

__all__ = [
    "BatchRefused",
    "CommitFailed",
    "CsvDelivery",
    "CsvLayout",
    "DailyTables",
    "Database",
    "Dimension",
    "Feed",
    "FolderStore",
    "LoadRules",
    "MissingColumns",
    "add_version_keys",
    "daily_load",
    "load_csv_dimensions",
    "load_facts",
    "load_type1",
    "load_type2",
    "load_type2_from_csv",
    "load_type3",
    "load_type4",
]
