"""Table names, dimension definitions and the next load date for the customer warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.text import extract_city
from dimledger.model import Dimension
from dimledger.scratch import create_scratch_folder
from dimledger.sources import csv
from dimledger.sources.folder_store import FolderStore
from dimledger.sources.store import Snapshot

LOAD_DATE = date(2024, 6, 1)

# Target tables.
TYPE2 = "customer_scd2"
TYPE3 = "customer_scd3"
CURRENT = "customer_scd4_current"
HISTORY = "customer_scd4_history"
ACCOUNTS = "account_scd2"
QUARANTINE = "quarantine"

# Source and fact tables.
BATCH = "customer_batch"
CSV_LINES = "customer_csv_lines"
FEED = "customer_feed"
EXTRACTS = "customer_extracts"
REQUESTS = "customer_requests"
ACCOUNT_BATCH = "account_batch"
SHIPMENTS = "shipments"

CUSTOMER = Dimension(
    keys=("customer_id",),
    attributes=("name", "address"),
    batch_names={"customer_id": "customerid"},
    shifted={"address": ("current_address", "previous_address")},
)
ACCOUNT = Dimension(
    keys=("customer_id", "account_code"),
    attributes=("tier", "credit_limit", "paperless", "renewal_on"),
    batch_names={"customer_id": "customerid"},
)
CUSTOMER_CSV = csv.CsvLayout(
    columns={"CustomerID": "bigint", "Name": "string", "Address": "string"},
    keys=("CustomerID",),
)


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables, accessed by table name."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._location(table))

    def requests(self, request_type: str) -> DataFrame:
        return self.read(REQUESTS).where(F.col("kind") == request_type)

    def store(self, *tables: str) -> FolderStore:
        """Create a store seeded with the given tables, without copying their data."""
        store = FolderStore(self.spark, create_scratch_folder(self.spark, "store"))
        if tables:
            store.adopt({table: self._location(table) for table in tables})
        return store

    def csv_folder(self) -> str:
        """Restore the source CSV files from archived lines to a new folder and return its path."""
        folder = create_scratch_folder(self.spark, "csv")
        csv.write_folder(self.read(CSV_LINES), folder)
        return folder

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def city(customer: Column) -> Column:
    return extract_city(customer["address"])


def union_type4_tables(
    snapshot: Snapshot, current_table: str = CURRENT, history_table: str = HISTORY
) -> DataFrame:
    """Union the current and history tables, recording each row's source in ``table_name``."""
    current_df = snapshot.read(current_table).select(
        F.lit("current").alias("table_name"), "*"
    )
    history_df = snapshot.read(history_table).select(
        F.lit("history").alias("table_name"), "*"
    )
    return history_df.unionByName(current_df, allowMissingColumns=True)
