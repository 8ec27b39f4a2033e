"""Audit, repair and maintenance plans for the dimension tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.jobs import upkeep
from dimledger.operators import audit, type3
from dimledger.plans.warehouse import (
    CURRENT,
    CUSTOMER,
    EXTRACTS,
    FEED,
    HISTORY,
    LOAD_DATE,
    QUARANTINE,
    SHIPMENTS,
    TYPE2,
    TYPE3,
    Warehouse,
    union_type4_tables,
)

FIRST_BAD_LOAD = date(2024, 3, 1)
RETENTION_CUTOFF = date(2022, 6, 1)


def scd2_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find customers whose type 2 history violates an invariant."""
    return audit.find_type2_violations(
        Warehouse(spark, tables_dir).read(TYPE2), CUSTOMER
    )


def scd4_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find customers with multiple current rows, duplicate history rows or orphaned history."""
    current, history = map(Warehouse(spark, tables_dir).read, (CURRENT, HISTORY))
    return audit.find_type4_violations(current, history, CUSTOMER)


def dimensions_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find customers whose records are inconsistent across the type 2, 3 and 4 tables."""
    warehouse = Warehouse(spark, tables_dir)
    tables = {
        "scd2": warehouse.read(TYPE2).where(CUSTOMER.current),
        "scd3": type3.as_records(warehouse.read(TYPE3), CUSTOMER),
        "scd4": warehouse.read(CURRENT),
    }
    return audit.reconcile(tables, CUSTOMER, "address").withColumnRenamed(
        "n_values", "n_addresses"
    )


def scd2_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a contiguous timeline for each customer and quarantine the discarded rows."""
    store = Warehouse(spark, tables_dir).store(TYPE2)
    return upkeep.repair(store, TYPE2, CUSTOMER, quarantine=QUARANTINE)


def scd2_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge consecutive unchanged type 2 versions and drop those with empty validity periods."""
    return upkeep.compact(Warehouse(spark, tables_dir).store(TYPE2), TYPE2, CUSTOMER)


def scd2_roll_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll back type 2 loads on or after ``FIRST_BAD_LOAD`` using only the validity dates."""
    store = Warehouse(spark, tables_dir).store(TYPE2)
    return upkeep.roll_back(store, TYPE2, CUSTOMER, FIRST_BAD_LOAD)


def scd4_roll_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll back type 4 updates on or after ``FIRST_BAD_LOAD`` using the history table.

    If the record to restore is ambiguous, the candidates are returned labelled ``quarantine``.
    """
    table_args = Warehouse(spark, tables_dir).store(CURRENT, HISTORY), CURRENT, HISTORY
    result = upkeep.roll_back_type4(
        *table_args, CUSTOMER, FIRST_BAD_LOAD, quarantine=QUARANTINE
    )
    quarantined = result.read(QUARANTINE).withColumn("table_name", F.lit(QUARANTINE))
    return union_type4_tables(result).unionByName(quarantined)


def scd2_splice_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the feed's backdated corrections into stored history by splitting versions."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2)
    feed = warehouse.read(FEED)
    return upkeep.apply_backdated_corrections(
        store, TYPE2, feed, CUSTOMER, before=LOAD_DATE, quarantine=QUARANTINE
    )


def scd2_sync_full_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync the type 2 table with the latest full extract, soft-deleting missing customers."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2)
    extracts = warehouse.read(EXTRACTS)
    return upkeep.sync_with_extract(store, TYPE2, extracts, CUSTOMER, "extract_date")


def scd2_close_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-delete customers with a closure request, preserving their history."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2)
    requests = warehouse.requests("close")
    return upkeep.soft_delete_keys(store, TYPE2, requests, CUSTOMER, "requested_on")


def scd2_inferred_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append inferred members for shipments that arrived before their customer record."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2)
    shipments = warehouse.read(SHIPMENTS)
    inferred_members = upkeep.add_inferred_members(
        store, TYPE2, shipments, CUSTOMER, "shipped_at"
    )
    return inferred_members.withColumnRenamed("n_facts", "n_shipments")


def scd4_history_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive old type 4 history and return both the retained and archived rows."""
    store = Warehouse(spark, tables_dir).store(HISTORY)
    result = upkeep.archive_history(
        store, HISTORY, "archive", CUSTOMER, RETENTION_CUTOFF
    )
    retained = result.read(HISTORY).withColumn("stored_in", F.lit("history"))
    return retained.unionByName(
        result.read("archive").withColumn("stored_in", F.lit("archive"))
    )


def erase_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply erasure requests by rewriting the four customer tables; return the remaining rows."""
    warehouse = Warehouse(spark, tables_dir)
    tables = (TYPE2, TYPE3, CURRENT, HISTORY)
    source = warehouse.store(*tables)
    target = warehouse.store()
    result = upkeep.erase_keys(
        source, target, tables, warehouse.requests("erase"), CUSTOMER.keys
    )

    def read_records(table: str) -> DataFrame:
        df = result.read(table)
        df = type3.as_records(df, CUSTOMER) if table == TYPE3 else df
        return df.select(F.lit(table).alias("table_name"), *CUSTOMER.record_columns)

    return reduce(DataFrame.unionByName, map(read_records, tables))
