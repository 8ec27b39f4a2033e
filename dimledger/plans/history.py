"""Build history from change feeds and full extracts, and convert it between SCD types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimledger.operators import bitemporal, convert, extracts, feed
from dimledger.plans.warehouse import (
    CURRENT,
    CUSTOMER,
    EXTRACTS,
    FEED,
    HISTORY,
    QUARANTINE,
    TYPE2,
    TYPE3,
    Warehouse,
    union_type4_tables,
)
from dimledger.sources.store import Append, Replace


def scd2_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a new type 2 table from the change feed, versioned by effective date."""
    warehouse = Warehouse(spark, tables_dir)
    return warehouse.store().save(
        TYPE2, feed.build_type2(warehouse.read(FEED), CUSTOMER)
    )


def scd2_bitemporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build bitemporal history for as-of queries on both valid time and system time."""
    return bitemporal.build_bitemporal_history(
        Warehouse(spark, tables_dir).read(FEED), CUSTOMER
    )


def extract_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive change batches by diffing consecutive full extracts."""
    return extracts.diff_extracts(
        Warehouse(spark, tables_dir).read(EXTRACTS), CUSTOMER, "extract_date"
    )


def scd2_from_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a new type 2 table from full extracts, handling deleted and re-added customers."""
    warehouse = Warehouse(spark, tables_dir)
    versions = extracts.build_type2(warehouse.read(EXTRACTS), CUSTOMER, "extract_date")
    return warehouse.store().save(TYPE2, versions)


def scd2_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the type 2 table with surrogate keys and version numbers for facts to reference."""
    warehouse = Warehouse(spark, tables_dir)
    keyed_versions = convert.with_surrogate_keys(warehouse.read(TYPE2), CUSTOMER)
    return warehouse.store().save(TYPE2, keyed_versions)


def scd2_to_scd3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert type 2 history to a type 3 table with current and previous addresses."""
    warehouse = Warehouse(spark, tables_dir)
    return warehouse.store().save(
        TYPE3, convert.type2_to_type3(warehouse.read(TYPE2), CUSTOMER)
    )


def scd2_to_scd4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the type 2 table into current and history tables, quarantining any remaining rows."""
    warehouse = Warehouse(spark, tables_dir)
    split = convert.type2_to_type4(warehouse.read(TYPE2), CUSTOMER)
    changes = {
        CURRENT: Replace(split.current),
        HISTORY: Replace(split.history),
        QUARANTINE: Append(split.left_over),
    }
    return union_type4_tables(warehouse.store().write(changes))


def scd4_to_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine the type 4 tables into one type 2 table with validity dates."""
    warehouse = Warehouse(spark, tables_dir)
    versions = convert.type4_to_type2(
        warehouse.read(CURRENT), warehouse.read(HISTORY), CUSTOMER
    )
    return warehouse.store().save(TYPE2, versions)


def scd2_to_scd6(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the customer's original, previous and current address to each type 2 version."""
    return convert.type2_to_type6(Warehouse(spark, tables_dir).read(TYPE2), CUSTOMER)
