"""Point-in-time queries and reports over dimension history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.compare import is_distinct_from
from dimledger.functions.periods import filter_date_range
from dimledger.functions.text import extract_city
from dimledger.jobs.loads import load_type2
from dimledger.jobs.version_keys import add_version_keys, load_facts
from dimledger.model import LoadRules
from dimledger.operators import audit, convert, feed, point_in_time, rollups
from dimledger.operators.joins import lookup_join
from dimledger.plans.warehouse import (
    ACCOUNT,
    ACCOUNTS,
    BATCH,
    CURRENT,
    CUSTOMER,
    FEED,
    HISTORY,
    LOAD_DATE,
    SHIPMENTS,
    TYPE2,
    TYPE3,
    Warehouse,
    city,
)

START_OF_LAST_YEAR = date(2023, 1, 1)
START_OF_THIS_YEAR = date(2024, 1, 1)
FIRST_MONTH = date(2020, 1, 1)
LAST_MONTH = date(2024, 5, 1)


def scd2_as_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a customer snapshot as of the start of last year from the type 2 table."""
    versions = Warehouse(spark, tables_dir).read(TYPE2)
    return point_in_time.type2_as_of(versions, CUSTOMER, START_OF_LAST_YEAR)


def scd4_as_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a customer snapshot as of the start of last year from the type 4 tables."""
    current, history = map(Warehouse(spark, tables_dir).read, (CURRENT, HISTORY))
    return point_in_time.type4_as_of(current, history, CUSTOMER, START_OF_LAST_YEAR)


def scd2_diff_between_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the net changes to customer records during last year."""
    versions = Warehouse(spark, tables_dir).read(TYPE2)
    return point_in_time.diff_between(
        versions, CUSTOMER, START_OF_LAST_YEAR, START_OF_THIS_YEAR
    )


def scd2_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an audit trail with one entry per name or address change."""
    return audit.build_change_log(Warehouse(spark, tables_dir).read(TYPE2), CUSTOMER)


def shipments_as_of_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each shipment to the customer version valid on its ship date."""
    shipments, versions = map(Warehouse(spark, tables_dir).read, (SHIPMENTS, TYPE2))
    periods = point_in_time.effective_periods(versions, CUSTOMER)
    joined = point_in_time.with_version(shipments, periods, CUSTOMER, "shipped_at")
    return joined.select("shipment_id", "customer_id", "version.*")


def shipments_version_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each shipment with the surrogate key of its matching customer version."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store()
    shipments = warehouse.read(SHIPMENTS)
    store.save(TYPE2, convert.with_surrogate_keys(warehouse.read(TYPE2), CUSTOMER))
    return load_facts(store, SHIPMENTS, shipments, TYPE2, CUSTOMER, at="shipped_at")


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill surrogate keys, load the batch and new facts, then join facts to the dimension."""
    warehouse = Warehouse(spark, tables_dir)
    time_column = "shipped_at"
    store = warehouse.store(TYPE2)
    shipments = warehouse.read(SHIPMENTS)
    historical_shipments = filter_date_range(shipments, time_column, None, LOAD_DATE)
    new_shipments = filter_date_range(shipments, time_column, LOAD_DATE, None)

    add_version_keys(store, TYPE2, CUSTOMER)
    load_facts(store, SHIPMENTS, historical_shipments, TYPE2, CUSTOMER, at=time_column)
    batch = warehouse.read(BATCH)
    rules = LoadRules("last", null_keys="skip")
    versions = load_type2(store, TYPE2, batch, CUSTOMER, rules, load_date=LOAD_DATE)
    facts = load_facts(store, SHIPMENTS, new_shipments, TYPE2, CUSTOMER, at=time_column)

    surrogate_key = CUSTOMER.surrogate
    dimension = versions.select(
        surrogate_key, *CUSTOMER.attributes, CUSTOMER.start, CUSTOMER.end
    )
    joined = lookup_join(
        facts.select("shipment_id", surrogate_key), dimension, [surrogate_key]
    )
    return joined.select("shipment_id", *dimension.columns)


def shipments_as_of_scd4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each shipment to the type 4 record valid on its ship date."""
    tables = map(Warehouse(spark, tables_dir).read, (SHIPMENTS, CURRENT, HISTORY))
    joined = point_in_time.with_type4_record(*tables, CUSTOMER, "shipped_at")
    return joined.select("shipment_id", *CUSTOMER.record_columns, "found_in")


def shipments_to_restate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find shipments whose address changes when backdated corrections are applied."""
    shipments, versions, changes = map(
        Warehouse(spark, tables_dir).read, (SHIPMENTS, TYPE2, FEED)
    )
    corrections = feed.find_backdated_corrections(changes, CUSTOMER, LOAD_DATE)
    affected = feed.find_affected_facts(
        shipments, versions, corrections, CUSTOMER, "shipped_at"
    )
    return affected.select(
        "shipment_id",
        "customer_id",
        F.col("version.address").alias("old_address"),
        F.col("correction.address").alias("new_address"),
        "correction.change_id",
    ).where(is_distinct_from("old_address", "new_address"))


def revenue_as_was_as_is(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum monthly shipment value by the customer's city at ship time (as-was) and now (as-is)."""
    shipments, versions = map(Warehouse(spark, tables_dir).read, (SHIPMENTS, TYPE2))
    totals = rollups.as_was_and_as_is(
        shipments, versions, CUSTOMER, city, at="shipped_at", amount="amount_cents"
    )
    return totals.toDF("ship_month", "city", "as_was_cents", "as_is_cents")


def scd2_month_end_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total and newly arrived customers per city at each month end."""
    versions = Warehouse(spark, tables_dir).read(TYPE2)
    counts = rollups.month_end_counts(versions, CUSTOMER, city, FIRST_MONTH, LAST_MONTH)
    return counts.withColumnsRenamed({"category": "city", "n_keys": "n_customers"})


def scd2_combined_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join account terms to the customer's name and address on overlapping validity periods."""
    accounts, customers = map(Warehouse(spark, tables_dir).read, (ACCOUNTS, TYPE2))
    account_dim = replace(ACCOUNT, attributes=("tier", "credit_limit"))
    return point_in_time.combine_timelines(accounts, account_dim, customers, CUSTOMER)


def scd3_city_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count customers by the origin and destination city of their latest move."""
    customers = Warehouse(spark, tables_dir).read(TYPE3)
    from_city, to_city = (
        F.nullif(extract_city(column), F.lit(""))
        for column in ("previous_address", "current_address")
    )
    moves = rollups.transitions(customers, CUSTOMER, from_city, to_city)
    return moves.toDF("from_city", "to_city", "n_customers", "share")
