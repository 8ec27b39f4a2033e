"""Entity resolution for customers stored under multiple keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimledger.learning.duplicate_matcher import propose_merges
from dimledger.operators import identity
from dimledger.plans.warehouse import CURRENT, CUSTOMER, SHIPMENTS, TYPE2, Warehouse


def merge_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mapping from each merged customer key to its final surviving key."""
    warehouse = Warehouse(spark, tables_dir)
    return warehouse.store().save("customer_survivors", _resolve_survivors(warehouse))


def shipments_by_survivor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate shipment counts and amounts by surviving customer key."""
    warehouse = Warehouse(spark, tables_dir)
    shipments = warehouse.read(SHIPMENTS)
    survivors = _resolve_survivors(warehouse)
    totals = identity.totals_by_survivor(
        shipments, survivors, "customer_id", "amount_cents"
    )
    return totals.withColumnsRenamed({"n_facts": "n_shipments", "total": "total_cents"})


def duplicate_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the keys that share a name and an address anywhere in their history."""
    versions = Warehouse(spark, tables_dir).read(TYPE2)
    return identity.find_duplicate_groups(versions, "customer_id", CUSTOMER.attributes)


def approx_similar_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-match current records to find pairs that differ by only one or two typos."""
    current = Warehouse(spark, tables_dir).read(CURRENT)
    return identity.find_similar_records(current, "customer_id", CUSTOMER.attributes)


def learn_duplicate_matcher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose and score new merge candidates using a model trained on existing merge requests."""
    warehouse = Warehouse(spark, tables_dir)
    customers = warehouse.read(TYPE2).withColumnRenamed("customer_id", "id")
    survivors = _resolve_survivors(warehouse).withColumnRenamed("customer_id", "id")
    return propose_merges(customers, survivors).withColumnRenamed("id", "customer_id")


def _resolve_survivors(warehouse: Warehouse) -> DataFrame:
    order_by = ("requested_on", "request_id")
    return identity.resolve_merges(
        warehouse.requests("merge"), "customer_id", "target_id", order_by
    )
