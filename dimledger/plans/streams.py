"""Streaming jobs, each run against a replay of its source table with a mid-stream restart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.periods import to_epoch_day
from dimledger.plans.warehouse import (
    CSV_LINES,
    CURRENT,
    CUSTOMER,
    CUSTOMER_CSV,
    FEED,
    HISTORY,
    LOAD_DATE,
    QUARANTINE,
    SHIPMENTS,
    TYPE2,
    TYPE3,
    Warehouse,
    union_type4_tables,
    city,
)
from dimledger.scratch import create_scratch_folder
from dimledger.streaming import dimensions, facts, feed
from dimledger.streaming.replay import Replay, run_with_restart


def stream_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain SCD type 2 history at timestamp granularity from the change stream."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store()
    changes = _replay_feed(warehouse)
    job = partial(dimensions.maintain_type2, changes.stream(), store, TYPE2, CUSTOMER)
    run_with_restart(job, changes)
    return store.read(TYPE2)


def stream_scd3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the SCD type 3 table from changes that may arrive out of order."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE3)
    changes = _replay_feed(warehouse)
    job = partial(dimensions.maintain_type3, changes.stream(), store, TYPE3, CUSTOMER)
    run_with_restart(job, changes)
    return store.read(TYPE3)


def stream_scd4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the SCD type 4 current and history tables from the change stream."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(CURRENT, HISTORY)
    changes = _replay_feed(warehouse)
    job = partial(
        dimensions.maintain_type4, changes.stream(), store, CURRENT, HISTORY, CUSTOMER
    )
    run_with_restart(job, changes)
    return union_type4_tables(store.snapshot())


def stream_csv_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply each CSV file that lands in a folder to the SCD type 2 table exactly once."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2)
    files = Replay.of_csv_lines(warehouse.read(CSV_LINES))
    job = partial(
        dimensions.load_csv_folder, files.folder, CUSTOMER_CSV, store, TYPE2, CUSTOMER
    )
    run_with_restart(partial(job, quarantine=QUARANTINE, load_date=LOAD_DATE), files)
    return store.read(TYPE2)


def stream_feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the change stream as deduplicated daily batches, including quarantined rows."""
    changes = _replay_feed(Warehouse(spark, tables_dir))
    folder = create_scratch_folder(spark, "landed")
    run_with_restart(partial(feed.land, changes.stream(), folder, CUSTOMER), changes)
    schema = feed.build_landing_rows(changes.rows, CUSTOMER).schema
    landed_df = spark.read.schema(schema).parquet(folder)
    return landed_df.select(
        "change_id",
        "customerid",
        "name",
        "address",
        "changed_at",
        "batch_date",
        "status",
    )


def stream_feed_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track the change stream's volume, null keys and latency per hour and source system."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store()
    changes = _replay_feed(warehouse)
    table = "feed_figures"
    job = partial(
        feed.monitor, changes.stream(), store, table, CUSTOMER, sender="channel"
    )
    run_with_restart(job, changes)
    return store.read(table)


def stream_edit_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each customer's edits into bursts and return the final record of each burst."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store()
    changes = _replay_feed(warehouse)
    table = "edit_bursts"
    job = partial(feed.collapse_bursts, changes.stream(), store, table, CUSTOMER)
    run_with_restart(job, changes)
    return store.read(table).drop("last_change")


def stream_shipments_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily totals of streamed shipments by the customer's city as of the ship date."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store()
    shipments = _replay_shipments(warehouse)
    table = "daily_shipments"
    job = partial(
        facts.keep_daily_totals, shipments.stream(), warehouse.read(TYPE2), store, table
    )
    job = partial(job, CUSTOMER, city, at="shipped_at", amount="amount_cents")
    run_with_restart(job, shipments)
    return store.read(table).toDF("ship_date", "city", "n_shipments", "total_cents")


def stream_shipments_latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find shipments made within a day after a customer change, using a stream-stream join."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store()
    table = "recently_edited"
    shipments = _replay_shipments(warehouse)
    changes = _replay_feed(warehouse)
    job = partial(
        facts.match_recent_changes, shipments.stream(), changes.stream(), store, table
    )
    job = partial(job, CUSTOMER, fact_id="shipment_id", at="shipped_at")
    run_with_restart(job, shipments, changes)
    matched_df = store.read(table)
    return matched_df.select(
        "shipment_id", "customer_id", "change_id", "changed_at", "address"
    )


def _replay_feed(warehouse: Warehouse) -> Replay:
    return Replay.of_table(warehouse.read(FEED), to_epoch_day("received_at"))


def _replay_shipments(warehouse: Warehouse) -> Replay:
    """Replay shipments in booking order. A booking may lag its ship date by weeks."""
    return Replay.of_table(warehouse.read(SHIPMENTS), F.col("shipment_id"))
