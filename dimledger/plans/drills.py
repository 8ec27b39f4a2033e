"""Failure recovery and snapshot isolation checks for loads on real data."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimledger.jobs.backlog import PendingLoad, iter_monthly_loads
from dimledger.jobs.loads import load_type2, load_type3, load_type4
from dimledger.model import LoadRules
from dimledger.operators import type4
from dimledger.plans.warehouse import (
    BATCH,
    CURRENT,
    CUSTOMER,
    FEED,
    HISTORY,
    LOAD_DATE,
    TYPE2,
    TYPE3,
    Warehouse,
    union_type4_tables,
)
from dimledger.scratch import materialize
from dimledger.sources.folder_store import FolderStore, TableFiles, Version
from dimledger.sources.store import Changes, Store

PUBLISHED_LOADS = 3


class SimulatedFailure(RuntimeError):
    """Raised by fault injection to interrupt a load."""


class FaultInjectingStore(FolderStore):
    """A store that fails after writing the first table of a batch."""

    def _write_all(self, base: Version, changes: Changes) -> dict[str, TableFiles]:
        first_table = next(iter(changes))
        super()._write_all(base, {first_table: changes[first_table]})
        raise SimulatedFailure(f"stopped after writing {first_table}")


def scd2_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interrupt and restart monthly type 2 loads without losing or duplicating versions."""

    def apply_load(store: Store, load: PendingLoad) -> None:
        load_kwargs = {"load_date": load.load_date, "batch_id": load.batch_id}
        load_type2(store, TYPE2, load.batch, CUSTOMER, load.rules, **load_kwargs)

    return _simulate_failure_and_restart(
        Warehouse(spark, tables_dir), [TYPE2], apply_load
    ).read(TYPE2)


def scd3_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interrupt and restart monthly type 3 loads without applying any address change twice."""

    def apply_load(store: Store, load: PendingLoad) -> None:
        load_type3(
            store, TYPE3, load.batch, CUSTOMER, load.rules, batch_id=load.batch_id
        )

    return _simulate_failure_and_restart(
        Warehouse(spark, tables_dir), [TYPE3], apply_load
    ).read(TYPE3)


def scd4_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart monthly type 4 loads after a simulated failure between the two table writes."""

    def apply_load(store: Store, load: PendingLoad) -> None:
        load_kwargs = {"load_date": load.load_date, "batch_id": load.batch_id}
        load_type4(
            store, CURRENT, HISTORY, load.batch, CUSTOMER, load.rules, **load_kwargs
        )

    warehouse = Warehouse(spark, tables_dir)
    return union_type4_tables(
        _simulate_failure_and_restart(warehouse, [CURRENT, HISTORY], apply_load)
    )


def _simulate_failure_and_restart(
    warehouse: Warehouse,
    tables: list[str],
    apply_load: Callable[[Store, PendingLoad], None],
) -> Version:
    """Load the feed in monthly batches, inject a failure into the last, then replay them all."""
    store = warehouse.store(*tables)
    loads = list(iter_monthly_loads(warehouse.read(FEED), FEED))
    with suppress(SimulatedFailure):
        for load in loads:
            apply_load(
                (
                    FaultInjectingStore(store.spark, store.root)
                    if load is loads[-1]
                    else store
                ),
                load,
            )
    restarted_store = FolderStore(store.spark, store.root)
    for load in loads:
        apply_load(restarted_store, load)
    return restarted_store.snapshot()


def publish_while_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the batch as several type 4 loads while a concurrent reader scans both tables.

    Returns one row per version with the row counts observed while the next load ran.
    ``is_whole`` indicates a consistent snapshot: both tables match their expected state after the
    same number of loads, computed independently of the store.
    """
    warehouse = Warehouse(spark, tables_dir)
    rules = LoadRules("last")
    writer = warehouse.store(CURRENT, HISTORY)
    reader = FolderStore(spark, writer.root)
    batches = _split_batch(warehouse.read(BATCH), "row_no", PUBLISHED_LOADS)

    def publish(batch: DataFrame) -> None:
        load_type4(
            writer, CURRENT, HISTORY, batch, CUSTOMER, rules, load_date=LOAD_DATE
        )

    def read_fingerprint(version: Version) -> Row:
        return _compute_fingerprint(version.read(CURRENT), version.read(HISTORY))

    observed = {}
    with ThreadPoolExecutor(1) as executor:
        for batch in batches:
            version = reader.snapshot()
            future = executor.submit(inheritable_thread_target(spark)(publish), batch)
            observed[version.number] = read_fingerprint(version)
            future.result()
    expected = list(_compute_expected_fingerprints(warehouse, batches, rules))
    report = []
    for version_no in reader.versions():
        actual = observed.get(version_no) or read_fingerprint(
            reader.snapshot(version_no)
        )
        report.append(
            (version_no, actual.current_rows, actual.history_rows, actual in expected)
        )
    schema = (
        "version bigint, current_rows bigint, history_rows bigint, is_whole boolean"
    )
    return spark.createDataFrame(report, schema)


def _split_batch(batch: DataFrame, order_col: str, num_splits: int) -> list[DataFrame]:
    first, last = batch.agg(
        F.zeroifnull(F.min(order_col)), F.zeroifnull(F.max(order_col))
    ).first()
    bounds = [
        first + (last - first + 1) * i // num_splits for i in range(num_splits + 1)
    ]
    return [
        batch.where(F.col(order_col).between(lo, hi - 1))
        for lo, hi in zip(bounds, bounds[1:])
    ]


def _compute_expected_fingerprints(
    warehouse: Warehouse, batches: list[DataFrame], rules: LoadRules
) -> Iterator[Row]:
    """Yield the fingerprint of the type 4 tables before the first load and after each load."""
    current = warehouse.read(CURRENT)
    history = warehouse.read(HISTORY)
    yield _compute_fingerprint(current, history)
    for batch in batches:
        result = type4.merge(current, history, batch, CUSTOMER, rules, LOAD_DATE)
        current = materialize(result.current)
        history = history.union(materialize(result.archived))
        yield _compute_fingerprint(current, history)


def _compute_fingerprint(current: DataFrame, history: DataFrame) -> Row:
    table_name = F.col("table_name")
    combined = history.withColumn("table_name", F.lit("history")).unionByName(
        current.withColumn("table_name", F.lit("current")), allowMissingColumns=True
    )
    return combined.agg(
        F.count_if(table_name == "current").alias("current_rows"),
        F.count_if(table_name == "history").alias("history_rows"),
        F.sum(F.xxhash64(*combined.columns).cast("decimal(20,0)")).alias("checksum"),
    ).first()
