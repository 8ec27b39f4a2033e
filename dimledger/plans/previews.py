"""Dry-run previews of the daily batch load, for approval or for a downstream system to apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.errors import BatchRefused
from dimledger.jobs.loads import load_type2
from dimledger.model import LoadRules
from dimledger.operators import dry_run, type2, type3, type4
from dimledger.operators.batch import find_problems
from dimledger.plans.loads import FANOUT, LAST_WINS, REWRITE
from dimledger.plans.warehouse import (
    BATCH,
    CURRENT,
    CUSTOMER,
    HISTORY,
    LOAD_DATE,
    TYPE2,
    TYPE3,
    Warehouse,
)

STRICT = LoadRules("error", null_keys="error")


def batch_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt a strict type 2 load and return its validation errors, or no rows on success."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2)
    batch = warehouse.read(BATCH)
    try:
        versions = load_type2(
            store, TYPE2, batch, CUSTOMER, STRICT, load_date=LOAD_DATE
        )
    except BatchRefused as exc:
        return exc.findings
    return find_problems(
        batch, versions.where(CUSTOMER.current), CUSTOMER, STRICT.sequence
    )


def batch_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each batch row as new, returning, changed, unchanged or superseded."""
    warehouse = Warehouse(spark, tables_dir)
    batch = warehouse.read(BATCH)
    versions = warehouse.read(TYPE2)
    return dry_run.classify_batch(batch, versions, CUSTOMER, LAST_WINS.sequence)


def rewrite_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the existing rows that a type 2 or type 3 rewrite would drop."""
    warehouse = Warehouse(spark, tables_dir)
    batch = warehouse.read(BATCH)
    type2_dropped = dry_run.find_type2_dropped_records(
        warehouse.read(TYPE2), batch, CUSTOMER
    )
    type3_dropped = dry_run.find_type3_dropped_records(
        warehouse.read(TYPE3), batch, CUSTOMER
    )
    return type2_dropped.select(F.lit(TYPE2).alias("table_name"), "*").unionByName(
        type3_dropped.withColumn("table_name", F.lit(TYPE3))
    )


def scd2_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the closed versions, new versions and inserts of the standard type 2 merge."""
    return _preview_type2_load(spark, tables_dir, LAST_WINS).change_set


def scd2_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the closed version for each match between a batch row and a current row."""
    return _preview_type2_load(spark, tables_dir, REWRITE).closed


def scd2_new_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the new open version for each match between a batch row and a current row."""
    return _preview_type2_load(spark, tables_dir, REWRITE).new_versions


def scd2_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the versions inserted for new customers and those with only closed versions."""
    return _preview_type2_load(spark, tables_dir, REWRITE).inserts


def scd2_prior_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the previously closed versions, which are preserved even in a rewrite."""
    return _preview_type2_load(spark, tables_dir, REWRITE).prior_history


def scd2_untouched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current versions that the batch leaves open."""
    return _preview_type2_load(spark, tables_dir, LAST_WINS).untouched


def scd3_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the updates, inserts and discarded addresses of the standard type 3 merge."""
    return _preview_type3_load(spark, tables_dir, LAST_WINS).change_set


def scd3_shifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one updated row per batch match, with the addresses shifted and the name unchanged."""
    return _preview_type3_load(spark, tables_dir, REWRITE).shifted


def scd3_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the type 3 rows inserted for new customers in the batch."""
    return _preview_type3_load(spark, tables_dir, REWRITE).inserts


def scd4_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the before and after images of a type 4 merge as a single change feed."""
    warehouse = Warehouse(spark, tables_dir)
    current = warehouse.read(CURRENT)
    batch = warehouse.read(BATCH)
    return type4.change_set(current, batch, CUSTOMER, LAST_WINS, LOAD_DATE)


def scd4_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the superseded records that a type 4 load appends to the history table."""
    return _preview_type4_load(spark, tables_dir).archived


def scd4_untouched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current records that a type 4 load leaves unchanged."""
    return _preview_type4_load(spark, tables_dir).upsert.untouched


def scd4_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the batch records that a type 4 load upserts into the current table."""
    return _preview_type4_load(spark, tables_dir).upsert.replacements


def scd4_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the current table after a type 4 load."""
    return _preview_type4_load(spark, tables_dir).current


def scd4_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the history table after a type 4 load."""
    return _preview_type4_load(spark, tables_dir).history


def _preview_type2_load(
    spark: SparkSession, tables_dir: str, rules: LoadRules
) -> type2.Type2Load:
    warehouse = Warehouse(spark, tables_dir)
    return type2.merge(
        warehouse.read(TYPE2), warehouse.read(BATCH), CUSTOMER, rules, LOAD_DATE
    )


def _preview_type3_load(
    spark: SparkSession, tables_dir: str, rules: LoadRules
) -> type3.Type3Load:
    warehouse = Warehouse(spark, tables_dir)
    return type3.merge(warehouse.read(TYPE3), warehouse.read(BATCH), CUSTOMER, rules)


def _preview_type4_load(spark: SparkSession, tables_dir: str) -> type4.Type4Load:
    current, history, batch = map(
        Warehouse(spark, tables_dir).read, (CURRENT, HISTORY, BATCH)
    )
    return type4.merge(current, history, batch, CUSTOMER, FANOUT, LOAD_DATE)
