"""Daily batch and catch-up loads for each SCD type."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dimledger.functions.text import without_cosmetics
from dimledger.jobs.backlog import build_catchup_load
from dimledger.jobs.daily import DailyTables, daily_load
from dimledger.jobs.loads import (
    load_type1_with_actions,
    load_type2,
    load_type2_from_csv,
    load_type3,
    load_type4,
)
from dimledger.model import Dimension, Feed, LoadRules
from dimledger.operators import type1
from dimledger.plans.warehouse import (
    ACCOUNT,
    ACCOUNT_BATCH,
    ACCOUNTS,
    BATCH,
    CURRENT,
    CUSTOMER,
    CUSTOMER_CSV,
    FEED,
    HISTORY,
    LOAD_DATE,
    QUARANTINE,
    TYPE2,
    TYPE3,
    Warehouse,
    union_type4_tables,
)

LAST_WINS = LoadRules("last")
CHANGES_ONLY = LoadRules("last", skip_unchanged=True)
ROW_BY_ROW = LoadRules("rowwise")
FANOUT = LoadRules("fanout")
REWRITE = LoadRules("fanout", untouched="drop")


def scd_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the batch, load the type 2, 3 and 4 tables together, and return load metrics."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2, TYPE3, CURRENT, HISTORY)
    tables = DailyTables(TYPE2, TYPE3, (CURRENT, HISTORY), QUARANTINE)
    return daily_load(
        store, tables, warehouse.read(BATCH), CUSTOMER, load_date=LOAD_DATE
    )


def scd1_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the batch into the current table and report the action taken for each row."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(CURRENT)
    batch = warehouse.read(BATCH)
    return load_type1_with_actions(store, CURRENT, batch, CUSTOMER, LAST_WINS)


def scd1_partial_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed column by column so missing values do not overwrite existing ones."""
    warehouse = Warehouse(spark, tables_dir)
    feed = warehouse.read(FEED)
    return warehouse.store(CURRENT).rewrite(
        CURRENT,
        lambda current: type1.merge_partial(
            current, feed, CUSTOMER, Feed().effect_order
        ),
    )


def scd2_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every batch row into the type 2 table, closing matched rows once and keeping others."""
    return _load_customers_type2(spark, tables_dir, ROW_BY_ROW)


def scd2_apply_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the type 2 table using only its closed history and the batch."""
    return _load_customers_type2(spark, tables_dir, REWRITE)


def scd2_apply_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a standard type 2 merge in which each key's last record becomes its only current row."""
    return _load_customers_type2(spark, tables_dir, LAST_WINS)


def scd2_apply_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 2 merge that skips unchanged records."""
    return _load_customers_type2(spark, tables_dir, CHANGES_ONLY)


def scd2_apply_ignore_cosmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 2 merge that ignores differences in case, whitespace and Unicode normalization."""
    rules = replace(CHANGES_ONLY, compare_as=without_cosmetics)
    return _load_customers_type2(spark, tables_dir, rules)


def scd2_apply_name_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 2 merge that versions addresses but overwrites names throughout history."""
    dimension = replace(CUSTOMER, overwritten=("name",))
    return _load_customers_type2(spark, tables_dir, CHANGES_ONLY, dimension)


def scd2_apply_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 2 merge on accounts, which have a composite key and typed attributes."""
    return _load_accounts(spark, tables_dir, CHANGES_ONLY, ACCOUNT)


def scd2_apply_new_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 2 merge on accounts, using schema evolution to track ``billing_cycle``."""
    dimension = replace(ACCOUNT, attributes=(*ACCOUNT.attributes, "billing_cycle"))
    return _load_accounts(
        spark, tables_dir, replace(CHANGES_ONLY, add_columns=True), dimension
    )


def scd2_apply_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every incoming CSV record into the type 2 table, quarantining invalid lines."""
    warehouse = Warehouse(spark, tables_dir)
    return load_type2_from_csv(
        warehouse.store(TYPE2),
        TYPE2,
        warehouse.csv_folder(),
        CUSTOMER_CSV,
        CUSTOMER,
        ROW_BY_ROW,
        quarantine=QUARANTINE,
        load_date=LOAD_DATE,
    )


def scd2_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the type 2 table from the feed in one pass, skipping unchanged daily records."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2)
    load = build_catchup_load(warehouse.read(FEED), CUSTOMER)
    return load_type2(
        store, TYPE2, load.batch, CUSTOMER, load.rules, load_date=load.load_date
    )


def scd3_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a standard type 3 merge that applies each key's last record and keeps unmatched rows."""
    return _load_customers_type3(spark, tables_dir, LAST_WINS)


def scd3_apply_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the type 3 table with only the customers present in the batch."""
    return _load_customers_type3(spark, tables_dir, REWRITE)


def scd3_apply_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 3 load equivalent to applying the batch as sequential updates by key."""
    return _load_customers_type3(spark, tables_dir, ROW_BY_ROW)


def scd3_apply_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 3 merge that preserves the previous address when the current one is unchanged."""
    return _load_customers_type3(spark, tables_dir, CHANGES_ONLY)


def scd3_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the type 3 table from the feed in one pass, skipping unchanged daily records."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE3)
    load = build_catchup_load(warehouse.read(FEED), CUSTOMER)
    return load_type3(store, TYPE3, load.batch, CUSTOMER, load.rules)


def scd4_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 4 load that archives matched current rows and replaces them with batch rows."""
    return _load_customers_type4(spark, tables_dir, FANOUT)


def scd4_apply_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 4 load record by record so intermediate records are also archived."""
    return _load_customers_type4(spark, tables_dir, ROW_BY_ROW)


def scd4_apply_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a type 4 merge that archives and replaces only changed records."""
    return _load_customers_type4(spark, tables_dir, CHANGES_ONLY)


def scd4_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the type 4 tables from the feed in one pass, archiving by daily batch date."""
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(CURRENT, HISTORY)
    load = build_catchup_load(warehouse.read(FEED), CUSTOMER)
    snapshot = load_type4(
        store,
        CURRENT,
        HISTORY,
        load.batch,
        CUSTOMER,
        load.rules,
        load_date=load.load_date,
    )
    return union_type4_tables(snapshot)


def _load_customers_type2(
    spark: SparkSession,
    tables_dir: str,
    rules: LoadRules,
    dimension: Dimension = CUSTOMER,
) -> DataFrame:
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(TYPE2)
    batch = warehouse.read(BATCH)
    return load_type2(store, TYPE2, batch, dimension, rules, load_date=LOAD_DATE)


def _load_accounts(
    spark: SparkSession, tables_dir: str, rules: LoadRules, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(ACCOUNTS)
    batch = warehouse.read(ACCOUNT_BATCH)
    return load_type2(store, ACCOUNTS, batch, dimension, rules, load_date=LOAD_DATE)


def _load_customers_type3(
    spark: SparkSession, tables_dir: str, rules: LoadRules
) -> DataFrame:
    warehouse = Warehouse(spark, tables_dir)
    return load_type3(
        warehouse.store(TYPE3), TYPE3, warehouse.read(BATCH), CUSTOMER, rules
    )


def _load_customers_type4(
    spark: SparkSession, tables_dir: str, rules: LoadRules
) -> DataFrame:
    warehouse = Warehouse(spark, tables_dir)
    store = warehouse.store(CURRENT, HISTORY)
    batch = warehouse.read(BATCH)
    snapshot = load_type4(
        store, CURRENT, HISTORY, batch, CUSTOMER, rules, load_date=LOAD_DATE
    )
    return union_type4_tables(snapshot)
