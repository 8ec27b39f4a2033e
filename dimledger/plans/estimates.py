"""Estimates and forecasts for load planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.learning.change_risk import predict_change_risk
from dimledger.learning.load_forecast import forecast_volumes
from dimledger.operators import sketches
from dimledger.plans.warehouse import BATCH, CUSTOMER, FEED, TYPE2, Warehouse

HOT_KEY_SHARE = 0.001
LIFETIME_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
RISK_CUTOFF = date(2023, 6, 1)
FORECAST_DAYS = date(2024, 3, 1), date(2024, 5, 31)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the feed's daily, trailing-week and cumulative distinct customer counts."""
    feed = Warehouse(spark, tables_dir).read(FEED)
    counts = sketches.estimate_distinct_keys_by_day(
        feed, "customerid", F.to_date("received_at")
    )
    return counts.toDF(
        "batch_date", "day_customers", "week_customers", "total_customers"
    )


def approx_version_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate version lifetime quantiles by start year to guide load frequency and retention."""
    versions = Warehouse(spark, tables_dir).read(TYPE2)
    return sketches.estimate_lifetime_quantiles(versions, CUSTOMER, LIFETIME_QUANTILES)


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hot keys in the feed that would bloat a type 2 table."""
    feed = Warehouse(spark, tables_dir).read(FEED)
    return sketches.find_frequent_keys(feed, "customerid", HOT_KEY_SHARE)


def approx_known_key_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a Bloom filter of the current keys and probe it to identify definite inserts."""
    warehouse = Warehouse(spark, tables_dir)
    current = warehouse.read(TYPE2).where(CUSTOMER.current)
    bloom_filter = warehouse.store().save(
        "known_keys", sketches.build_bloom_filter(current, CUSTOMER.keys)
    )
    batch = warehouse.read(BATCH).select("row_no", *CUSTOMER.delivered_keys)
    return sketches.probe_bloom_filter(batch, CUSTOMER.delivered_keys, bloom_filter)


def learn_move_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each customer's probability of moving within a year of the cutoff, and the outcome."""
    versions = Warehouse(spark, tables_dir).read(TYPE2)
    predictions = predict_change_risk(versions, CUSTOMER, "address", RISK_CUTOFF)
    return predictions.withColumnRenamed("changed", "moved")


def learn_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast recent daily load volumes to help detect missing or abnormally large loads."""
    return forecast_volumes(
        Warehouse(spark, tables_dir).read(TYPE2), CUSTOMER, *FORECAST_DAYS
    )
