"""Verify sketch estimates against exact results."""

import bisect

import pytest
from pyspark.sql import functions as F

from dimledger.operators import sketches
from dimledger.plans import estimates
from dimledger.sizes import input_bytes
from tests.support import fetch_sql_rows


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_dir, messy_dir):
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def test_distinct_customer_estimates_are_within_five_percent(spark, folder):
    query = """
        SELECT received_at::DATE, list(DISTINCT customerid) FROM customer_feed
        WHERE customerid IS NOT NULL GROUP BY 1"""
    customers_by_date = dict(fetch_sql_rows(folder, query))
    rows = estimates.approx_distinct_customers(spark, folder).collect()
    assert sorted(row.batch_date for row in rows) == sorted(customers_by_date)
    for batch_date, *approx_counts in rows:
        for estimate, window_days in zip(approx_counts, (1, 7, 10_000), strict=True):
            days = (
                day
                for day in customers_by_date
                if 0 <= (batch_date - day).days < window_days
            )
            exact_count = len(set().union(*(customers_by_date[day] for day in days)))
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_lifetime_quantiles_are_within_rank_error_tolerance(spark, folder):
    query = """
        SELECT year(start_date), list_sort(list(end_date - start_date)) FROM customer_scd2
        WHERE NOT is_current AND end_date >= start_date GROUP BY 1"""
    lifetimes = dict(fetch_sql_rows(folder, query))
    rows = estimates.approx_version_lifetimes(spark, folder).collect()
    assert {row[0]: row[1] for row in rows} == {
        year: len(days) for year, days in lifetimes.items()
    }
    for year, n, *approx_quantiles in rows:
        for estimate, quantile in zip(approx_quantiles, (0.5, 0.9, 0.99), strict=True):
            min_rank = bisect.bisect_left(lifetimes[year], estimate) + 1
            max_rank = bisect.bisect_right(lifetimes[year], estimate)
            tolerance = 0.005 * n + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, folder):
    query = "SELECT customerid, count(customerid) FROM customer_feed GROUP BY 1"
    exact_counts = dict(fetch_sql_rows(folder, query))
    total = sum(exact_counts.values())
    rows = estimates.approx_hot_keys(spark, folder).collect()
    assert {key for key, n in exact_counts.items() if n >= total / 1000} <= {
        row[0] for row in rows
    }
    for key, estimate, total_rows in rows:
        assert total_rows == total
        assert exact_counts[key] >= total / 2000 >= abs(estimate - exact_counts[key])


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    position = F.col("id") % 1000
    key = F.when(position == 0, -1).when(position < 334, -2).otherwise(F.col("id"))
    keys_df = spark.range(1_000_000, numPartitions=12).select(key.alias("k"))
    approx_counts = {
        row.k: row.est_rows
        for row in sketches.find_frequent_keys(keys_df, "k", 0.001).collect()
    }
    assert approx_counts == pytest.approx({-1: 1000, -2: 333_000}, abs=250)
    assert sketches.find_frequent_keys(keys_df.where("k = -3"), "k", 0.001).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_rejects_null_keys(spark, folder):
    current_keys_query = "SELECT customer_id FROM customer_scd2 WHERE is_current AND customer_id IS NOT NULL"
    known_keys = {key for (key,) in fetch_sql_rows(folder, current_keys_query)}
    batch_keys = dict(
        fetch_sql_rows(folder, "SELECT row_no, customerid FROM customer_batch")
    )
    rows = estimates.approx_known_key_screen(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(batch_keys.items())
    assert all(row.maybe_known is True for row in rows if row.customerid in known_keys)
    assert all(row.maybe_known is False for row in rows if row.customerid is None)


def test_bloom_filter_has_low_false_positive_rate(spark):
    bloom_filter = sketches.build_bloom_filter(spark.range(50_000), ["id"])
    int_keys_df = spark.range(100_000).select(F.col("id").cast("int"))
    matched_df = sketches.probe_bloom_filter(int_keys_df, ["id"], bloom_filter).where(
        "maybe_known"
    )
    assert matched_df.where("id < 50000").count() == 50_000
    assert matched_df.count() < 50_500


def test_stored_bloom_filter_uses_under_two_bytes_per_key(spark, store):
    store.save("known", sketches.build_bloom_filter(spark.range(15_000), ["id"]))
    assert input_bytes(store.read("known")) < 2 * 15_000
