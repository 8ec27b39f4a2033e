"""Test the physical plan properties that keep queries efficient on large tables."""

from pyspark.sql import functions as F

from dimledger import LoadRules
from dimledger.operators import type2
from dimledger.plans import history, reports
from dimledger.plans.warehouse import BATCH, CUSTOMER, FEED, LOAD_DATE, TYPE2, Warehouse
from dimledger.streaming.change_log import filter_by_date_range
from dimledger.streaming.dimensions import _get_first_and_last_two
from tests.support import get_executed_plan, settings


def test_small_batch_merge_does_not_shuffle_target_table(spark, data_dir):
    warehouse = Warehouse(spark, str(data_dir / "sf0.01"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        tables = warehouse.read(TYPE2), warehouse.read(BATCH)
        plan = get_executed_plan(
            type2.merge(*tables, CUSTOMER, LoadRules("last"), LOAD_DATE).revised
        )
    target_plan = plan.split("BroadcastQueryStage")[0]
    assert "BroadcastHashJoin" in target_plan
    assert "customer_scd2" in target_plan
    assert "Exchange" not in target_plan
    assert "EqualTo(is_current,true)" in target_plan


def test_as_of_query_pushes_down_filter_and_shuffles_once(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            reports.scd2_as_of_date(spark, str(data_dir / "sf0.001"))
        )
    assert "LessThanOrEqual(start_date,2023-01-01)" in plan
    assert "is_current" not in plan
    assert "partial_max_by" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_fact_version_lookup_uses_no_join(spark, data_dir):
    plan = get_executed_plan(
        reports.shipments_as_of_scd2(spark, str(data_dir / "sf0.001"))
    )
    assert "Join" not in plan
    assert "amount_cents" not in plan


def test_temporal_plans_avoid_nested_loop_joins_and_python_udfs(spark, data_dir):
    for build_query in (
        history.scd2_bitemporal,
        history.extract_diff,
        reports.scd2_combined_timeline,
    ):
        plan = get_executed_plan(build_query(spark, str(data_dir / "sf0.001")))
        assert not any(
            node in plan for node in ("Cartesian", "NestedLoop", "EvalPython")
        )


def test_last_two_changes_are_selected_before_shuffle(spark, data_dir):
    feed = Warehouse(spark, str(data_dir / "sf0.001")).read(FEED)
    plan = get_executed_plan(
        _get_first_and_last_two(feed, ("customerid",), ("changed_at", "change_id"))
    )
    assert "row_number(), 2, Partial" in plan


def test_batch_date_range_is_pushed_down_to_change_log_scan(spark, data_dir):
    feed = Warehouse(spark, str(data_dir / "sf0.001")).read(FEED)
    batch = feed.where(F.month("received_at") == 7)
    plan = get_executed_plan(
        filter_by_date_range(feed, "received_at", batch, "received_at")
    )
    assert "GreaterThanOrEqual(received_at,2024-07-01" in plan
