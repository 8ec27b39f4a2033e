"""Invariant tests for the jobs that build and maintain history, run on messy warehouse data."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dimledger import LoadRules, load_type2
from dimledger.jobs import upkeep
from dimledger.jobs.backlog import build_catchup_load
from dimledger.operators import audit, bitemporal, convert, point_in_time
from dimledger.plans import history, history_sql, reports, reports_sql
from dimledger.plans.warehouse import (
    CUSTOMER,
    FEED,
    HISTORY,
    LOAD_DATE,
    SHIPMENTS,
    TYPE2,
    Warehouse,
)
from dimledger.plans.warehouse_sql import CHANGES, DAILY_STATES, is_valid_on
from tests.support import to_multiset, fetch_sql_rows, table


@pytest.fixture
def warehouse(spark, messy_dir):
    return Warehouse(spark, messy_dir)


def test_catchup_load_matches_sequential_daily_loads(warehouse):
    feed_df = warehouse.read(FEED)
    received_date = F.to_date("received_at")
    daily_store = warehouse.store(TYPE2)
    rules = LoadRules(
        "last", ("received_at", "change_id"), null_keys="skip", skip_unchanged=True
    )
    for (load_date,) in sorted(feed_df.select(received_date).distinct().collect()):
        load_type2(
            daily_store,
            TYPE2,
            feed_df.where(received_date == load_date),
            CUSTOMER,
            rules,
            load_date=load_date,
        )
    load = build_catchup_load(feed_df, CUSTOMER)
    catchup_df = load_type2(
        warehouse.store(TYPE2),
        TYPE2,
        load.batch,
        CUSTOMER,
        load.rules,
        load_date=load.load_date,
    )
    assert to_multiset(catchup_df) == to_multiset(daily_store.read(TYPE2))


def test_repair_passes_audit_and_quarantines_dropped_rows(warehouse):
    store = warehouse.store(TYPE2)
    repaired_df = upkeep.repair(store, TYPE2, CUSTOMER, quarantine="lost")
    assert audit.find_type2_violations(repaired_df, CUSTOMER).isEmpty()
    assert to_multiset(
        upkeep.repair(store, TYPE2, CUSTOMER, quarantine="lost")
    ) == to_multiset(repaired_df)
    assert to_multiset(store.read("lost")) <= to_multiset(warehouse.read(TYPE2))
    assert (
        repaired_df.count() + store.read("lost").count()
        == warehouse.read(TYPE2).count()
    )


def test_compact_is_idempotent(warehouse):
    store = warehouse.store(TYPE2)
    first_df, second_df = (upkeep.compact(store, TYPE2, CUSTOMER) for _ in range(2))
    assert to_multiset(first_df) == to_multiset(second_df)


def test_archive_history_is_idempotent(warehouse):
    store = warehouse.store(HISTORY)
    first, second = (
        upkeep.archive_history(store, HISTORY, "old", CUSTOMER, date(2023, 1, 1))
        for _ in range(2)
    )
    assert to_multiset(first.read("old")) == to_multiset(second.read("old"))
    assert to_multiset(second.read("old")) + to_multiset(
        second.read(HISTORY)
    ) == to_multiset(warehouse.read(HISTORY))


def test_inferred_members_cover_all_early_arriving_facts(warehouse):
    store = warehouse.store(TYPE2)
    shipments_df = warehouse.read(SHIPMENTS)
    inferred_df = upkeep.add_inferred_members(
        store, TYPE2, shipments_df, CUSTOMER, "shipped_at"
    )
    assert (
        store.read(TYPE2).count() == warehouse.read(TYPE2).count() + inferred_df.count()
    )
    assert upkeep.add_inferred_members(
        store, TYPE2, shipments_df, CUSTOMER, "shipped_at"
    ).isEmpty()


def test_corrections_without_covering_version_are_quarantined(warehouse):
    store = warehouse.store(TYPE2)
    feed_df = warehouse.read(FEED)
    upkeep.apply_backdated_corrections(
        store, TYPE2, feed_df, CUSTOMER, before=LOAD_DATE, quarantine="aside"
    )
    unmatched_sql = f"""
        SELECT change_id FROM {DAILY_STATES} c
        ANTI JOIN customer_scd2 v ON customer_id = customerid AND {is_valid_on("c.day")}
        WHERE day < DATE '{LOAD_DATE}'"""
    expected = to_multiset(fetch_sql_rows(warehouse.folder, unmatched_sql))
    assert expected and to_multiset(store.read("aside").select("change_id")) == expected


def test_type2_to_type4_preserves_total_row_count(warehouse):
    versions_df = warehouse.read(TYPE2)
    split = convert.type2_to_type4(versions_df, CUSTOMER)
    output_dfs = split.current, split.history, split.left_over
    assert sum(df.count() for df in output_dfs) == versions_df.count()


def test_enclosing_version_resumes_after_nested_version_ends(spark):
    def epoch_day_to_date(days):
        return None if days is None else date(1970, 1, 1) + timedelta(days)

    intervals = dict(
        long=(0, None), hidden=(1, 3), middle=(2, 8), short=(4, 5), late=(9, 10)
    )
    rows = [
        (1, name, None, epoch_day_to_date(start), epoch_day_to_date(end))
        for name, (start, end) in intervals.items()
    ]
    schema = (
        "customer_id int, name string, address string, start_date date, end_date date"
    )
    periods_df = point_in_time.effective_periods(table(spark, schema, rows), CUSTOMER)
    assert sorted(periods_df.select("since", "version.name").collect()) == [
        (0, "long"),
        (1, "hidden"),
        (2, "middle"),
        (4, "short"),
        (5, "middle"),
        (8, "long"),
        (9, "late"),
        (10, "long"),
    ]


def test_each_day_resolves_to_latest_covering_version(spark):
    rng, epoch = random.Random(1), date(1970, 1, 1)
    intervals = [
        (
            key,
            start,
            rng.choice([start + 1, start + 2, start + rng.randrange(1, 40), 90, 99]),
        )
        for key in range(40)
        for start in rng.sample(range(60), 15)
    ]
    rows = [
        (key, str(start), None, epoch + timedelta(start), epoch + timedelta(end))
        for key, start, end in intervals
    ]
    schema = (
        "customer_id int, name string, address string, start_date date, end_date date"
    )
    periods = point_in_time.effective_periods(
        table(spark, schema, rows), CUSTOMER
    ).collect()
    actual = [
        ((key, day), version.name)
        for key, start, end, version in periods
        for day in range(start, end)
    ]
    expected = {
        (key, day): str(start)
        for key, start, end in sorted(intervals)
        for day in range(start, end)
    }
    assert to_multiset(actual) == to_multiset(expected.items())


def test_each_reverse_order_arrival_revises_valid_to_of_first_change(
    spark, split_everything
):
    def hour_to_timestamp(hours):
        return datetime(2024, 3, 9) + timedelta(hours=hours)

    count = 600
    changes = [
        (n, 1, "n", "a", hour_to_timestamp(n), hour_to_timestamp(-n % count))
        for n in range(count)
    ]
    schema = "change_id int, customerid int, name string, address string, "
    schema += "changed_at timestamp_ntz, received_at timestamp_ntz"
    rows = bitemporal.build_bitemporal_history(
        table(spark, schema, changes), CUSTOMER
    ).collect()
    revisions = sorted(
        (row.known_from, row.valid_to) for row in rows if row.change_id == 0
    )
    assert revisions == [
        (hour_to_timestamp(0), None),
        *(
            (hour_to_timestamp(n), hour_to_timestamp(count - n))
            for n in range(1, count)
        ),
    ]
    assert len(rows) == 2 * count - 1


def test_versions_have_sequential_numbers_and_unique_surrogate_keys(
    spark, messy_dir, either_path
):
    keyed_df = history.scd2_surrogate_keys(spark, messy_dir)
    expected_rows = fetch_sql_rows(messy_dir, history_sql.NUMBERED_VERSIONS)
    assert to_multiset(keyed_df.drop("version_key")) == to_multiset(expected_rows)
    assert keyed_df.agg(F.count_distinct("version_key")).first()[0] == len(
        expected_rows
    )


def test_surrogate_keys_are_stable_across_reordering_and_new_versions(warehouse):
    versions_df = warehouse.read(TYPE2)
    earlier_df = versions_df.where("start_date < DATE '2024-01-01'").repartition(5)
    earlier_keyed_rows, all_keyed_rows = (
        to_multiset(convert.with_surrogate_keys(df, CUSTOMER))
        for df in (earlier_df, versions_df)
    )
    assert earlier_keyed_rows < all_keyed_rows


def test_surrogate_keys_stay_unique_when_hashes_collide(warehouse, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.shiftleft(original_xxhash64(*columns), 62)
    )
    keyed_df = convert.with_surrogate_keys(warehouse.read(TYPE2), CUSTOMER)
    assert max(to_multiset(keyed_df.select("version_key")).values()) == 1


def test_surrogate_key_join_matches_as_of_join(spark, messy_dir, either_path):
    facts_df = reports.shipments_version_keys(spark, messy_dir)
    versions_df = history.scd2_surrogate_keys(spark, messy_dir).drop("customer_id")
    joined_df = facts_df.join(versions_df, "version_key", "left")
    actual_df = joined_df.select(
        "shipment_id", "customer_id", "name", "address", "start_date"
    )
    assert to_multiset(actual_df) == to_multiset(
        fetch_sql_rows(messy_dir, reports_sql.SHIPMENTS_AS_OF_SCD2)
    )


def test_bitemporal_as_of_returns_latest_known_change(warehouse):
    bitemporal_df = bitemporal.build_bitemporal_history(warehouse.read(FEED), CUSTOMER)
    valid_at = datetime(2024, 3, 1)
    for known_at in (datetime(2024, 6, 1, 1), datetime(2024, 8, 2)):
        as_of_df = bitemporal.bitemporal_as_of(
            bitemporal_df, valid_at=valid_at, known_at=known_at
        )
        expected_sql = f"""
            SELECT customerid, last(change_id ORDER BY changed_at, change_id) FROM {CHANGES}
            WHERE changed_at <= '{valid_at}' AND received_at <= '{known_at}' GROUP BY ALL"""
        assert to_multiset(as_of_df.select("customer_id", "change_id")) == to_multiset(
            fetch_sql_rows(warehouse.folder, expected_sql)
        )
