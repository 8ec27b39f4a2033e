"""Tests that surrogate keys remain stable across loads and maintenance jobs."""

from datetime import date

import pytest

from dimledger import LoadRules, add_version_keys, load_type2
from dimledger.jobs import upkeep
from dimledger.operators.convert import with_surrogate_keys
from dimledger.plans import reports, reports_sql
from dimledger.plans.warehouse import (
    BATCH,
    CUSTOMER,
    FEED,
    LOAD_DATE,
    SHIPMENTS,
    TYPE2,
    Warehouse,
)
from tests.support import TYPE2_SCHEMA, to_multiset, fetch_sql_rows, table


def test_version_keys_stay_non_null_unique_and_stable_across_jobs(
    spark, messy_dir, store
):
    warehouse = Warehouse(spark, messy_dir)
    rows_by_key = {}
    batch, feed, shipments = map(warehouse.read, (BATCH, FEED, SHIPMENTS))
    jobs = [
        lambda: store.save("t", with_surrogate_keys(warehouse.read(TYPE2), CUSTOMER)),
        lambda: load_type2(
            store, "t", batch, CUSTOMER, LoadRules("rowwise"), load_date=LOAD_DATE
        ),
        lambda: upkeep.roll_back(store, "t", CUSTOMER, LOAD_DATE),
        lambda: load_type2(store, "t", batch, CUSTOMER, LoadRules("last")),
        lambda: upkeep.apply_backdated_corrections(
            store, "t", feed, CUSTOMER, before=LOAD_DATE, quarantine="a"
        ),
        lambda: upkeep.add_inferred_members(
            store, "t", shipments, CUSTOMER, "shipped_at"
        ),
        lambda: store.rewrite("t", lambda df: with_surrogate_keys(df, CUSTOMER)),
        lambda: upkeep.compact(store, "t", CUSTOMER),
        lambda: upkeep.repair(store, "t", CUSTOMER, quarantine="b"),
    ]
    for job in jobs:
        job()
        rows = store.read("t").drop("version_no", "end_date", "is_current").collect()
        assert len({row.version_key for row in rows} - {None}) == len(rows)
        assert all(rows_by_key.setdefault(row.version_key, row) == row for row in rows)


def test_compaction_records_removed_keys_in_key_map(spark, store):
    may, june, july = (date(2024, month, 1) for month in (5, 6, 7))
    periods = [
        ("a", may, june),
        ("a", june, july),
        ("blip", july, july),
        ("b", july, None),
    ]
    store.save(
        "t",
        table(spark, TYPE2_SCHEMA, [(1, "n", *row, row[2] is None) for row in periods]),
    )
    keys = {
        row[3:6]: row.version_key
        for row in add_version_keys(store, "t", CUSTOMER).collect()
    }
    first, second, zero_length, last = map(keys.get, periods)
    compacted = upkeep.compact(store, "t", CUSTOMER)
    assert to_multiset(compacted.select("version_key")) == to_multiset(
        [(first,), (last,)]
    )
    assert to_multiset(store.read("t_key_map")) == to_multiset(
        [(second, first), (zero_length, None)]
    )
    with pytest.raises(ValueError, match="twice"):
        load_type2(store, "t", [], CUSTOMER, LoadRules("fanout"))


def test_existing_facts_reference_same_versions_after_load(spark, messy_dir):
    facts = reports.star_schema_load(spark, messy_dir)
    expected = fetch_sql_rows(messy_dir, reports_sql.VERSIONS_OF_KEYED_SHIPMENTS)
    assert to_multiset(facts.drop("version_key")) == to_multiset(expected)
    assert facts.where("isnull(version_key) != isnull(start_date)").isEmpty()
