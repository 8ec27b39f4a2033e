"""Test the load entry points against hand-computed results, on folder and database stores."""

from dataclasses import replace
from datetime import date

import pytest

from dimledger import (
    BatchRefused,
    DailyTables,
    Dimension,
    LoadRules,
    MissingColumns,
    daily_load,
    load_type2,
    load_type3,
)
from dimledger.functions.text import without_cosmetics
from dimledger.plans.warehouse import CUSTOMER
from tests.support import BATCH_SCHEMA, TYPE3_SCHEMA, TYPE2_SCHEMA, to_multiset, table

FIRST = date(2023, 1, 1)
SECOND = date(2024, 1, 1)
DAY = date(2024, 6, 1)

# All names and addresses are synthetic.
STORED_VERSIONS = [
    (1, "Ida", "Oslo", FIRST, SECOND, False),
    (1, "Ida", "Bergen", SECOND, None, True),
    (2, "Per", "Bodo", SECOND, None, True),
]
INCOMING_RECORDS = [
    {"CustomerID": 1, "Name": "Ida B", "Address": "Molde", "Channel": "web"},
    {"CustomerID": 3, "Name": "Siv", "Address": None, "Channel": "shop"},
]
LOADED_VERSIONS = [
    (1, "Ida", "Oslo", FIRST, SECOND, False),
    (1, "Ida", "Bergen", SECOND, DAY, False),
    (1, "Ida B", "Molde", DAY, None, True),
    (2, "Per", "Bodo", SECOND, None, True),
    (3, "Siv", None, DAY, None, True),
]


def test_load_date_defaults_to_today(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, []))
    date_before_load = spark.sql("SELECT current_date()").first()[0]
    start_dates = {
        row.start_date
        for row in load_type2(store, "t", INCOMING_RECORDS, CUSTOMER).collect()
    }
    assert len(start_dates) == 1
    assert (
        date_before_load
        <= start_dates.pop()
        <= spark.sql("SELECT current_date()").first()[0]
    )


def test_empty_batch_leaves_table_unchanged(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, STORED_VERSIONS))
    assert to_multiset(load_type2(store, "t", [], CUSTOMER)) == to_multiset(
        STORED_VERSIONS
    )


def test_list_batch_is_applied_in_input_order(spark, store):
    store.save("t", table(spark, TYPE3_SCHEMA, [(1, "Ida", "a0", None)]))
    batch = [
        {"customerid": 1, "name": None, "address": address}
        for address in ("a2", "a9", "a1")
    ]
    loaded = load_type3(store, "t", batch, CUSTOMER, LoadRules("chain"))
    assert to_multiset(loaded) == to_multiset([(1, "Ida", "a1", "a9")])


def test_list_batch_is_applied_in_row_no_order_when_provided(spark, store):
    store.save("t", table(spark, TYPE3_SCHEMA, [(1, "Ida", "a0", None)]))
    batch = [
        {"Row_No": n, "customerid": 1, "name": None, "address": f"a{n}"}
        for n in (2, 10, 1)
    ]
    with pytest.raises(MissingColumns, match="record 3 .* 'row_no'"):
        load_type3(
            store, "t", [*batch, *INCOMING_RECORDS], CUSTOMER, LoadRules("chain")
        )
    loaded = load_type3(store, "t", batch, CUSTOMER, LoadRules("rowwise"))
    assert to_multiset(loaded) == to_multiset([(1, "Ida", "a10", "a2")])


def test_type3_tracks_previous_value_per_attribute(spark, store):
    tracked_columns = {"a": ("a_now", "a_was"), "b": ("b_now", "b_was")}
    dimension = Dimension(("k",), ("a", "b"), shifted=tracked_columns)
    schema = "k int, a_now int, a_was int, b_now int, b_was int"
    store.save("t", table(spark, schema, [(1, 5, 4, 8, 7)]))
    rules = LoadRules(skip_unchanged=True)
    loaded = load_type3(store, "t", [{"k": 1, "a": 6, "b": 8}], dimension, rules)
    assert to_multiset(loaded) == to_multiset([(1, 6, 5, 8, 7)])


@pytest.mark.parametrize(
    ("keys", "rules", "problem"),
    [
        ([5, 5], LoadRules(), "repeated_key"),
        ([2], LoadRules(), "several_current"),
        ([None, 5, 5], LoadRules("last", null_keys="error"), "null_key"),
    ],
)
def test_ambiguous_batch_is_rejected_before_any_write(
    spark, store, keys, rules, problem
):
    store.save("t", table(spark, TYPE2_SCHEMA, STORED_VERSIONS + STORED_VERSIONS[-1:]))
    batch = [{"customerid": key, "name": "n", "address": "a"} for key in keys]
    with pytest.raises(BatchRefused) as exc_info:
        load_type2(store, "t", batch, CUSTOMER, rules)
    assert [row.problem for row in exc_info.value.findings.collect()] == [problem]
    assert store.versions() == [1]


def test_change_detection_ignores_case_and_whitespace_but_not_accents(spark, store):
    stored = [(key, "Zoë Ek", None, FIRST, None, True) for key in (1, 2)]
    store.save("t", table(spark, TYPE2_SCHEMA, stored))
    batch = table(
        spark, BATCH_SCHEMA, [(1, 1, " ZOË\t\nek", ""), (2, 2, "Zoe Ek", None)]
    )
    rules = LoadRules("last", skip_unchanged=True, compare_as=without_cosmetics)
    loaded = load_type2(store, "t", batch, CUSTOMER, rules, load_date=DAY)
    assert to_multiset(loaded.select("customer_id")) == to_multiset([(1,), (2,), (2,)])


def test_new_column_requires_add_columns_and_is_null_in_existing_versions(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, STORED_VERSIONS))
    load_type2(store, "t", [], CUSTOMER)
    extended_dimension = replace(CUSTOMER, attributes=("name", "address", "rank"))
    batch = table(spark, f"{BATCH_SCHEMA}, rank int", [(1, 1, "Ida", "Bergen", 9)])
    with pytest.raises(MissingColumns):
        load_type2(store, "t", batch, extended_dimension)
    loaded = load_type2(
        store,
        "t",
        batch,
        extended_dimension,
        LoadRules(add_columns=True),
        load_date=DAY,
    )
    assert to_multiset(
        loaded.where("customer_id = 1").select("start_date", "rank")
    ) == to_multiset([(FIRST, None), (SECOND, None), (DAY, 9)])


def test_daily_load_compares_keys_after_casting_to_target_type(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, []))
    string_key_schema = BATCH_SCHEMA.replace("customerid bigint", "customerid string")
    batch = table(spark, string_key_schema, [(1, "7", "a", "a"), (2, "007", "b", "b")])
    report = daily_load(store, DailyTables("t"), batch, CUSTOMER, load_date=DAY)
    assert to_multiset(report) == to_multiset(
        [("t", 0, 0, 1, 1), ("quarantine", 0, 0, 1, 1)]
    )
    assert to_multiset(store.read("t")) == to_multiset([(7, "b", "b", DAY, None, True)])


def test_daily_load_reports_empty_tables(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, []))
    report = daily_load(
        store, DailyTables("t"), table(spark, BATCH_SCHEMA, []), CUSTOMER
    )
    assert to_multiset(report) == to_multiset(
        [("t", 0, 0, 0, 0), ("quarantine", 0, 0, 0, 0)]
    )


def test_daily_load_rejects_batch_with_missing_column(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, STORED_VERSIONS))
    with pytest.raises(MissingColumns, match="address"):
        daily_load(
            store,
            DailyTables("t"),
            table(spark, BATCH_SCHEMA, []).drop("address"),
            CUSTOMER,
        )
    assert store.versions() == [1]
    assert store.unused_folders() == []
