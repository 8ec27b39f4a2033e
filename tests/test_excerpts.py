"""Tests that small batches rewrite only the files containing their keys and match a full rewrite."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dimledger import (
    FolderStore,
    LoadRules,
    load_type1,
    load_type2,
    load_type3,
    load_type4,
)
from dimledger.jobs import upkeep
from dimledger.operators import type2
from dimledger.plans.warehouse import CUSTOMER
from dimledger.sources import folder_store
from dimledger.sources.store import Append
from tests.support import HISTORY_SCHEMA, BATCH_SCHEMA, TYPE2_SCHEMA, to_multiset, table

FIRST, DAY = date(2023, 1, 1), date(2024, 6, 1)
FILES, KEYS_PER_FILE = 20, 50
NEW_KEY = FILES * KEYS_PER_FILE
LAST_WINS = LoadRules("last")


@pytest.fixture(autouse=True)
def search_even_small_tables(monkeypatch):
    monkeypatch.setattr(folder_store, "MIN_EXCERPT_RATIO", 1)


@pytest.fixture
def records(spark):
    keys_df = spark.range(0, NEW_KEY, numPartitions=FILES).select(
        F.col("id").alias("customer_id")
    )
    return keys_df.withColumns({"name": F.lit("n"), "address": F.lit("old")})


@pytest.fixture
def versions(records):
    """Return a closed, a null-flagged and a current version per key, all in the same file."""
    current_flags = F.array(F.lit(False), F.lit(None), F.lit(True))
    date_cols = {"start_date": F.lit(FIRST), "end_date": F.lit(None).cast("date")}
    return records.withColumns(date_cols).withColumn(
        "is_current", F.explode(current_flags)
    )


def create_address_updates(spark, *keys):
    return table(
        spark, BATCH_SCHEMA, [(i, key, "m", f"new {i}") for i, key in enumerate(keys)]
    )


def retired(store, table_name="t"):
    return len(store.snapshot().tables[table_name].retired)


def test_type1_rewrites_one_file(spark, store, records):
    store.save("t", records)
    result_df = load_type1(
        store, "t", create_address_updates(spark, 3, None, NEW_KEY), CUSTOMER
    )
    upserted_rows = [(3, "m", "new 0"), (None, "m", "new 1"), (NEW_KEY, "m", "new 2")]
    assert to_multiset(result_df) == to_multiset(
        records.where("customer_id != 3")
    ) + to_multiset(upserted_rows)
    assert retired(store) == 1
    assert to_multiset(store.snapshot(1).read("t")) == to_multiset(records)


def test_insert_only_batch_rewrites_no_files(spark, store, records):
    store.save("t", records)
    assert (
        load_type1(store, "t", create_address_updates(spark, NEW_KEY), CUSTOMER).count()
        == NEW_KEY + 1
    )
    assert retired(store) == 0


def test_type3_updates_key_in_previously_rewritten_file(spark, store, records):
    renamed_df = records.withColumnRenamed("address", "current_address")
    store.save("t", renamed_df.withColumn("previous_address", F.lit("older")))
    load_type3(store, "t", create_address_updates(spark, 3), CUSTOMER)
    result_df = load_type3(store, "t", create_address_updates(spark, 999, 3), CUSTOMER)
    assert result_df.count() == NEW_KEY
    assert to_multiset(result_df.where("previous_address != 'older'")) == to_multiset(
        [(3, "n", "new 1", "new 0"), (999, "n", "new 0", "old")]
    )
    assert retired(store) == 3


def test_type4_archives_rows_from_rewritten_files(spark, store, records):
    store.save("t", records)
    store.save("past", table(spark, HISTORY_SCHEMA, []))
    snapshot = load_type4(
        store,
        "t",
        "past",
        create_address_updates(spark, 3, 3),
        CUSTOMER,
        LAST_WINS,
        load_date=DAY,
    )
    assert to_multiset(snapshot.read("t").where("name = 'm'")) == to_multiset(
        [(3, "m", "new 1")]
    )
    assert to_multiset(snapshot.read("past")) == to_multiset([(3, "n", "old", DAY)])
    assert retired(store) == 1


def test_alternating_small_and_large_type2_loads_match_full_merge(
    spark, store, versions
):
    name_overwrite_dimension = replace(CUSTOMER, overwritten=("name",))
    loads = [
        ([3], CUSTOMER, 1),
        (range(0, NEW_KEY, 7), CUSTOMER, 0),
        ([999, None], CUSTOMER, 1),
        # Key 7 spans three files: its oldest rows, its closed version and its current version.
        ([7], name_overwrite_dimension, 1 + 3),
        (range(NEW_KEY), CUSTOMER, 0),
    ]
    expected_df = store.save("t", versions)
    for keys, dimension, expected_retired_count in loads:
        batch_df = create_address_updates(spark, *keys)
        merged_df = type2.merge(expected_df, batch_df, dimension, LAST_WINS, DAY).table
        expected_df = table(spark, TYPE2_SCHEMA, merged_df.collect())
        result_df = load_type2(
            store, "t", batch_df, dimension, LAST_WINS, load_date=DAY
        )
        assert to_multiset(result_df) == to_multiset(expected_df)
        assert retired(store) == expected_retired_count


def test_soft_delete_rewrites_one_file(spark, store, versions):
    store.save("t", versions)
    requests_df = table(spark, "customer_id bigint, day date", [(3, DAY), (None, DAY)])
    result_df = upkeep.soft_delete_keys(store, "t", requests_df, CUSTOMER, "day")
    open_row = (3, "n", "old", FIRST, None, True)
    closed_row = (3, "n", "old", FIRST, DAY, False)
    assert to_multiset(result_df) == to_multiset(versions) - to_multiset(
        [open_row]
    ) + to_multiset([closed_row])
    assert retired(store) == 1


def test_backdated_correction_rewrites_one_file(spark, store, versions):
    stored_df = store.save("t", versions.where("is_current"))
    feed_schema = (
        f"{BATCH_SCHEMA.replace('row_no', 'change_id')}, changed_at timestamp_ntz"
    )
    changes_df = table(spark, feed_schema, [(1, 3, "m", "new", datetime(2024, 1, 1))])
    split_date = date(2024, 1, 1)
    result_df = upkeep.apply_backdated_corrections(
        store, "t", changes_df, CUSTOMER, before=DAY, quarantine="lost"
    )
    split_versions = [
        (3, "n", "old", FIRST, split_date, False),
        (3, "m", "new", split_date, None, True),
    ]
    assert to_multiset(result_df) == to_multiset(
        stored_df.where("customer_id != 3")
    ) + to_multiset(split_versions)
    assert retired(store) == 1


@pytest.mark.parametrize(
    "limit", [("MAX_RETIRED_FILES", 2), ("MAX_RETIRED_SHARE", 0.125)]
)
def test_exceeding_retired_file_limit_triggers_full_rewrite(
    spark, store, records, monkeypatch, limit
):
    monkeypatch.setattr(folder_store, *limit)
    store.save("t", records)
    load_type1(store, "t", create_address_updates(spark, 0, 100), CUSTOMER)
    assert (retired(store), store.unused_folders()) == (2, [])
    result_df = load_type1(store, "t", create_address_updates(spark, 200), CUSTOMER)
    assert (retired(store), len(store.unused_folders())) == (0, 2)
    assert (result_df.count(), result_df.where("name = 'm'").count()) == (NEW_KEY, 3)


def test_excerpt_reads_only_matching_files(spark, store, records):
    store.save("t", records)
    excerpt = store.snapshot().excerpt(
        "t", records.where("customer_id = 3").limit(1), CUSTOMER.keys
    )
    assert excerpt.rows.count() == KEYS_PER_FILE
    assert excerpt.rows.rdd.getNumPartitions() == 1


def test_partial_rewrite_supports_adopted_partitioned_table(spark, tmp_path, versions):
    export_path = str(tmp_path / "exported")
    versions.write.partitionBy("start_date").parquet(export_path)
    store = FolderStore(spark, str(tmp_path / "store"))
    adopted_df = store.adopt({"t": export_path}).read("t")
    store.write({"t": Append(adopted_df.where("customer_id = 999"))})
    result_df = load_type2(
        store, "t", create_address_updates(spark, 3), CUSTOMER, load_date=DAY
    )
    assert result_df.columns == adopted_df.columns
    assert result_df.count() == versions.count() + 3 + 1
    assert retired(store) == 1
