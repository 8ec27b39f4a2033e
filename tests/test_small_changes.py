"""Test that streaming write volume scales with micro-batch size rather than table size."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimledger import LoadRules, load_type2
from dimledger.jobs.loads import type1_changes, type2_changes
from dimledger.operators import type2
from dimledger.plans import streams_sql
from dimledger.plans.warehouse import (
    CURRENT,
    CUSTOMER,
    CUSTOMER_CSV,
    FEED,
    HISTORY,
    SHIPMENTS,
    TYPE2,
    TYPE3,
    Warehouse,
)
from dimledger.sources import folder_store
from dimledger.streaming import dimensions, facts, feed
from dimledger.streaming.change_log import filter_by_keys
from dimledger.streaming.runner import StreamSettings
from tests.support import (
    BATCH_SCHEMA,
    RECORDS_SCHEMA,
    TYPE2_SCHEMA,
    to_multiset,
    get_executed_plan,
    fetch_sql_rows,
    table,
)

DAY = date(2024, 6, 1)


@pytest.fixture
def warehouse(spark, data_dir):
    return Warehouse(spark, str(data_dir / "sf0.1"))


def count_rows_written(store, table_name="*"):
    data_files = Path(store.root).glob(f"data/{table_name}-*/**/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in data_files)


def adopt(store, warehouse, *table_names):
    store.adopt({name: f"{warehouse.folder}/{name}.parquet" for name in table_names})


@pytest.mark.parametrize("name", ["versions", TYPE3, CURRENT, "bursts", "matches"])
def test_small_micro_batch_writes_under_one_percent_of_table(
    spark, warehouse, store, tmp_path, name
):
    adopt(store, warehouse, TYPE3, CURRENT, HISTORY)
    feed_df = warehouse.read(FEED)
    shipments_df = warehouse.read(SHIPMENTS)
    latest_changes_sql = "SELECT DISTINCT change_id, received_at FROM customer_feed ORDER BY 2 DESC LIMIT 20"
    is_recent = F.col("change_id").isin(
        [row[0] for row in fetch_sql_rows(warehouse.folder, latest_changes_sql)]
    )

    def append_and_read_stream(df, folder):
        df.write.mode("append").parquet(str(tmp_path / folder))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / folder))

    changes = append_and_read_stream(feed_df.where(~is_recent), "feed")
    fact_columns = {"fact_id": "shipment_id", "at": "shipped_at"}
    job = {
        "versions": partial(dimensions.maintain_type2, changes, store, name),
        TYPE3: partial(dimensions.maintain_type3, changes, store, name),
        CURRENT: partial(dimensions.maintain_type4, changes, store, name, HISTORY),
        "bursts": partial(feed.collapse_bursts, changes, store, name),
        "matches": partial(
            facts.match_recent_changes,
            append_and_read_stream(shipments_df, "f"),
            changes,
            store,
            name,
            **fact_columns,
        ),
    }[name]
    settings = StreamSettings("test", str(tmp_path / "checkpoint"))
    job(CUSTOMER, settings).awaitTermination()
    total_rows_before = count_rows_written(store)
    table_rows_before = count_rows_written(store, name)
    append_and_read_stream(feed_df.where(is_recent), "feed")
    job(CUSTOMER, settings).awaitTermination()
    assert 0 < count_rows_written(store) - total_rows_before < 10 * 20
    assert (
        count_rows_written(store, name) - table_rows_before
        < 0.01 * store.read(name).count()
    )
    if name == "versions":
        assert to_multiset(store.read(name)) == to_multiset(
            fetch_sql_rows(warehouse.folder, streams_sql.STREAM_SCD2)
        )


def test_small_csv_load_writes_under_one_percent_of_table(warehouse, store, tmp_path):
    adopt(store, warehouse, TYPE2)
    keys_sql = f"SELECT customer_id FROM {TYPE2} WHERE is_current ORDER BY hash(customer_id) LIMIT 20"
    lines = [f"{key},n,a" for (key,) in fetch_sql_rows(warehouse.folder, keys_sql)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join(["CustomerID,Name,Address", *lines])
    )
    settings = StreamSettings("test", str(tmp_path / "checkpoint"))
    load_args = str(tmp_path / "in"), CUSTOMER_CSV, store, TYPE2, CUSTOMER, settings
    dimensions.load_csv_folder(*load_args, quarantine="bad").awaitTermination()
    assert store.read(TYPE2).count() == warehouse.read(TYPE2).count() + 20
    assert count_rows_written(store) < 100


def test_small_key_filter_is_pushed_down_to_change_log_scan(spark, warehouse):
    keys_df = table(spark, "customerid bigint", [(5,), (9,)])
    plan = get_executed_plan(
        filter_by_keys(warehouse.read(FEED), keys_df, ["customerid"])
    )
    assert "In(customerid, [5,9])" in plan


def test_row_level_deletes_persist_across_loads_until_table_rewrite(
    spark, store, monkeypatch
):
    limits = {"MIN_STRIKING_RATIO": 0, "MAX_STRUCK_SHARE": 9, "MAX_STRUCK_LISTS": 2}
    for name, limit in limits.items():
        monkeypatch.setattr(folder_store, name, limit)
    rows = [
        (key, "n", "old", DAY, None, is_current)
        for key in range(5)
        for is_current in (True, False)
    ]
    expected = store.save("t", table(spark, TYPE2_SCHEMA, rows))
    rules = LoadRules("last")
    for i, expected_delete_lists in enumerate([1, None, 1, 2, 0]):
        batch = table(
            spark, BATCH_SCHEMA, [(1, 1, "m", str(i)), (2, i + 2, "m", "new")]
        )
        load_kwargs = {"dimension": CUSTOMER, "rules": rules, "load_date": DAY}
        expected = table(
            spark,
            TYPE2_SCHEMA,
            type2.merge(expected, batch, **load_kwargs).table.collect(),
        )
        if expected_delete_lists is None:
            load_type2(store, "t", batch, **load_kwargs)
        else:
            base_snapshot = store.snapshot().for_small_changes()
            store.update(
                partial(type2_changes, table="t", batch=batch, **load_kwargs),
                base=base_snapshot,
            )
        assert to_multiset(store.read("t")) == to_multiset(expected)
        assert len(store.snapshot().tables["t"].struck) == (expected_delete_lists or 0)


def test_row_level_delete_distinguishes_partition_files_with_same_name(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_store, "MIN_STRIKING_RATIO", 0)
    exported_df = table(spark, RECORDS_SCHEMA, [(1, "n", "a"), (2, "m", "a")]).coalesce(
        1
    )
    exported_df.write.partitionBy("name", "address").parquet(str(tmp_path / "exported"))
    base_snapshot = store.adopt({"t": str(tmp_path / "exported")}).for_small_changes()
    load_args = (
        table(spark, BATCH_SCHEMA, [(1, 1, "n", "b")]),
        CUSTOMER,
        LoadRules("last"),
    )
    updated_snapshot = store.update(
        lambda snapshot: type1_changes(snapshot, "t", *load_args), base=base_snapshot
    )
    assert updated_snapshot.tables["t"].struck
    assert to_multiset(updated_snapshot.read("t")) == to_multiset(
        [(1, "n", "b"), (2, "m", "a")]
    )
