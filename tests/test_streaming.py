"""Test streaming jobs with out-of-order rows, duplicates across micro-batches and crashes."""

import random
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dimledger import Feed, FolderStore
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
    union_type4_tables,
    city,
)
from dimledger.sources import folder_store
from dimledger.streaming import dimensions, facts, feed
from dimledger.streaming.change_log import deduplicate_changes
from dimledger.streaming.runner import STATE_DEFAULTS, StreamSettings
from tests.support import TYPE2_SCHEMA, to_multiset, fetch_sql_rows, table

MICRO_BATCHES = 3


class CrashingStore(FolderStore):
    """A store that crashes once before committing its second batch and once after its third."""

    def __init__(self, store):
        super().__init__(store.spark, store.root)
        self.crashes = {("before", 1), ("after", 2)}

    def _publish(self, base, written, batch):
        self._crash_if_due("before", batch.number)
        version = super()._publish(base, written, batch)
        self._crash_if_due("after", batch.number)
        return version

    def _crash_if_due(self, *crash_point):
        if crash_point in self.crashes:
            self.crashes.remove(crash_point)
            raise RuntimeError("planned crash")


@pytest.fixture
def warehouse(spark, messy_dir):
    return Warehouse(spark, messy_dir)


@pytest.fixture
def stream_settings(tmp_path):
    return StreamSettings("test", str(tmp_path / "checkpoint"))


@pytest.fixture
def shuffled(warehouse, tmp_path):
    def make_stream(table_name):
        rows = pq.read_table(f"{warehouse.folder}/{table_name}.parquet")
        shuffled_indices = random.Random(2).sample(range(len(rows)), len(rows))
        (tmp_path / table_name).mkdir()
        for i in range(MICRO_BATCHES):
            pq.write_table(
                rows.take(shuffled_indices[i::MICRO_BATCHES]),
                tmp_path / table_name / f"{i}.parquet",
            )
        reader = warehouse.spark.readStream.schema(warehouse.read(table_name).schema)
        return reader.option("maxFilesPerTrigger", 1).parquet(
            str(tmp_path / table_name)
        )

    return make_stream


@pytest.fixture(params=["whole tables", "single rows"])
def either_rewrite(request, monkeypatch):
    use_row_level_deletes = request.param == "single rows"
    monkeypatch.setattr(
        folder_store, "MIN_STRIKING_RATIO", 0 if use_row_level_deletes else 10**9
    )
    monkeypatch.setattr(folder_store, "MAX_STRUCK_SHARE", 1)


@pytest.fixture
def survive(stream_settings):
    def run_with_restarts(job):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="planned crash"):
                job(stream_settings).awaitTermination()
        job(stream_settings).awaitTermination()

    return run_with_restarts


def assert_equals_sql(df, warehouse, expected_sql):
    assert to_multiset(df) == to_multiset(
        fetch_sql_rows(warehouse.folder, expected_sql)
    )


def test_type2_recovers_from_crashes(warehouse, shuffled, survive, either_rewrite):
    store = CrashingStore(warehouse.store())
    survive(partial(dimensions.maintain_type2, shuffled(FEED), store, TYPE2, CUSTOMER))
    assert_equals_sql(store.read(TYPE2), warehouse, streams_sql.STREAM_SCD2)


def test_type3_recovers_from_crashes(warehouse, shuffled, survive, either_rewrite):
    store = CrashingStore(warehouse.store(TYPE3))
    survive(partial(dimensions.maintain_type3, shuffled(FEED), store, TYPE3, CUSTOMER))
    assert_equals_sql(store.read(TYPE3), warehouse, streams_sql.STREAM_SCD3)
    assert (
        max(
            to_multiset(store.read(f"{TYPE3}_landmarks").select("customer_id")).values()
        )
        == 3
    )


def test_type4_recovers_from_crashes(warehouse, shuffled, survive, either_rewrite):
    store = CrashingStore(warehouse.store(CURRENT, HISTORY))
    survive(
        partial(
            dimensions.maintain_type4, shuffled(FEED), store, CURRENT, HISTORY, CUSTOMER
        )
    )
    assert_equals_sql(
        union_type4_tables(store.snapshot()), warehouse, streams_sql.STREAM_SCD4
    )


def test_monitor_recovers_from_crashes(spark, warehouse, shuffled, survive):
    store = CrashingStore(warehouse.store())
    survive(
        partial(feed.monitor, shuffled(FEED), store, "t", CUSTOMER, sender="channel")
    )
    assert_equals_sql(store.read("t"), warehouse, streams_sql.STREAM_FEED_MONITOR)
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_collapse_bursts_recovers_from_crashes(
    warehouse, shuffled, survive, either_rewrite
):
    store = CrashingStore(warehouse.store())
    survive(partial(feed.collapse_bursts, shuffled(FEED), store, "t", CUSTOMER))
    bursts_df = store.read("t").drop("last_change")
    assert_equals_sql(bursts_df, warehouse, streams_sql.STREAM_EDIT_BURSTS)


def test_daily_totals_recover_from_crashes(warehouse, shuffled, survive):
    store = CrashingStore(warehouse.store())
    versions = warehouse.read(TYPE2)
    job = partial(facts.keep_daily_totals, shuffled(SHIPMENTS), versions, store, "t")
    survive(partial(job, CUSTOMER, city, at="shipped_at", amount="amount_cents"))
    assert_equals_sql(store.read("t"), warehouse, streams_sql.STREAM_SHIPMENTS_AS_OF)


def test_match_recent_changes_recovers_from_crashes(
    warehouse, shuffled, survive, either_rewrite
):
    store = CrashingStore(warehouse.store())
    job = partial(
        facts.match_recent_changes, shuffled(SHIPMENTS), shuffled(FEED), store, "t"
    )
    survive(partial(job, CUSTOMER, fact_id="shipment_id", at="shipped_at"))
    columns = "shipment_id", "customer_id", "change_id", "changed_at", "address"
    matches_df = store.read("t").select(*columns)
    assert_equals_sql(matches_df, warehouse, streams_sql.STREAM_SHIPMENTS_LATEST_CHANGE)


def test_landing_replays_uncommitted_batch_without_duplicates(
    spark, warehouse, shuffled, stream_settings, tmp_path
):
    landing_dir = tmp_path / "landed"
    job = partial(
        feed.land, shuffled(FEED), str(landing_dir), CUSTOMER, stream_settings
    )
    job().awaitTermination()
    commits_dir = tmp_path / "checkpoint" / "commits"
    for last_commit_file in commits_dir.glob(f"*{MICRO_BATCHES - 1}*"):
        last_commit_file.unlink()
    job().awaitTermination()
    landed_df = spark.read.parquet(str(landing_dir))
    expected_sql = (
        f"SELECT change_id, batch_date, status FROM ({streams_sql.STREAM_FEED_LANDING})"
    )
    assert_equals_sql(
        landed_df.select("change_id", "batch_date", "status"), warehouse, expected_sql
    )
    quarantined_df = spark.read.parquet(str(landing_dir / "zone=quarantine"))
    assert {row.status for row in quarantined_df.collect()} == {"null_key", "null_time"}
    assert (landing_dir / "zone=batches" / "batch_date=2024-06-01").is_dir()


def test_skewed_duplicates_are_partially_deduplicated_before_shuffle(
    spark, stream_settings, tmp_path
):
    skewed_df = spark.range(30_000, numPartitions=3).selectExpr(
        "least(id, 99) AS change_id"
    )
    skewed_df.write.parquet(str(tmp_path / "flood"))
    stream = spark.readStream.schema(skewed_df.schema).parquet(str(tmp_path / "flood"))
    query = stream_settings.start(
        spark, deduplicate_changes(stream, Feed()).writeStream.format("noop")
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 100
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_running_stream_applies_each_new_file_exactly_once(
    spark, store, tmp_path, either_rewrite
):
    day = date(2024, 6, 1)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    store.save("t", table(spark, TYPE2_SCHEMA, []))
    settings = StreamSettings(
        "files", str(tmp_path / "checkpoint"), interval="100 milliseconds"
    )
    query = dimensions.load_csv_folder(
        str(input_dir),
        CUSTOMER_CSV,
        store,
        "t",
        CUSTOMER,
        settings,
        quarantine="bad",
        load_date=day,
    )
    try:
        for file_name, lines in {
            "a.csv": "1,n,first\n1,n,second\n,n,x",
            "b.csv": "1,n,third",
        }.items():
            (tmp_path / file_name).write_text(f"CustomerID,Name,Address\n{lines}")
            (input_dir / file_name).hardlink_to(tmp_path / file_name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(store.read("t")) == to_multiset(
        [(1, "n", "second", day, day, False), (1, "n", "third", day, None, True)]
    )
    assert to_multiset(store.read("bad")) == to_multiset(
        [("a.csv", 4, ",n,x", "bad_key")]
    )
