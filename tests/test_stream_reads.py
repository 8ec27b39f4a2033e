"""Test that streaming jobs compute each micro-batch step once, regardless of the input data.

All names and addresses are synthetic.
"""

from datetime import datetime
from functools import partial

import pytest

from dimledger.operators.hot_keys import HOT_ROWS_SETTING, SortedHotKeys
from dimledger.operators.temporal_joins import as_of_join
from dimledger.plans.warehouse import CUSTOMER
from dimledger.sources import folder_store
from dimledger.sources.store import Append, Snapshot
from dimledger.streaming import dimensions, facts
from dimledger.streaming.runner import StreamSettings
from tests.support import (
    HISTORY_SCHEMA,
    RECORDS_SCHEMA,
    TYPE3_SCHEMA,
    to_multiset,
    measure_rows_read,
    settings,
    table,
)

CHANGES_SCHEMA = (
    "change_id bigint, customerid bigint, name string, address string, "
    "changed_at timestamp_ntz, received_at timestamp_ntz"
)
FACTS_SCHEMA = "shipment_id bigint, customer_id bigint, shipped_at timestamp_ntz"


def june_timestamp(day, hour=0):
    return datetime(2024, 6, day, hour)


class FileStreamSource:
    """A streaming source backed by a folder of Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, rows):
        table(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def changes(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "changes", CHANGES_SCHEMA)


@pytest.fixture
def shipments(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "shipments", FACTS_SCHEMA)


@pytest.fixture
def resume(tmp_path):
    def run(job):
        query = job(CUSTOMER, StreamSettings("test", str(tmp_path / "checkpoint")))
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def matching(shipments, changes, store):
    job = partial(
        facts.match_recent_changes, shipments.stream, changes.stream, store, "t"
    )
    return partial(job, fact_id="shipment_id", at="shipped_at")


@pytest.fixture
def passes(spark, changes, resume, tmp_path):
    """Return a function that measures how many times a job reads a micro-batch.

    The batch has 100 keys and is large enough to trigger hot key detection.
    """

    def count_passes(job):
        n_changes = 4000
        changes.deliver(
            [
                (n, n % 100, "n", str(n), june_timestamp(1), june_timestamp(1))
                for n in range(n_changes)
            ]
        )
        with settings(spark, {HOT_ROWS_SETTING: "50"}):
            return measure_rows_read(spark, tmp_path, lambda: resume(job)) / n_changes

    return count_passes


@pytest.mark.parametrize("kind", [folder_store.Version, Snapshot])
def test_write_ahead_rows_are_visible_only_after_commit(spark, store, kind):
    old_row = (1, "n", "a")
    new_row = (None, None, "b")
    store.save("t", table(spark, RECORDS_SCHEMA, [old_row]))
    change = kind.write_ahead(
        store.snapshot(), "t", Append(table(spark, RECORDS_SCHEMA, [new_row, new_row]))
    )
    assert to_multiset(change.rows) == to_multiset([new_row, new_row])
    assert to_multiset(store.read("t")) == to_multiset([old_row])
    assert to_multiset(store.write({"t": change}).read("t")) == to_multiset(
        [old_row, new_row, new_row]
    )


def test_folder_store_reuses_write_ahead_files_on_commit(spark, store):
    change = store.snapshot().write_ahead(
        "t", Append(table(spark, RECORDS_SCHEMA, [(1, "n", "a")]))
    )
    assert len(store.unused_folders()) == 1
    assert set(store.write({"t": change}).read("t").inputFiles()) == set(
        change.rows.inputFiles()
    )
    assert store.unused_folders() == []


@pytest.mark.parametrize("heavy", [[(None, 1)], [(1, None)], [(None, 1), (1, 1)]])
def test_sorted_hot_keys_classifies_all_rows_including_null_keys(spark, heavy):
    keys = [(a, b) for a in (None, 1, 2) for b in (None, 1)]
    df = table(spark, "a bigint, b bigint", keys)
    hot_keys = SortedHotKeys(
        df, ["a", "b"], known=[(list(key), 10**6) for key in heavy]
    )
    assert to_multiset(df.select("*", hot_keys.is_hot)) == to_multiset(
        (*key, key in heavy) for key in keys
    )


def test_as_of_join_rereads_only_pages_with_hot_keys(spark, tmp_path):
    n_rows = 200_000
    n_hot = 10_000
    folder = str(tmp_path / "sorted")
    ids_df = spark.range(n_rows, numPartitions=1)
    ids_df.selectExpr(f"greatest(id, {n_hot}) AS key", "id AS time").write.parquet(
        folder
    )
    df = spark.read.parquet(folder)

    def run_join():
        time_columns = {"fact_time": df["time"], "event_time": df["time"]}
        joined_df = as_of_join(df, df, ["key"], **time_columns, name="event")
        assert joined_df.where("event.time = time").count() == n_rows

    with settings(spark, {HOT_ROWS_SETTING: str(n_hot // 2)}):
        assert measure_rows_read(spark, tmp_path, run_join) < 2.5 * 2 * n_rows


def test_matching_reads_micro_batch_once_per_log(shipments, changes, resume, matching):
    for day in (1, 2):
        shipments.deliver([(day, 1, june_timestamp(day, 12))])
        changes.deliver([(day, 1, "n", "a", june_timestamp(day), june_timestamp(day))])
        assert [
            source.numInputRows for source in resume(matching).lastProgress.sources
        ] == [2, 2]


def test_matching_handles_nulls_duplicates_and_idle_streams(
    shipments, changes, store, resume, matching
):
    def run_and_collect_matches():
        resume(matching)
        return to_multiset(
            store.read("t").select("shipment_id", "change_id", "address")
        )

    shipments.deliver(
        [
            (1, 1, june_timestamp(2)),
            (1, 1, june_timestamp(2)),
            (2, None, june_timestamp(2)),
            (3, 2, june_timestamp(2, 1)),
        ]
    )
    assert run_and_collect_matches() == to_multiset([])
    duplicate = 10, 1, "n", "a", june_timestamp(1), june_timestamp(3)
    invalid_changes = [
        (11, None, "n", "b", june_timestamp(2), june_timestamp(3)),
        (12, 2, "n", "c", None, june_timestamp(3)),
    ]
    changes.deliver(
        [
            duplicate,
            duplicate,
            *invalid_changes,
            (13, 2, "n", "too early", june_timestamp(1), june_timestamp(3)),
        ]
    )
    assert run_and_collect_matches() == to_multiset([(1, 10, "a")] * 2)
    changes.deliver(
        [duplicate, (14, 1, None, None, june_timestamp(1), june_timestamp(4))]
    )
    assert run_and_collect_matches() == to_multiset([(1, 14, None)] * 2)
    changes.deliver([])
    assert run_and_collect_matches() == to_multiset([(1, 14, None)] * 2)


def make_type4_job(changes, store, initial_rows):
    store.save("now", table(store.spark, RECORDS_SCHEMA, initial_rows))
    store.save("past", table(store.spark, HISTORY_SCHEMA, []))
    return partial(dimensions.maintain_type4, changes.stream, store, "now", "past")


def test_type4_detects_new_and_hot_keys_once_per_batch(changes, store, passes):
    assert (
        passes(make_type4_job(changes, store, [(key, "n", "a") for key in range(100)]))
        < 7
    )


def test_type4_handles_nulls_duplicates_and_out_of_order_changes(
    changes, store, resume, either_path
):
    null_key_row = None, "n", "keyless"
    job = make_type4_job(changes, store, [(1, "n", "a"), (1, "n", "a"), null_key_row])
    duplicate = 12, 1, None, None, None, june_timestamp(2)
    micro_batches = (
        [
            duplicate,
            duplicate,
            (13, None, "n", "x", june_timestamp(2), june_timestamp(2)),
            (14, 2, "m", "b", None, june_timestamp(2)),
        ],
        [],
        [duplicate, (15, 2, "m", "c", june_timestamp(1), june_timestamp(2))],
        [
            (11, 1, "n", "overtaken", june_timestamp(2), june_timestamp(2)),
            (16, 3, None, "d", june_timestamp(3), june_timestamp(3)),
        ],
    )
    for rows in micro_batches:
        changes.deliver(rows)
        resume(job)
    expected_current = [
        *[(1, None, None)] * 2,
        (2, "m", "c"),
        (3, None, "d"),
        null_key_row,
    ]
    expected_archived = [*[(1, "n", "a"), (1, "n", "overtaken")] * 2, (2, "m", "b")]
    assert to_multiset(store.read("now")) == to_multiset(expected_current)
    assert to_multiset(store.read("past")) == to_multiset(
        (*row, june_timestamp(2).date()) for row in expected_archived
    )


def make_type3_job(changes, store, initial_rows):
    store.save("t", table(store.spark, TYPE3_SCHEMA, initial_rows))
    return partial(dimensions.maintain_type3, changes.stream, store, "t")


def test_type3_limits_scans_of_target_and_landmarks_tables(
    spark, changes, store, resume, tmp_path
):
    n_keys = 2000
    job = make_type3_job(
        changes, store, [(key, "n", "a", None) for key in range(n_keys)]
    )
    changes.deliver(
        [
            (key, key, "n", "b", june_timestamp(1), june_timestamp(1))
            for key in range(n_keys)
        ]
    )
    with settings(spark, {HOT_ROWS_SETTING: "50"}):
        assert measure_rows_read(spark, tmp_path, lambda: resume(job)) <= 11 * n_keys


@pytest.mark.parametrize(
    "striking_ratio", [0, 10**9], ids=["single rows", "whole tables"]
)
def test_type3_handles_nulls_duplicates_and_backdated_changes(
    changes, store, resume, split_everything, monkeypatch, striking_ratio
):
    monkeypatch.setattr(folder_store, "MIN_STRIKING_RATIO", striking_ratio)
    monkeypatch.setattr(folder_store, "MAX_STRUCK_SHARE", 9)
    unchanged_rows = [(None, "n", "keyless", None), (3, "n", "c", "b")]
    job = make_type3_job(changes, store, [*[(1, "n", "a", None)] * 20, *unchanged_rows])
    duplicate = 12, 1, None, None, june_timestamp(2), june_timestamp(2)
    invalid_changes = [
        (13, None, "n", "x", june_timestamp(2), june_timestamp(2)),
        (14, 3, "n", "x", None, june_timestamp(2)),
    ]
    micro_batches = (
        [
            duplicate,
            duplicate,
            *invalid_changes,
            (15, 2, "second", "b", june_timestamp(2), june_timestamp(2)),
        ],
        [],
        [
            duplicate,
            (16, 2, "first", "backdated", june_timestamp(1), june_timestamp(3)),
        ],
    )
    for rows in micro_batches:
        changes.deliver(rows)
        resume(job)
    upserted_rows = [*[(1, "n", None, "a")] * 20, (2, "first", "b", "backdated")]
    assert to_multiset(store.read("t")) == to_multiset(
        [*upserted_rows, *unchanged_rows]
    )
    assert to_multiset(store.read("t_landmarks").select("change_id")) == to_multiset(
        [(12,), (15,), (16,)]
    )
