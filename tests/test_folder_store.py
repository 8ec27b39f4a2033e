import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from dimledger import CommitFailed, FolderStore, MissingColumns, load_type2, load_type4
from dimledger.jobs import upkeep
from dimledger.jobs.loads import load_type1_with_actions
from dimledger.jobs.upkeep import erase_keys
from dimledger.plans.drills import (
    SimulatedFailure,
    FaultInjectingStore,
    publish_while_reading,
)
from dimledger.plans.warehouse import CUSTOMER
from dimledger.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from dimledger.sources.files import list_names
from dimledger.sources.store import Append, Replace
from tests.support import (
    HISTORY_SCHEMA,
    RECORDS_SCHEMA,
    TYPE2_SCHEMA,
    to_multiset,
    fetch_sql_rows,
    table,
)

DAY = date(2024, 6, 1)


def make_address_update(address):
    return [{"customerid": 1, "name": "n", "address": address}]


@pytest.fixture
def pair(spark, store):
    current_df = table(spark, RECORDS_SCHEMA, [(1, "n", "0")])
    history_df = table(spark, HISTORY_SCHEMA, [])
    store.write({"now": Replace(current_df), "past": Replace(history_df)})
    return store


def test_failure_between_writes_preserves_last_committed_state(spark, pair):
    with pytest.raises(SimulatedFailure):
        failing_store = FaultInjectingStore(spark, pair.root)
        load_type4(
            failing_store,
            "now",
            "past",
            make_address_update("1"),
            CUSTOMER,
            batch_id="b",
        )
    assert len(pair.unused_folders()) == 1
    assert to_multiset(pair.read("now")) == to_multiset([(1, "n", "0")])
    assert pair.read("past").isEmpty()

    snapshot = load_type4(
        pair,
        "now",
        "past",
        make_address_update("1"),
        CUSTOMER,
        load_date=DAY,
        batch_id="b",
    )
    assert to_multiset(snapshot.read("past")) == to_multiset([(1, "n", "0", DAY)])


def test_concurrent_readers_see_consistent_snapshot_of_both_tables(spark, pair):
    def run_loads():
        for address in "123":
            load_type4(
                pair,
                "now",
                "past",
                make_address_update(address),
                CUSTOMER,
                load_date=DAY,
            )

    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(run_loads)
        while not future.done():
            snapshot = FolderStore(spark, pair.root).snapshot()
            assert (
                int(snapshot.read("now").first().address)
                == snapshot.read("past").count()
            )
        future.result()
    assert pair.snapshot(2).read("now").first().address == "1"


def test_publish_while_reading_reports_consistent_versions(spark, data_dir):
    folder = data_dir / "sf0.001"
    versions = sorted(publish_while_reading(spark, str(folder)).collect())
    assert [row.version for row in versions] == [1, 2, 3, 4]
    assert all(row.is_whole for row in versions)
    assert [(versions[0].history_rows,)] == fetch_sql_rows(
        folder, "SELECT count(*) FROM customer_scd4_history"
    )
    assert all(
        prev.history_rows < curr.history_rows
        for prev, curr in zip(versions, versions[1:])
    )


def test_publish_while_reading_detects_non_atomic_commits(spark, data_dir, monkeypatch):
    original_commit = FolderStore._commit

    def commit_tables_separately(store, base, changes, *args):
        for name, change in changes.items():
            base = original_commit(store, base, {name: change}, *args)
        return base

    monkeypatch.setattr(FolderStore, "_commit", commit_tables_separately)
    versions = sorted(publish_while_reading(spark, str(data_dir / "sf0.001")).collect())
    assert [row.is_whole for row in versions] == [True, False] * 3 + [True]


def test_closed_history_is_not_rewritten_by_later_loads(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, [(1, "n", "0", DAY, None, True)]))
    first_df = load_type2(store, "t", make_address_update("1"), CUSTOMER, load_date=DAY)
    second_df = load_type2(
        store, "t", make_address_update("2"), CUSTOMER, load_date=DAY
    )
    shared_files = set(first_df.inputFiles()) & set(second_df.inputFiles())
    assert to_multiset(
        spark.read.parquet(*shared_files).select("address")
    ) == to_multiset([("0",)])
    assert to_multiset(second_df.select("address")) == to_multiset(
        [("0",), ("1",), ("2",)]
    )


@pytest.mark.parametrize(
    "job",
    [
        upkeep.compact,
        partial(upkeep.repair, quarantine="q"),
        partial(upkeep.roll_back, first_bad_day=DAY),
    ],
    ids=["compact", "repair", "roll back"],
)
def test_load_after_maintenance_does_not_rewrite_closed_history(spark, store, job):
    first_start = date(2023, 1, 1)
    second_start = date(2024, 1, 1)
    rows = [
        (1, "n", "closed", first_start, second_start, False),
        (1, "n", "0", second_start, None, True),
    ]
    store.save("t", table(spark, TYPE2_SCHEMA, rows))
    maintained_df = job(store, "t", CUSTOMER)
    loaded_df = load_type2(
        store, "t", make_address_update("1"), CUSTOMER, load_date=DAY
    )
    shared_files = set(maintained_df.inputFiles()) & set(loaded_df.inputFiles())
    assert to_multiset(spark.read.parquet(*shared_files)) == to_multiset(rows[:1])


def test_every_file_is_either_referenced_or_reported_unused(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, [(1, "n", "0", DAY, None, True)]))
    for address in "12":
        loaded_df = load_type2(
            store, "t", make_address_update(address), CUSTOMER, load_date=DAY
        )
    referenced_files = {Path(urlparse(uri).path) for uri in loaded_df.inputFiles()}
    unused_files = {
        file
        for folder in store.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert unused_files == set(Path(store.root).rglob("*.parquet")) - referenced_files
    assert store.unused_folders(keep_versions=3) == []


def test_first_load_does_not_rewrite_adopted_history(spark, store, tmp_path):
    closed_row = (1, "n", "closed", DAY, DAY, False)
    null_flag_row = (1, "n", "unflagged", DAY, None, None)
    exported_df = table(
        spark, TYPE2_SCHEMA, [closed_row, null_flag_row, (1, "n", "0", DAY, None, True)]
    )
    exported_df.coalesce(1).write.parquet(str(tmp_path / "exported"))
    store.adopt({"t": str(tmp_path / "exported")})
    loaded_df = load_type2(
        store, "t", make_address_update("1"), CUSTOMER, load_date=DAY
    )
    written_rows = [(1, "n", "0", DAY, DAY, False), (1, "n", "1", DAY, None, True)]
    assert to_multiset(loaded_df) == to_multiset(
        [closed_row, null_flag_row, *written_rows]
    )
    assert to_multiset(
        spark.read.parquet(*map(str, Path(store.root).rglob("*.parquet")))
    ) == to_multiset(written_rows)
    assert to_multiset(
        spark.read.parquet(*loaded_df.where("is_current").inputFiles())
    ) == to_multiset(written_rows[1:])


def test_next_load_closes_appended_current_rows(spark, store):
    store.save("t", table(spark, TYPE2_SCHEMA, []))
    load_type2(store, "t", make_address_update("1"), CUSTOMER, load_date=DAY)
    store.write(
        {"t": Append(table(spark, TYPE2_SCHEMA, [(2, None, None, DAY, None, True)]))}
    )
    loaded_df = load_type2(
        store, "t", [{**make_address_update("2")[0], "customerid": 2}], CUSTOMER
    )
    assert to_multiset(
        loaded_df.select("customer_id", "address", "is_current")
    ) == to_multiset([(1, "1", True), (2, None, False), (2, "2", True)])


def test_commit_fails_on_concurrent_write_conflict(spark, pair):
    def update_with_concurrent_write(snapshot):
        pair.save("now", table(spark, RECORDS_SCHEMA, [(9, "won", None)]))
        return {"now": Replace(snapshot.read("now"))}

    with pytest.raises(CommitFailed):
        pair.update(update_with_concurrent_write)
    assert pair.read("now").first().name == "won"


@pytest.mark.parametrize("job", ["upsert", "placeholders"])
def test_job_with_stale_snapshot_fails_to_commit(spark, store, job, monkeypatch):
    store.save("t", table(spark, TYPE2_SCHEMA, []))

    def get_stale_snapshot():
        monkeypatch.undo()
        stale_snapshot = store.snapshot()
        store.write({})
        return stale_snapshot

    monkeypatch.setattr(store, "snapshot", get_stale_snapshot)
    with pytest.raises(CommitFailed):
        if job == "upsert":
            load_type1_with_actions(store, "t", make_address_update("1"), CUSTOMER)
        else:
            facts_df = table(spark, HISTORY_SCHEMA, [])
            upkeep.add_inferred_members(store, "t", facts_df, CUSTOMER, "modify_on")


def test_append_rejects_mismatched_column_types(spark, pair):
    int_key_df = table(
        spark, "customer_id int, name string, address string", [(2, "n", "a")]
    )
    with pytest.raises(CommitFailed, match="customer_id"):
        pair.write({"now": Append(int_key_df)})


def test_copied_store_reads_from_new_location(spark, pair, tmp_path):
    copied_store = FolderStore(
        spark, str(shutil.copytree(pair.root, tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in copied_store.read("now").inputFiles())
    assert copied_store.read("now").count() == 1


def test_erased_keys_are_absent_from_all_target_store_files(spark, pair, tmp_path):
    load_type4(pair, "now", "past", make_address_update("1"), CUSTOMER)
    erase_args = (
        ["now", "past"],
        table(spark, "customer_id bigint", [(1,)]),
        CUSTOMER.keys,
    )
    with pytest.raises(ValueError):
        erase_keys(pair, pair, *erase_args)
    target_store = FolderStore(spark, str(tmp_path / "clean"))
    erase_keys(pair, target_store, *erase_args)
    assert spark.read.parquet(
        *map(str, Path(target_store.root).rglob("*.parquet"))
    ).isEmpty()


def test_erasure_covers_all_tables_or_fails_on_missing_key_columns(
    spark, pair, tmp_path
):
    pair.save("log", table(spark, RECORDS_SCHEMA, [(1, "n", "a"), (2, "n", "a")]))
    pair.save("rejects", table(spark, "customerid bigint", [(1,), (2,)]))
    pair.save("seen", table(spark, "change_id bigint", [(1,)]))
    target_store = FolderStore(spark, str(tmp_path / "clean"))
    erase = partial(
        erase_keys, pair, target_store, ["now"], pair.read("now"), CUSTOMER.keys
    )
    with pytest.raises(MissingColumns, match="rejects"):
        erase()
    snapshot = erase(other_keys={"rejects": ["customerid"], "seen": []})
    remaining_ids = {
        name: [row[0] for row in snapshot.read(name).collect()]
        for name in snapshot.tables
    }
    assert remaining_ids == {
        "now": [],
        "past": [],
        "log": [2],
        "rejects": [2],
        "seen": [1],
    }


def test_replayed_batch_does_not_restore_erased_rows(spark, pair, tmp_path):
    load_type4(pair, "now", "past", make_address_update("1"), CUSTOMER, batch_id="june")
    target_store = FolderStore(spark, str(tmp_path / "clean"))
    erase_keys(pair, target_store, ["now", "past"], pair.read("now"), CUSTOMER.keys)
    snapshot = load_type4(
        target_store, "now", "past", make_address_update("1"), CUSTOMER, batch_id="june"
    )
    assert snapshot.read("now").isEmpty()


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_folder = create_scratch_folder(spark, "test")
    with scratch_scope(spark):
        inner_folder = create_scratch_folder(spark, "test")
    remaining_names = list_names(spark, get_checkpoint_folder(spark))
    assert Path(outer_folder).name in remaining_names
    assert Path(inner_folder).name not in remaining_names
