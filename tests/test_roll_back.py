"""Test rolling back loads and replaying their batches."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dimledger import LoadRules, load_type4
from dimledger.jobs import upkeep
from dimledger.jobs.loads import load_type2_from_csv
from dimledger.plans.warehouse import CUSTOMER
from tests.support import (
    HISTORY_SCHEMA,
    BATCH_SCHEMA,
    RECORDS_SCHEMA,
    TYPE2_SCHEMA,
    to_multiset,
    table,
)

MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
JULY = date(2024, 7, 1)
CURRENT = [(1, "z", "z"), (2, "y", "y"), (2, "x", "x"), (3, "w", "w"), (None, "v", "v")]
HISTORY = [(1, "old", "old", MAY)]
INCOMING_RECORDS = [
    (row_no, key, "a", str(row_no)) for row_no, key in enumerate([1, 1, 2, 4, 4, None])
]


def seed_type4_tables(spark, store):
    store.save("now", table(spark, RECORDS_SCHEMA, CURRENT))
    store.save("past", table(spark, HISTORY_SCHEMA, HISTORY))
    return store


def load(store, rule, load_date=JUNE):
    batch = table(store.spark, BATCH_SCHEMA, INCOMING_RECORDS)
    rules = LoadRules(rule)
    load_kwargs = {"load_date": load_date, "batch_id": str(load_date)}
    return read_type4_tables(
        load_type4(store, "now", "past", batch, CUSTOMER, rules, **load_kwargs)
    )


def roll_back(store, load_date=JUNE):
    return read_type4_tables(
        upkeep.roll_back_type4(
            store, "now", "past", CUSTOMER, load_date, quarantine="aside"
        )
    )


def read_type4_tables(snapshot):
    return to_multiset(snapshot.read("now")), to_multiset(snapshot.read("past"))


@pytest.mark.parametrize("rule", ["last", "chain", "fanout", "rowwise"])
def test_type4_load_can_be_rolled_back_and_replayed(spark, store, rule):
    loaded = load(seed_type4_tables(spark, store), rule)
    assert roll_back(store) == (to_multiset(CURRENT), to_multiset(HISTORY))
    assert store.read("aside").isEmpty()
    assert load(store, rule) == loaded


def test_loads_roll_back_incrementally_and_earlier_batches_stay_applied(spark, store):
    june_state = load(seed_type4_tables(spark, store), "chain")
    load(store, "chain", JULY)
    assert roll_back(store, JULY) == june_state == load(store, "chain")
    assert roll_back(store, MAY) == (
        to_multiset([HISTORY[0][:3], *CURRENT[1:]]),
        to_multiset([]),
    )


def make_backlog_args(spark):
    """Build load arguments with the first record dated in June and the rest in July."""
    load_date = F.when(F.col("row_no") == 0, F.lit(JUNE)).otherwise(F.lit(JULY))
    batch = table(spark, BATCH_SCHEMA, INCOMING_RECORDS[:4]).withColumn(
        "day", load_date
    )
    load_kwargs = {"load_date": F.col("day"), "batch_id": "backlog"}
    return {
        "batch": batch,
        "dimension": CUSTOMER,
        "rules": LoadRules("chain", ("day",)),
        **load_kwargs,
    }


def test_type4_backlog_can_be_rolled_back_and_replayed(spark, store):
    loaded = read_type4_tables(
        load_type4(
            seed_type4_tables(spark, store), "now", "past", **make_backlog_args(spark)
        )
    )
    assert roll_back(store) == (to_multiset(CURRENT), to_multiset(HISTORY))
    assert (
        read_type4_tables(load_type4(store, "now", "past", **make_backlog_args(spark)))
        == loaded
    )


def make_backlog_iterator_args(spark):
    """Build the backlog load arguments with the batch as a single-use iterator of dicts."""
    load_kwargs = make_backlog_args(spark)
    return {
        **load_kwargs,
        "batch": (row.asDict() for row in load_kwargs["batch"].collect()),
    }


def test_type4_backlog_from_iterator_can_be_rolled_back_and_replayed(spark, store):
    loaded = read_type4_tables(
        load_type4(
            seed_type4_tables(spark, store),
            "now",
            "past",
            **make_backlog_iterator_args(spark),
        )
    )
    assert roll_back(store) == (to_multiset(CURRENT), to_multiset(HISTORY))
    assert (
        read_type4_tables(
            load_type4(store, "now", "past", **make_backlog_iterator_args(spark))
        )
        == loaded
    )


def test_csv_files_in_dated_folders_can_be_reloaded_after_rollback(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    for day, address in (JUNE, "Rome"), (JULY, "Oslo"):
        (landing_dir / str(day)).mkdir(parents=True)
        (landing_dir / str(day) / "data.csv").write_text(
            f"CustomerID,Name,Address\n1,a,{address}\n"
        )
    day = F.to_date(F.substring_index("file_name", "/", 1))

    def load_files():
        load_kwargs = {"quarantine": "aside", "load_date": day, "batch_id": "files"}
        rules = LoadRules("chain")
        return to_multiset(
            load_type2_from_csv(
                store, "t", str(landing_dir), None, CUSTOMER, rules, **load_kwargs
            )
        )

    store.save("t", table(spark, TYPE2_SCHEMA, []))
    expected = to_multiset(
        [(1, "a", "Rome", JUNE, JULY, False), (1, "a", "Oslo", JULY, None, True)]
    )
    assert load_files() == expected == load_files()
    assert upkeep.roll_back(store, "t", CUSTOMER, JUNE).isEmpty()
    assert load_files() == expected
