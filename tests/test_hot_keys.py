"""Tests that skew-aware joins and scans match plain Spark while splitting hot keys across partitions."""

import itertools
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimledger import LoadRules
from dimledger.functions.compare import nulls_last
from dimledger.operators import sequence, type4
from dimledger.operators.hot_keys import HOT_ROWS_SETTING, HotKeys
from dimledger.operators.joins import lookup_join, many_to_many_join
from dimledger.operators.temporal_joins import as_of_join, as_of_lookup, overlap_join
from dimledger.plans.warehouse import CUSTOMER
from dimledger.scratch import get_checkpoint_folder
from dimledger.sources.files import list_names
from tests.support import (
    HISTORY_SCHEMA,
    BATCH_SCHEMA,
    RECORDS_SCHEMA,
    FORCE_SKEW_HANDLING_CONF,
    to_multiset,
    get_executed_plan,
    settings,
    table,
)


def generate_skewed_rows(num_rows, seed):
    """Generate (key, position, value) rows in which 1 and null are hot keys."""
    rng = random.Random(seed)
    keys = [rng.choice([1, None, rng.randrange(2, 40)]) for _ in range(num_rows)]
    return [
        (key, n, rng.choice([None] * 12 + [rng.randrange(99)]))
        for n, key in enumerate(keys)
    ]


def get_max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def a_third_in_one_key(spark):
    """Yield 90,000 rows, a third of them identical, with Spark configured to expose partition skew."""
    skew_conf = {
        **FORCE_SKEW_HANDLING_CONF,
        HOT_ROWS_SETTING: "2000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, skew_conf):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        yield spark.range(90_000, numPartitions=32).select(
            key.alias("k"), key.alias("v")
        )


def test_scan_matches_native_window_functions(spark, either_path):
    df = table(spark, "k int, n int, v int", generate_skewed_rows(600, 1))
    value_col = F.col("v")
    window = Window.partitionBy("k").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = Window.partitionBy("k")
    cases = {
        "a": (sequence.lag_value("v"), F.lag("v").over(window)),
        "b": (sequence.lead_value("v"), F.lead("v").over(window)),
        "c": (
            sequence.last_non_null_before(value_col),
            F.last("v", True).over(preceding_window),
        ),
        "d": (sequence.max_before(value_col), F.max("v").over(preceding_window)),
        "e": (sequence.min_before(value_col), F.min("v").over(preceding_window)),
        "f": (sequence.row_index(), F.row_number().over(window) - 1),
        "g": (sequence.group_max(value_col), F.max("v").over(group_window)),
        "h": (sequence.group_min(value_col), F.min("v").over(group_window)),
        "i": (sequence.group_size(), F.count("*").over(group_window)),
    }
    scanned_df = sequence.scan(
        df, ["k"], ["n"], {name: pair[0] for name, pair in cases.items()}
    )
    assert to_multiset(scanned_df) == to_multiset(
        df.withColumns({name: pair[1] for name, pair in cases.items()})
    )


def test_chunked_scan_preserves_order_for_mixed_column_types(spark, split_everything):
    rng = random.Random(10)
    values_by_column = [
        [None, date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31)],
        [
            None,
            *(datetime(2024, 3, 10, 2, 30, 0, micros) for micros in (0, 1, 999_999)),
        ],
        [None, "", " ", 'a"', "a\\", "a\n", "\uff21", "\U0001f33f"],
        [None, Decimal("-0.01"), Decimal("10.50")],
    ]
    rows = [(None, *map(rng.choice, values_by_column), n) for n in range(800)]
    rows = table(
        spark,
        "k string, a date, b timestamp_ntz, c string, d decimal(4,2), n int",
        rows,
    )
    order_cols = nulls_last("a", "b", "c", "d", "n")
    scanned_df = sequence.scan(rows, ["k"], order_cols, {"nth": sequence.row_index()})
    expected_index = (
        F.row_number().over(Window.partitionBy("k").orderBy(*order_cols)) - 1
    )
    assert to_multiset(scanned_df.select("n", "nth")) == to_multiset(
        rows.select("n", expected_index)
    )


def test_chained_measures_and_filters_shuffle_once_without_checkpointing(
    spark, split_everything
):
    df = table(spark, "k int, n int, v int", generate_skewed_rows(600, 1))
    window = Window.partitionBy("k").orderBy("n")
    value_changed = ~F.equal_null("v", "before")
    initial_checkpoints = list_names(spark, get_checkpoint_folder(spark))
    runs_df = (
        sequence.OrderedRows.of(df, ["k"], ["n"])
        .measure({"before": sequence.lag_value("v")})
        .where(value_changed)
        .measure({"until": sequence.lead_value("n")})
        .rows
    )
    run_starts_df = df.withColumn("before", F.lag("v").over(window)).where(
        value_changed
    )
    assert to_multiset(runs_df) == to_multiset(
        run_starts_df.withColumn("until", F.lead("n").over(window))
    )
    assert (
        get_executed_plan(runs_df)
        .split("BroadcastQueryStage")[0]
        .count("Exchange hash")
        == 1
    )
    assert list_names(spark, get_checkpoint_folder(spark)) == initial_checkpoints


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, split_everything, how):
    df = table(spark, "k int, n int, v int", generate_skewed_rows(300, 2))
    lookup_df = table(
        spark, "k bigint, label string", [(1, "hot"), (None, "none"), (2**40, "far")]
    )
    assert to_multiset(lookup_join(df, lookup_df, ["k"], how)) == to_multiset(
        df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_native_join_when_both_sides_are_skewed(
    spark, split_everything, how
):
    left_df = table(spark, "k int, n int, v int", generate_skewed_rows(120, 3))
    right_df = table(spark, "k int, m int, w int", generate_skewed_rows(90, 4))
    assert to_multiset(many_to_many_join(left_df, right_df, ["k"], how)) == to_multiset(
        left_df.join(right_df, "k", how)
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_high_fanout_key_is_split_across_partitions(spark, broadcast_bytes):
    duplicates_df = spark.range(2100, numPartitions=1).select(
        F.greatest("id", F.lit(1999)).alias("k")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        joined_df = many_to_many_join(duplicates_df, duplicates_df, ["k"], "left")
        assert joined_df.count() == 2000 * 2000 + 100
        assert get_max_partition_fraction(joined_df) < 1 / 3


def test_rowwise_archive_is_partitioned_according_to_output_size(spark):
    current_df = table(spark, RECORDS_SCHEMA, [(1, "n", "old")] * 150).coalesce(1)
    batch_df = table(
        spark, BATCH_SCHEMA, [(n, 1, "n", "new") for n in range(20)]
    ).coalesce(1)
    history_df = table(spark, HISTORY_SCHEMA, [])
    rules = LoadRules("rowwise")
    archived_df = type4.merge(
        current_df, history_df, batch_df, CUSTOMER, rules, date(2024, 6, 1)
    ).archived
    assert archived_df.count() == 20 * 150 * 150
    assert get_max_partition_fraction(archived_df) < 1 / 3


def test_only_skewed_keys_are_detected_as_hot(a_third_in_one_key):
    hot_keys = HotKeys(a_third_in_one_key, ["k"])
    assert to_multiset(
        a_third_in_one_key.where(hot_keys.is_hot).select("k").distinct()
    ) == to_multiset([(0,)])
    assert not HotKeys(a_third_in_one_key.where("k > 0"), ["k"])


def test_lookup_join_distributes_exact_duplicates_across_partitions(
    spark, a_third_in_one_key
):
    lookup_df = spark.range(90_000).toDF("k")
    assert get_max_partition_fraction(a_third_in_one_key.join(lookup_df, "k")) > 0.33
    assert (
        get_max_partition_fraction(
            lookup_join(a_third_in_one_key, lookup_df, ["k"], "inner")
        )
        < 0.12
    )


def test_scan_distributes_exact_duplicates_across_partitions(a_third_in_one_key):
    scanned_df = sequence.scan(
        a_third_in_one_key, ["k"], ["v"], {"n": sequence.row_index()}
    )
    assert get_max_partition_fraction(scanned_df.where("n >= 0")) < 0.12
    assert scanned_df.where("k = 0").agg(F.count_distinct("n"), F.max("n")).first() == (
        30_000,
        29_999,
    )


def test_scan_distributes_distinct_hot_key_rows_across_partitions(
    spark, a_third_in_one_key
):
    df = spark.range(90_000).withColumn("k", F.when(F.col("id") >= 30_000, F.col("id")))
    scanned_df = sequence.scan(df, ["k"], ["id"], {"n": sequence.row_index()})
    assert get_max_partition_fraction(scanned_df.where("n >= 0")) < 0.12
    assert scanned_df.where("k IS NULL AND n = id").count() == 30_000


def test_as_of_lookup_distributes_hot_key_facts_across_partitions(
    spark, a_third_in_one_key
):
    events_df = table(spark, "k bigint, since bigint", [(0, -1), (0, 1)])
    time_cols = {"fact_time": F.col("v"), "event_time": F.col("since")}
    joined_df = as_of_lookup(
        a_third_in_one_key, events_df, ["k"], **time_cols, name="event"
    )
    assert (
        get_max_partition_fraction(joined_df.where("event IS NULL OR event.since < 0"))
        < 0.12
    )
    assert joined_df.where("event.since = -1").count() == 30_000


@pytest.mark.parametrize("join", [as_of_join, as_of_lookup])
def test_as_of_join_matches_latest_event_at_or_before_each_fact(
    spark, either_path, join
):
    facts = [(key, n // 4) for key, n, _ in generate_skewed_rows(400, 5)]
    events = [(key, n) for key, n, _ in generate_skewed_rows(100, 6)]
    joined_df = join(
        table(spark, "k int, at int", facts),
        table(spark, "k int, since int", events),
        ["k"],
        fact_time=F.col("at"),
        event_time=F.col("since"),
        name="event",
    )

    def get_latest_event_time(key, fact_time):
        return max(
            (n for k, n in events if k == key and key is not None and n <= fact_time),
            default=None,
        )

    assert to_multiset(joined_df.select("k", "at", "event.since")) == to_multiset(
        (*fact, get_latest_event_time(*fact)) for fact in facts
    )


def test_overlap_join_finds_each_overlapping_pair_once(spark, either_path):
    rng = random.Random(7)

    def generate_periods(seed):
        starts = (
            (key, rng.randrange(-50, 500))
            for key, _, _ in generate_skewed_rows(400, seed)
        )
        return [
            (key, start, start + rng.choice([-1, 0, 1, 5, 40, 2**32]))
            for key, start in starts
        ]

    left_rows = generate_periods(8)
    right_rows = generate_periods(9)
    period_cols = (F.col("s"), F.col("e"))
    joined_df = overlap_join(
        table(spark, "k int, s bigint, e bigint", left_rows),
        table(spark, "k int, s bigint, e bigint", right_rows),
        ["k"],
        left_period=period_cols,
        right_period=period_cols,
    )
    intersections = (
        (a[0], max(a[1], b[1]), min(a[2], b[2]))
        for a, b in itertools.product(left_rows, right_rows)
        if a[0] is not None and a[0] == b[0]
    )
    assert to_multiset(joined_df.select("k", "since", "until")) == to_multiset(
        p for p in intersections if p[1] < p[2]
    )
