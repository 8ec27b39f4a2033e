"""Evaluate the models on held-out data."""

import random
import string
from datetime import date, timedelta
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dimledger.learning.change_risk import predict_change_risk
from dimledger.learning.duplicate_matcher import propose_merges, score_pairs
from dimledger.learning.load_forecast import forecast_volumes
from dimledger.plans import estimates, identities
from dimledger.plans.warehouse import CUSTOMER, TYPE2, Warehouse
from tests.support import (
    TYPE2_SCHEMA,
    to_multiset,
    measure_bytes_written,
    fetch_sql_rows,
    table,
)

PEOPLE_SCHEMA = "id bigint, name string, address string"
SURVIVORS_SCHEMA = "id bigint, survivor_id bigint"


@pytest.fixture
def warehouse(spark, data_dir):
    return Warehouse(spark, str(data_dir / "sf0.1"))


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    n_positives = sum(labels)
    return (ranks[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(scores) - n_positives)
    )


def test_move_risk_beats_version_count_baseline_and_is_calibrated(spark, warehouse):
    version_counts_sql = f"""
        SELECT customer_id, count(*) FROM customer_scd2
        WHERE start_date <= DATE '{estimates.RISK_CUTOFF}' GROUP BY 1"""
    version_counts = dict(fetch_sql_rows(warehouse.folder, version_counts_sql))
    predictions = estimates.learn_move_risk(spark, warehouse.folder).collect()
    keys, moved, risks = map(list, zip(*predictions))
    baseline_auc = compute_roc_auc([version_counts[key] for key in keys], moved)
    assert compute_roc_auc(risks, moved) > baseline_auc
    assert fmean(risks) == pytest.approx(fmean(moved), abs=0.05)


def test_move_risk_does_not_leak_data_after_cutoff(warehouse):
    versions = warehouse.read(TYPE2)
    cutoff = estimates.RISK_CUTOFF
    end_date = F.when(F.col("end_date") <= cutoff, F.col("end_date"))
    versions_at_cutoff = versions.where(F.col("start_date") <= cutoff).withColumn(
        "end_date", end_date
    )
    cutoff_risks, full_history_risks = (
        to_multiset(
            predict_change_risk(df, CUSTOMER, "address", cutoff).drop("changed")
        )
        for df in (versions_at_cutoff.drop("is_current").repartition(5), versions)
    )
    assert cutoff_risks == full_history_risks


def test_forecast_beats_prior_year_mean_without_data_leakage(spark, warehouse):
    first_day, last_day = estimates.FORECAST_DAYS
    rows = estimates.learn_load_forecast(spark, warehouse.folder).collect()
    history_df = warehouse.read(TYPE2).where(F.col("start_date") < first_day)
    prior_year_mean = (
        history_df.where(F.col("start_date") >= first_day - timedelta(365)).count()
        / 365
    )
    assert len(rows) == (last_day - first_day).days + 1
    mae = fmean(abs(row.actual - row.expected) for row in rows)
    assert mae < 0.5 * fmean(abs(row.actual - prior_year_mean) for row in rows)
    history_only_forecast = forecast_volumes(history_df, CUSTOMER, first_day, last_day)
    assert to_multiset(history_only_forecast) == to_multiset(
        (row.load_date, 0, row.expected) for row in rows
    )


def test_forecast_training_includes_oldest_days(warehouse):
    versions = warehouse.read(TYPE2)
    filtered_versions = versions.where(F.col("start_date") != date(2020, 2, 3))
    forecasts = (
        to_multiset(forecast_volumes(df, CUSTOMER, *estimates.FORECAST_DAYS))
        for df in (versions, filtered_versions)
    )
    assert not next(forecasts) & next(forecasts)


def test_forecast_is_robust_to_bulk_load_in_short_history(spark):
    first_day = date(2024, 3, 1)
    days = [first_day - timedelta(n) for n in range(1, 60)] * 20 + [
        first_day - timedelta(30)
    ] * 5000
    versions = table(spark, "start_date date", [(day,) for day in days])
    forecast = forecast_volumes(
        versions, CUSTOMER, first_day, first_day + timedelta(14)
    ).collect()
    assert [row.expected for row in forecast] == pytest.approx([20] * 15, rel=0.2)


@pytest.mark.parametrize("rows", [[], [(1, "n", "a", date(2021, 1, 1), None, True)]])
def test_models_handle_empty_or_minimal_history(spark, rows):
    versions = table(spark, TYPE2_SCHEMA, rows)
    day = date(2023, 6, 1)
    risks = predict_change_risk(versions, CUSTOMER, "address", day)
    assert to_multiset(risks) == to_multiset([(1, False, 0.0)] * len(rows))
    assert 0 <= forecast_volumes(versions, CUSTOMER, day, day).first().expected < 1


def test_matcher_recovers_held_out_merges(spark, warehouse):
    merges_sql = """
        SELECT max(customer_id), max(target_id) FROM customer_requests
        WHERE kind = 'merge' AND customer_id <> target_id
            AND customer_id IN (SELECT customer_id FROM customer_scd2)
            AND target_id IN (SELECT customer_id FROM customer_scd2)
        GROUP BY customer_id ORDER BY 1"""
    requested = fetch_sql_rows(warehouse.folder, merges_sql)
    held_out = requested[::3]
    train_df = table(spark, SURVIVORS_SCHEMA, set(requested) - set(held_out))
    people_df = warehouse.read(TYPE2).withColumnRenamed("customer_id", "id")
    proposed = {
        frozenset(row[:2]) for row in propose_merges(people_df, train_df).collect()
    }
    recovered = proposed & set(map(frozenset, held_out))
    assert len(recovered) > 0.78 * len(held_out)
    assert len(proposed) < 0.15 * people_df.select("id").distinct().count()


def test_proposed_merges_are_distinct_scored_pairs(spark, messy_dir):
    rows = identities.learn_duplicate_matcher(spark, messy_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(
        row.target_id < row.customer_id and 0.5 <= row.score <= 1 for row in rows
    )


def test_matcher_scores_duplicates_far_apart_in_sort_order(spark):
    other_residents = [
        (n, f"m{n}m{n} n{n}m", "1 Tower Road, Oslo") for n in range(10, 60)
    ]
    duplicates = [
        (1, "anna zimmer", "1 Tower Road, Oslo"),
        (2, "zimmer anna", "1 Tower Road, Oslo"),
    ]
    scored_df = score_pairs(
        table(spark, PEOPLE_SCHEMA, other_residents + duplicates),
        table(spark, SURVIVORS_SCHEMA, []),
    )
    assert (2, 1) in to_multiset(scored_df.select("id", "target_id"))


def test_matcher_scores_all_pairs_sharing_address_part_and_name_token(spark):
    """All records are synthetic."""
    given_names = ["bob", *(letter * 5 for letter in "cdefghijklmnopq"), "robert"]
    people = [
        (n, f"{name} zimmer", "1 Tower Road, Oslo")
        for n, name in enumerate(given_names)
    ]
    scored_df = score_pairs(
        table(spark, PEOPLE_SCHEMA, people), table(spark, SURVIVORS_SCHEMA, [])
    )
    all_pairs = [(i, j) for i in range(len(given_names)) for j in range(i)]
    assert to_multiset(scored_df.select("id", "target_id")) == to_multiset(all_pairs)


def test_matcher_bytes_written_per_record_are_bounded(spark, tmp_path):
    """All records are synthetic."""
    rng = random.Random(6)
    names = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(2000)]
    people = [
        (n // 2, names[n // 2], f"{n} harbour road, town {n % 20}") for n in range(4000)
    ]
    tables = table(spark, PEOPLE_SCHEMA, people), table(spark, SURVIVORS_SCHEMA, [])
    assert measure_bytes_written(
        spark, tmp_path, lambda: score_pairs(*tables)
    ) < 1500 * len(people)


def test_matcher_has_high_precision_and_recall_on_ground_truth(spark):
    """Uses synthetic data: households share a surname and address, and full names often repeat."""
    rng = random.Random(5)

    def generate_words(count):
        return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]

    given_names = generate_words(40)
    surnames = generate_words(60)
    streets = generate_words(200)
    cities = generate_words(8)
    people = []
    for house_number in range(700):
        surname = rng.choice(surnames)
        address = f"{house_number} {rng.choice(streets)}, {rng.choice(cities)}"
        people += [
            (f"{name} {surname}", address)
            for name in rng.sample(given_names, rng.randint(1, 3))
        ]
    duplicate_to_original = {
        len(people) + i: original_id
        for i, original_id in enumerate(rng.sample(range(len(people)), 200))
    }
    people += [
        (people[original_id][0][: rng.choice([-1, None])], people[original_id][1])
        for original_id in duplicate_to_original.values()
    ]
    train_pairs, held_out = (
        set(list(duplicate_to_original.items())[offset::2]) for offset in (0, 1)
    )
    people_df = table(
        spark,
        PEOPLE_SCHEMA,
        [(person_id, *person) for person_id, person in enumerate(people)],
    )
    proposed = {
        row[:2]
        for row in propose_merges(
            people_df, table(spark, SURVIVORS_SCHEMA, train_pairs)
        ).collect()
    }
    assert len(proposed & held_out) > 0.95 * max(len(proposed), len(held_out))
