"""Check every combination of load rules against a row-by-row reference implementation."""

import itertools
import random
from datetime import date

import pytest

from dimledger import LoadRules
from dimledger.operators import type2, type4
from dimledger.plans.warehouse import CUSTOMER
from tests import row_by_row
from tests.support import (
    HISTORY_SCHEMA,
    BATCH_SCHEMA,
    RECORDS_SCHEMA,
    TYPE2_SCHEMA,
    to_multiset,
    table,
)

DAY, EARLIER = date(2024, 6, 1), date(2023, 1, 1)


def generate_rule_combinations(*untouched_policies):
    modes = [(mode, False) for mode in ("last", "chain", "fanout", "rowwise")]
    modes += [("last", True), ("chain", True)]
    for i, ((mode, skip_unchanged), untouched) in enumerate(
        itertools.product(modes, untouched_policies)
    ):
        null_keys = "skip" if i % 5 == 4 else "insert"
        rules = LoadRules(
            mode,
            untouched=untouched,
            null_keys=null_keys,
            skip_unchanged=skip_unchanged,
        )
        yield pytest.param(
            rules, id=f"{mode}-{untouched}-{null_keys}{'-changes' * skip_unchanged}"
        )


def generate_random_case(*extra_column_pools):
    """Generate stored rows and an incoming batch for about 300 keys.

    Each non-null key appears up to three times on each side, and values often repeat.
    """
    rng = random.Random(5)
    keys = [*range(300), None, None]
    values = [None, "a", "a", "b"]

    def generate_rows(*pools):
        return [
            (key, *(rng.choice(pool) for pool in pools))
            for key in keys
            for _ in range(rng.randrange(4))
        ]

    records = generate_rows(values, values)
    row_numbers = rng.sample(range(10_000), len(records))
    return generate_rows(values, values, *extra_column_pools), [
        (n, *row) for n, row in zip(row_numbers, records)
    ]


@pytest.mark.parametrize(
    "rules", list(generate_rule_combinations("keep", "drop", "close"))
)
def test_type2_merge_matches_reference(spark, rules):
    stored, batch = generate_random_case(
        [EARLIER], [None, EARLIER], [True, True, False, None]
    )
    result = type2.merge(
        table(spark, TYPE2_SCHEMA, stored),
        table(spark, BATCH_SCHEMA, batch),
        CUSTOMER,
        rules,
        DAY,
    )
    assert to_multiset(result.table) == to_multiset(
        row_by_row.type2(stored, batch, rules, DAY)
    )


@pytest.mark.parametrize("rules", list(generate_rule_combinations("keep", "drop")))
def test_type4_merge_matches_reference(spark, rules):
    stored, batch = generate_random_case()
    tables = (
        table(spark, RECORDS_SCHEMA, stored),
        table(spark, HISTORY_SCHEMA, []),
        table(spark, BATCH_SCHEMA, batch),
    )
    result = type4.merge(*tables, CUSTOMER, rules, DAY)
    expected_current, expected_archived = row_by_row.type4(stored, batch, rules, DAY)
    assert to_multiset(result.current) == to_multiset(expected_current)
    assert to_multiset(result.archived) == to_multiset(expected_archived)


@pytest.mark.parametrize(
    "options",
    [
        {"on_duplicate": "first"},
        {"on_duplicate": "last", "sequence": ()},
        {"on_duplicate": "fanout", "skip_unchanged": True},
        {"compare_as": str.lower},
    ],
)
def test_invalid_rules_are_rejected(options):
    with pytest.raises(ValueError):
        LoadRules(**options)
