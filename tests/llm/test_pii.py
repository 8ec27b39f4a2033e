"""Tests for PII pseudonymization. All names, addresses, numbers and keys are synthetic."""

import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from dimledger.llm import pii, plans
from dimledger.llm.person_names import FEMALE, MALE, SCRIPTS
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import to_multiset, fetch_sql_rows

KEY = b"made-up key"
LATIN, CYRILLIC, _ = SCRIPTS
TEXTS = {
    1: "Maria Garcia (Maria.G7@mail.example.com) called +1 (407) 555-7710 from 74.124.8.205.",
    2: "Ms. Garcia, or MARIA.G7@MAIL.EXAMPLE.COM, +1-407-555-7710; John is bo@mail.example.com",
    3: "Cards 4111 1111 1111 1111 and 4111111111111111, SSN 078-05-1120, +49 30 1234567!!",
    4: "Ольга Петрова пишет с ольга@почта.рф",
    5: "Version 2.0.1, the year 2024, Johnson's 1.2.3.4.5 and ed85aea7af1234567890123456ab stay.",
    6: "nothing " * 200_000 + "bo@mail.example.com",
    # These formats have few possible values, so many initial surrogate candidates collide.
    7: " ".join(f"{letter}@x.io" for letter in "abcdefghijklmnopqrstuvwxyz0123456789"),
    8: " ".join(
        f"1.{a}.{b}.{c}" for a in range(4) for b in range(10) for c in range(10)
    ),
    9: ", ".join(CYRILLIC.given_names[MALE].split()),
}
ROWS = [*TEXTS.items(), (1, TEXTS[1]), (None, TEXTS[2]), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def replaced(spark):
    docs_df = add_conflicting_columns(create_documents_df(spark, ROWS), "replacements")
    return pii.replace_personal_data(docs_df, KEY).collect()


@pytest.fixture(scope="module")
def made(replaced):
    return {
        row.doc_id: [replacement.surrogate for replacement in row.replacements]
        for row in replaced
    }


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_replaces_only_pii_mentions(replaced, made):
    texts = {row.doc_id: row.text for row in replaced}
    assert texts[1] == "{} {} ({}) called {} from {}.".format(*made[1])
    assert texts[6] == "nothing " * 200_000 + made[2][-1]
    unchanged_rows = (row[:2] for row in replaced if not row.replacements)
    assert to_multiset(unchanged_rows) == to_multiset([(5, TEXTS[5]), *EDGE_CASE_ROWS])
    assert len(replaced) == len(ROWS) and preserves_conflicting_columns(replaced)


def test_surrogates_preserve_format(made):
    originals = "Maria.G7@mail.example.com", "+1 (407) 555-7710", "74.124.8.205"
    originals += (
        "4111 1111 1111 1111",
        "4111111111111111",
        "078-05-1120",
        "+49 30 1234567",
    )
    for original, surrogate in zip(originals, made[1][2:] + made[3], strict=True):
        assert shape(surrogate) == shape(original) and surrogate != original
    assert made[3][3].startswith("+49") and max(map(int, made[1][4].split("."))) < 256
    card_digits = [int(digit) for digit in made[3][1]]
    luhn_sum = sum(card_digits[1::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[::2]
    )
    assert card_digits[0] == 4 and luhn_sum % 10 == 0


def test_surrogate_names_preserve_gender_and_script(made):
    assert made[1][0] in LATIN.given_names[FEMALE].split() and made[1][0] != "Maria"
    assert made[2][3] in LATIN.given_names[MALE].split() and made[2][3] != "John"
    given_name, family_name, email = made[4]
    assert given_name in CYRILLIC.given_names[FEMALE].split() and re.fullmatch(
        "[А-Я][а-я]+ова", family_name
    )
    assert re.fullmatch(r"[а-я]{5}@[а-я]{5}\.рф", email)


def test_same_entity_maps_to_same_surrogate(made):
    _, family_name, email, phone, _ = made[1]
    assert made[2][:2] == [family_name, email.upper()]
    assert re.findall(r"\d", made[2][2]) == re.findall(r"\d", phone)
    assert made[3][0].replace(" ", "") == made[3][1]
    assert made[2][-1].split("@")[1] == email.split("@")[1]


def test_replaces_all_occurrences_of_family_name_within_document(spark):
    texts = [
        "Garcia came. Maria Garcia called. GARCIA left Garcia's keys to the Garcias.",
        "Dr. Brown's dog is brown, says Brown.",
        "Ms. Lee met Mr. Lee-Park. Lee-Park left, and so did Lee.",
        "Ольга Петрова пишет. ПЕТРОВА ушла.",
        "Brown is a colour.",
    ]
    rows = pii.replace_personal_data(
        create_documents_df(spark, list(enumerate(texts))), KEY
    ).collect()
    rows.sort(key=lambda row: row.doc_id)
    surrogates = [
        [replacement.surrogate for replacement in row.replacements] for row in rows
    ]
    family_name, given_name = surrogates[0][:2]
    assert [row.text for row in rows] == [
        f"{family_name} came. {given_name} {family_name} called. {family_name.upper()} left {family_name}'s keys"
        " to the Garcias.",
        "Dr. {0}'s dog is brown, says {0}.".format(*surrogates[1]),
        "Ms. {0} met Mr. {1}. {1} left, and so did {0}.".format(*surrogates[2]),
        f"{surrogates[3][0]} {surrogates[3][1]} пишет. {surrogates[3][1].upper()} ушла.",
        texts[4],
    ]


@pytest.mark.parametrize("crowded", [7, 8, 9])
def test_surrogates_are_unique_and_disjoint_from_originals(made, crowded):
    originals = TEXTS[crowded].replace(",", "").split()
    assert len(set(made[crowded]) - set(originals)) == len(originals)


def test_surrogates_depend_on_key_but_not_partitioning(spark, replaced):
    docs_df = create_documents_df(
        spark, [row for row in ROWS[::-1] if row[0] != 6]
    ).repartition(3)
    same_key_df = pii.replace_personal_data(docs_df, KEY).select("doc_id", "text")
    assert to_multiset(same_key_df) == to_multiset(
        row[:2] for row in replaced if row.doc_id != 6
    )
    (other_key_row,) = pii.replace_personal_data(
        create_documents_df(spark, [(3, TEXTS[3])]), b"other"
    ).collect()
    assert other_key_row.text not in {row.text for row in replaced}


def test_no_original_pii_remains_in_sample_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    pii_pattern = re.compile(
        r"\d\d@[\w.]+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )

    def find_mentions(rows):
        return [mention for (text,) in rows for mention in pii_pattern.findall(text)]

    before = find_mentions(fetch_sql_rows(folder, "SELECT text FROM documents"))
    after = find_mentions(plans.surrogate_texts(spark, folder).select("text").collect())
    assert len(after) == len(before) > 500
    assert not set(before) & set(after)


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_seed_matches_standard_library(spark, key):
    (seed,) = spark.range(1).select(pii._hmac(key, F.lit("é"))).first()
    assert seed == hmac.new(key, "é".encode(), hashlib.sha256).hexdigest()
