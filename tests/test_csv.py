import csv as standard_csv
import gzip
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from dimledger import (
    CsvDelivery,
    CsvLayout,
    LoadRules,
    load_csv_dimensions,
    load_type2_from_csv,
)
from dimledger.plans.warehouse import CUSTOMER, CUSTOMER_CSV
from dimledger.sources import csv
from dimledger.streaming.dimensions import load_csv_folder
from dimledger.streaming.runner import StreamSettings
from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    TYPE2_SCHEMA,
    to_multiset,
    settings,
    table,
)


def parse_csv_folder(spark, path, layout=CUSTOMER_CSV):
    return csv.parse(csv.read_folder(spark, str(path)), layout)


def test_multi_split_file_round_trips_with_line_numbers(spark, tmp_path):
    rng = random.Random(3)

    def generate_field():
        return "".join(rng.choices('ab ,"\\\té\U0001f33f', k=rng.randrange(6))) or None

    records = [(key, generate_field(), generate_field()) for key in range(600)] + [
        (600, '",' * 30_000, None)
    ]
    with open(tmp_path / "a b+%.csv", "w", encoding="utf-8-sig", newline="") as file:
        standard_csv.writer(file).writerows([CUSTOMER_CSV.columns, *records])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert to_multiset(parse_csv_folder(spark, tmp_path).records) == to_multiset(
            ("a b+%.csv", line_no, *record) for line_no, record in enumerate(records, 2)
        )


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    lines = [
        "CustomerID,Name,Address",
        *(f"{line_no},n,a" for line_no in range(2, 900)),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with settings(
        spark, {**FORCE_SKEW_HANDLING_CONF, "spark.sql.files.maxPartitionBytes": "1000"}
    ):
        records_df = parse_csv_folder(spark, tmp_path).records
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert to_multiset(records_df.select("line_no", "CustomerID")) == to_multiset(
            (n, n) for n in range(2, 900)
        )


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Address,Fax,CustomerID,Name\nOslo,,1,Ida")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'Name,"CustomerID",Address\nPer,"2",""\n')
    )
    (tmp_path / "c.csv").write_text("CustomerID,Name,Address\n")
    (tmp_path / "d.csv").write_text("")
    assert to_multiset(parse_csv_folder(spark, tmp_path).records) == to_multiset(
        [("a.csv", 2, 1, "Ida", "Oslo"), ("b.csv.gz", 2, 2, "Per", None)]
    )


def test_rejects_values_that_fail_type_cast(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,since\n01,2024-02-29\nB2,2023-02-29\n")
    parsed = parse_csv_folder(
        spark, tmp_path, CsvLayout({"code": "string", "since": "date"}, ("code",))
    )
    assert to_multiset(parsed.records) == to_multiset(
        [("a.csv", 2, "01", date(2024, 2, 29))]
    )
    assert to_multiset(parsed.rejects) == to_multiset(
        [("a.csv", 3, "B2,2023-02-29", "bad_value")]
    )


def test_load_quarantines_malformed_lines_and_keeps_valid_rows(spark, store, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "CustomerID,Name,Address",
        '1,"open,x',
        "2,old,x",
        "",
        "3,x",
        "-4,x,x",
        "2,new,x",
    ]
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join(lines))
    (input_dir / "b.csv").write_text("customerid,Name,Address\n5,x,x")
    store.save("t", table(spark, TYPE2_SCHEMA, []))
    loaded_df = load_type2_from_csv(
        store,
        "t",
        str(input_dir),
        CUSTOMER_CSV,
        CUSTOMER,
        LoadRules("last"),
        quarantine="bad",
    )
    assert to_multiset(loaded_df.select("customer_id", "name")) == to_multiset(
        [(2, "new")]
    )
    assert to_multiset(store.read("bad")) == to_multiset(
        [
            ("a.csv", 2, '1,"open,x', "bad_quoting"),
            ("a.csv", 5, "3,x", "field_count"),
            ("a.csv", 6, "-4,x,x", "bad_key"),
            ("b.csv", 2, "5,x,x", "bad_header"),
        ]
    )


@pytest.mark.parametrize("as_stream", [False, True])
def test_same_named_files_in_different_subdirectories_use_own_headers(
    spark, store, tmp_path, as_stream
):
    csv_by_subdir = {
        "a": "CustomerID,Name,Address\n1,Ida,Oslo",
        "b c": "CustomerID,Address,Name\n2,Rome,Bob\n?",
    }
    for subdir, text in csv_by_subdir.items():
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / "data.csv").write_text(text)
    store.save("t", table(spark, TYPE2_SCHEMA, []))
    input_dir = f"{tmp_path}/in/"
    if as_stream:
        stream_settings = StreamSettings("files", str(tmp_path / "checkpoint"))
        load_args = input_dir, CUSTOMER_CSV, store, "t", CUSTOMER, stream_settings
        query = load_csv_folder(*load_args, quarantine="bad")
        query.awaitTermination()
    else:
        load_type2_from_csv(store, "t", input_dir, None, CUSTOMER, quarantine="bad")
    loaded_df = store.read("t").select(*CUSTOMER.record_columns)
    assert to_multiset(loaded_df) == to_multiset(
        [(1, "Ida", "Oslo"), (2, "Bob", "Rome")]
    )
    assert to_multiset(store.read("bad")) == to_multiset(
        [("b c/data.csv", 3, "?", "field_count")]
    )


def test_multiline_fields_round_trip_across_splits(spark, tmp_path, either_path):
    rng = random.Random(4)

    def generate_field():
        return (
            "".join(
                rng.choices(['"', ",", "\n", "\r", "\r\n", "a"], k=rng.randrange(6))
            )
            or None
        )

    records = [(key, generate_field(), generate_field()) for key in range(400)]
    with open(tmp_path / "a.csv", "w", encoding="utf-8", newline="") as file:
        standard_csv.writer(file).writerows([CUSTOMER_CSV.columns, *records])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        parsed = parse_csv_folder(
            spark, tmp_path / "a.csv", replace(CUSTOMER_CSV, line_breaks=True)
        )
        assert to_multiset(parsed.records.drop("line_no")) == to_multiset(
            ("a.csv", *record) for record in records
        )


def test_loads_multiple_dimensions_using_target_schemas(spark, store, tmp_path):
    load_date = date(2024, 6, 1)
    validity_schema = "start_date date, end_date date, is_current boolean"
    store.save("people", table(spark, TYPE2_SCHEMA, []))
    account = "1", Decimal(5), date(2023, 1, 1), None, True
    store.save(
        "accounts",
        table(spark, f"code string, credit decimal(6,2), {validity_schema}", [account]),
    )
    (tmp_path / "people.csv").write_text(
        'ID,Name,Address,Fax\n-7,Ida,"Main St,\nOslo",\n'
    )
    (tmp_path / "accounts.csv").write_text("credit,code\n7.5,01\nmuch,02\n")
    deliveries = [
        CsvDelivery(
            f"{tmp_path}/people.csv", "people", ("customer_id",), {"customer_id": "id"}
        ),
        CsvDelivery(f"{tmp_path}/accounts.csv", "accounts", ("code",)),
    ]
    result = load_csv_dimensions(
        store, deliveries, line_breaks=True, load_date=load_date
    )
    assert to_multiset(result.read("people")) == to_multiset(
        [(-7, "Ida", "Main St,\nOslo", load_date, None, True)]
    )
    assert to_multiset(result.read("accounts")) == to_multiset(
        [account, ("01", Decimal("7.5"), load_date, None, True)]
    )
    assert result.read("accounts_quarantine").first().reason == "bad_value"
