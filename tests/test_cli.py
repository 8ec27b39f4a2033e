from datetime import date

import pytest

from dimledger.cli import main
from tests.support import (
    HISTORY_SCHEMA,
    BATCH_SCHEMA,
    RECORDS_SCHEMA,
    TYPE2_SCHEMA,
    to_multiset,
    table,
)

DIMENSION_TOML = """
[dimension]
keys = ["customer_id"]
attributes = ["name", "address"]
batch_names = { customer_id = "CustomerID" }
"""
CSV_LAYOUT_TOML = """
[csv]
columns = { CustomerID = "bigint", Name = "string", Address = "string" }
keys = ["CustomerID"]
"""


@pytest.fixture
def job_file(store, tmp_path):
    def write_job_file(toml_text):
        (tmp_path / "job.toml").write_text(f'store = "{store.root}"\n{toml_text}')
        return str(tmp_path / "job.toml")

    return write_job_file


def test_adopt_type4_tables_and_load_csv(spark, store, job_file, tmp_path):
    for name, schema, rows in ("now", RECORDS_SCHEMA, [(1, "n", "a")]), (
        "past",
        HISTORY_SCHEMA,
        [],
    ):
        table(spark, schema, rows).write.parquet(str(tmp_path / name))
        assert main(["adopt", store.root, name, str(tmp_path / name)]) == 0
    (tmp_path / "a.csv").write_text("CustomerID,Name,Address\n1,n,b\nshort")
    job_path = job_file(
        f'type = 4\ntable = "now"\nhistory = "past"\n{DIMENSION_TOML}{CSV_LAYOUT_TOML}'
    )
    assert (
        main(["load", job_path, str(tmp_path / "a.csv"), "--load-date", "2024-06-01"])
        == 0
    )
    assert to_multiset(store.read("now")) == to_multiset([(1, "n", "b")])
    assert to_multiset(store.read("past")) == to_multiset(
        [(1, "n", "a", date(2024, 6, 1))]
    )
    assert store.read("quarantine").first().reason == "field_count"


def test_rejected_batch_prints_validation_errors(
    spark, store, job_file, tmp_path, capsys
):
    store.save("t", table(spark, TYPE2_SCHEMA, []))
    table(spark, BATCH_SCHEMA, [(1, 1, "n", "a"), (2, 1, "n", "b")]).write.parquet(
        str(tmp_path / "b")
    )
    assert (
        main(
            [
                "load",
                job_file(f'type = 2\ntable = "t"\n{DIMENSION_TOML}'),
                str(tmp_path / "b"),
            ]
        )
        == 1
    )
    assert "conflicting_key" in capsys.readouterr().out


def test_audit_repair_compact_and_roll_back_type2_table(spark, store, job_file, capsys):
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    july = date(2024, 7, 1)
    versions = [("a", may), ("a", june), ("b", july)]
    store.save(
        "t",
        table(
            spark,
            TYPE2_SCHEMA,
            [(1, "n", *version, None, True) for version in versions],
        ),
    )
    job_path = job_file(f'type = 2\ntable = "t"\n{DIMENSION_TOML}')
    assert main(["audit", job_path]) == 1
    assert "several_current: 3 rows" in capsys.readouterr().out
    assert [
        main([command, job_path]) for command in ("repair", "compact", "audit")
    ] == [0, 0, 0]
    assert to_multiset(store.read("t").select("address", "start_date")) == to_multiset(
        [("a", may), ("b", july)]
    )
    assert main(["roll-back", job_path, "2024-07-01"]) == 0
    assert to_multiset(store.read("t")) == to_multiset([(1, "n", "a", may, None, True)])


def test_job_file_can_ignore_case_and_whitespace_changes(
    spark, store, job_file, tmp_path
):
    store.save("t", table(spark, RECORDS_SCHEMA, [(1, "n", "a b")]))
    table(spark, BATCH_SCHEMA, [(1, 1, "N", "a  b ")]).write.parquet(
        str(tmp_path / "b")
    )
    rules_toml = '[rules]\nskip_unchanged = true\ncompare_as = "without_cosmetics"'
    job_path = job_file(f'type = 1\ntable = "t"\n{DIMENSION_TOML}{rules_toml}')
    assert main(["load", job_path, str(tmp_path / "b")]) == 0
    assert to_multiset(store.read("t")) == to_multiset([(1, "n", "a b")])
    with pytest.raises(ValueError, match="type 1"):
        main(["compact", job_path])
