import uuid
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from dimledger import (
    Database,
)
from tests.support import HISTORY_SCHEMA, RECORDS_SCHEMA, to_multiset, settings, table

DAY, EARLIER = date(2024, 6, 1), date(2023, 1, 1)
KEYED_RECORDS_DDL = "customer_id INT PRIMARY KEY, name VARCHAR(9), address CLOB"
VALIDITY_COLUMNS_DDL = "start_date DATE, end_date DATE, is_current BOOLEAN"


@pytest.fixture
def database(spark):
    return Database.embedded(spark, f"test_{uuid.uuid4().hex}")


@pytest.mark.parametrize("split_by", [None, "customer_id", "modify_on"])
def test_scan_returns_each_row_once_for_any_partitioning(spark, database, split_by):
    texts = [None, "", "trailing  ", "two\nlines", "\U0001f33f", "x" * 40_000]
    keys = [None, -9, 0, 5, 2**40, 5]
    rows = [
        (k, t, t, day) for k, t in zip(keys, texts) for day in (None, EARLIER, DAY, DAY)
    ]
    database.copy_in("t", table(spark, HISTORY_SCHEMA, rows))
    scanned_df = database.scan("t", split_by)
    assert scanned_df.rdd.getNumPartitions() == (8 if split_by else 1)
    assert to_multiset(scanned_df) == to_multiset(rows)


def test_scan_partitions_sparse_keys_into_balanced_ranges(spark, database):
    keys = [*range(6000), *range(2**40, 2**40 + 2000)]
    database.copy_in("t", table(spark, "k bigint", [(key,) for key in keys]))
    by_partition = database.scan("t", "k").groupBy(F.spark_partition_id())
    ranges = sorted(
        row[1:]
        for row in by_partition.agg(F.min("k"), F.max("k"), F.count("*")).collect()
    )
    assert all(900 < count < 1100 for *_, count in ranges)
    assert all(
        prev_range[1] < next_range[0]
        for prev_range, next_range in zip(ranges, ranges[1:])
    )


def test_from_session_reads_jdbc_config_and_redacts_password(spark):
    # These are dummy test credentials.
    jdbc_conf = {
        "spark.dimledger.jdbc.url": f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true",
        "spark.dimledger.jdbc.user": "someone",
        "spark.dimledger.jdbc.password": "made-up",
    }
    with settings(spark, jdbc_conf):
        database = Database.from_session(spark)
    database.copy_in("t", table(spark, RECORDS_SCHEMA, []))
    assert database.exists("someone.t")
    assert (
        "made-up"
        not in repr(database) + database.scan("t")._jdf.queryExecution().toString()
    )


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError):
        database.scan("t; DROP TABLE u")
