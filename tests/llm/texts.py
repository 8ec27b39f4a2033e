"""Synthetic test documents, including edge cases."""

import random
import re
import string

from pyspark.sql import functions as F

from dimledger.scratch import materialize
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (None, "no id"),
    (903, "twice"),
    (903, "twice"),
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "row_id",
    "origin",
    "start",
    "digest",
    "spans",
    "a.b",
    "odd`name",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents_df(spark, rows):
    return table(spark, DOCUMENTS_SCHEMA, rows)


def create_repeated_rows_df(spark, text, n_rows):
    constant_columns = {
        "doc_id": F.lit(None).cast("long"),
        "text": F.lit(text),
        "source": F.lit("web"),
    }
    return materialize(
        spark.range(n_rows, numPartitions=32).withColumns(constant_columns).drop("id")
    )


def count_rows_per_partition(df):
    return [
        n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def add_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def lowercase_ascii(text):
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
