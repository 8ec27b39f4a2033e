"""Helpers for passing input rows through an operator and joining its results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.scratch import materialize
from dimledger.sizes import input_bytes

# Broadcast results whose Parquet files total at most this size, to avoid shuffling the texts.
BROADCAST_FILE_BYTES = 8_000_000


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null key of id and text hash, since ids alone may be null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def pack_rows(
    docs: DataFrame, *, with_text: bool = True, **extra_cols: Column
) -> DataFrame:
    """Pack each document into a ``row`` struct to avoid name collisions with working columns."""
    input_cols = [name for name in docs.columns if with_text or name.lower() != "text"]
    row = F.struct(*(F.col(_quote_identifier(name)) for name in input_cols))
    return docs.select(
        row.alias("row"), *(col.alias(name) for name, col in extra_cols.items())
    )


def unpack_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any with the same name."""
    input_cols = {
        name.lower() if name.lower() in result_cols else name: F.col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(col.alias(name) for name, col in (input_cols | result_cols).items())
    )


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and materialize the rows so that task retries cannot change it."""
    return materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its files are small enough."""
    return F.broadcast(df) if input_bytes(df) <= BROADCAST_FILE_BYTES else df


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` with at least one ``kept`` verdict.

    Only rejected or duplicated keys are joined with the texts.
    """
    by_key = verdicts.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys = materialize(by_key.where("NOT kept OR n_rows > 1"))
    rows = pack_rows(docs, key=document_key())
    result = rows.join(with_join_hint(affected_keys), "key", "left_anti")
    duplicate_keys = affected_keys.where("kept")
    if not duplicate_keys.isEmpty():
        duplicates = rows.join(
            with_join_hint(duplicate_keys), "key", "left_semi"
        ).groupBy("key")
        result = result.unionByName(
            duplicates.agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return unpack_rows(result)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
