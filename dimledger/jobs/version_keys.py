"""Stable surrogate keys, so that stored facts keep referencing the same dimension versions.

A stored key is never changed or reused, even after its version has been deleted. Two auxiliary
tables support this: ``<table>_key_counter`` records the highest key reserved by each commit, and
``<table>_key_map`` maps the keys of compacted versions to the versions they were merged into.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.model import Dimension
from dimledger.operators.point_in_time import with_version_key
from dimledger.operators.schema import conform_to_schema, has_column
from dimledger.scratch import materialize
from dimledger.sources.store import Append, Change, Changes, Replace, Snapshot, Store

KEY_COUNTER, KEY_MAP = "_key_counter", "_key_map"

# monotonically_increasing_id() puts the row index in these low bits and the partition id above.
_ROW_BITS = 33


def add_version_keys(store: Store, table: str, dimension: Dimension) -> DataFrame:
    """Deduplicate a type 2 table and add surrogate keys, which all later jobs maintain."""

    def build_changes(snapshot: Snapshot) -> Changes:
        versions = snapshot.read(table).distinct()
        if not has_column(versions, dimension.surrogate):
            versions = versions.select(
                F.lit(None).cast("bigint").alias(dimension.surrogate), "*"
            )
        return assign_version_keys(
            snapshot, table, Replace(versions, flag=dimension.current), dimension
        )

    return store.update(build_changes).read(table)


def load_facts(
    store: Store,
    table: str,
    facts: DataFrame,
    dimension_table: str,
    dimension: Dimension,
    *,
    at: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Append facts, each with the surrogate key of the version valid as of its ``at`` column."""

    def build_changes(snapshot: Snapshot) -> Changes:
        return {
            table: Append(
                with_version_key(facts, snapshot.read(dimension_table), dimension, at)
            )
        }

    return store.update(build_changes, batch_id).read(table)


def assign_version_keys(
    snapshot: Snapshot, table: str, change: Change, dimension: Dimension
) -> Changes:
    """Return changes that fill null surrogate keys with unused ones and advance the key counter."""
    key_col = dimension.surrogate
    if not has_column(change.rows, key_col):
        return {table: change}
    df = materialize(change.rows.withColumn("_id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_id", _ROW_BITS)
    row_index = F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    upper_bounds = (
        F.zeroifnull(F.max(index) + 1) for index in (partition_id, row_index)
    )
    n_partitions, n_rows = df.where(F.isnull(key_col)).agg(*upper_bounds).first()

    max_key = _get_max_surrogate_key(snapshot, table, key_col)
    keyed = df.withColumn(
        key_col,
        F.coalesce(key_col, max_key + 1 + row_index * n_partitions + partition_id),
    )
    high_water_mark = (
        F.lit(max_key + n_rows * n_partitions).cast("bigint").alias(key_col)
    )
    return {
        table: replace(change, rows=conform_to_schema(keyed, change.rows.schema)),
        table
        + KEY_COUNTER: Append(
            df.sparkSession.range(1, numPartitions=1).select(high_water_mark)
        ),
    }


def _get_max_surrogate_key(snapshot: Snapshot, table: str, key_col: str) -> int:
    source_table = table + KEY_COUNTER if snapshot.has(table + KEY_COUNTER) else table
    if not has_column(snapshot.shape(source_table), key_col):
        return 0
    return snapshot.read(source_table).agg(F.zeroifnull(F.max(key_col))).first()[0]
