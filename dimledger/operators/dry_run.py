"""Reports on what a load would do, before anything is written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import (
    all_of,
    all_not_null,
    as_positional_struct,
    is_true,
)
from dimledger.model import Dimension
from dimledger.operators import type3
from dimledger.operators.batch import stored_column_exprs, require_batch_columns
from dimledger.operators.joins import lookup_join, anti_join
from dimledger.operators.sequence import last_per_key


def classify_batch(
    source: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    sequence: Sequence[str],
) -> DataFrame:
    """Classify each source row by how a type 2 load with change detection would handle it.

    ``status`` is ``null_key``, ``superseded`` (by a later row), ``new``, ``returning`` (the key
    has rows but no current one), ``unchanged`` or ``changed``. For the last two,
    ``<attribute>_changed`` flags the attributes that differ from a current row.
    """
    require_batch_columns(source, dimension, sequence)
    keys = dimension.keys
    attributes = dimension.attributes
    records = source.select(
        *sequence,
        *stored_column_exprs(dimension, versions),
        as_positional_struct(*sequence).alias("_seq"),
    )
    latest = last_per_key(records.where(all_not_null(keys)), keys, ["_seq"]).select(
        *keys, F.struct(*attributes).alias("_new"), F.col("_seq").alias("_last")
    )
    is_current = is_true(dimension.current)
    change_flags = {name: f"{name}_changed" for name in attributes}
    comparisons = (
        lookup_join(versions, latest.drop("_last"), keys, "inner")
        .groupBy(*keys)
        .agg(
            F.bool_or(is_current).alias("_has_current"),
            *(
                F.bool_or(
                    F.when(is_current, ~F.equal_null(name, F.col("_new")[name]))
                ).alias(flag)
                for name, flag in change_flags.items()
            ),
        )
    )
    key_summary = latest.drop("_new").join(comparisons, list(keys), "left")
    is_latest = F.col("_seq") == F.col("_last")
    status = (
        F.when(~all_not_null(keys), "null_key")
        .when(~is_latest, "superseded")
        .when(F.isnull("_has_current"), "new")
        .when(~F.col("_has_current"), "returning")
        .when(all_of(~F.col(flag) for flag in change_flags.values()), "unchanged")
        .otherwise("changed")
    )
    return lookup_join(records, key_summary, keys).select(
        *sequence,
        *(F.col(key).alias(dimension.delivered(key)) for key in keys),
        status.alias("status"),
        *(F.when(is_latest, F.col(flag)).alias(flag) for flag in change_flags.values()),
    )


def find_type2_dropped_records(
    versions: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the records a type 2 load with ``untouched="drop"`` would drop, with a ``reason``."""
    current_flag = F.col(dimension.current)
    null_flag_rows = versions.where(current_flag.isNull()).select(
        *dimension.record_columns, F.lit("null_flag").alias("reason")
    )
    return _not_in_batch(versions.where(current_flag), source, dimension).unionByName(
        null_flag_rows
    )


def find_type3_dropped_records(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the records a type 3 load with ``untouched="drop"`` would drop, with a ``reason``."""
    return _not_in_batch(type3.as_records(target, dimension), source, dimension)


def _not_in_batch(
    records: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    unmatched = anti_join(
        records, source.select(*stored_column_exprs(dimension, records)), dimension.keys
    )
    return unmatched.select(
        *dimension.record_columns, F.lit("not_in_batch").alias("reason")
    )
