"""Data quality checks for stored tables, and an audit trail derived from type 2 history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null, is_distinct_from
from dimledger.functions.periods import (
    has_nonempty_period,
    to_epoch_day,
    end_epoch_day,
    version_order,
)
from dimledger.model import Dimension
from dimledger.operators.sequence import lag_value, scan


def find_type2_violations(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the violating rows of a type 2 table by key and ``problem``.

    The problems are ``null_key``, ``null_flag``, ``null_start``, ``ends_before_start``,
    ``flag_mismatch`` (the current flag contradicts the end date), ``several_current``,
    ``repeated_row``, ``overlap`` and ``gap`` (a row starts after all earlier versions have ended,
    leaving days uncovered). Rows are aggregated by start date before windowing, so each key's
    window partition is bounded by the number of distinct dates.
    """
    keys = dimension.keys
    start, end, is_current = map(
        F.col, (dimension.start, dimension.end, dimension.current)
    )
    n_copies = F.col("_copies")
    n_nonempty = F.col("_covering")
    max_prior_end = F.col("_reach")
    row_checks = {
        "null_flag": is_current.isNull(),
        "null_start": start.isNull(),
        "ends_before_start": end < start,
        "flag_mismatch": is_current == end.isNotNull(),
        "repeated_row": n_copies > 1,
        "several_current": is_current,
    }
    counts_by_day = (
        versions.where(all_not_null(keys))
        .groupBy(*dimension.version_columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(
            *keys,
            F.when(has_nonempty_period(dimension), to_epoch_day(start)).alias("_since"),
        )
        .agg(
            *(
                F.sum(F.when(check, n_copies)).alias(name)
                for name, check in row_checks.items()
            ),
            F.sum(F.when(has_nonempty_period(dimension), n_copies)).alias("_covering"),
            F.max(
                F.when(has_nonempty_period(dimension), end_epoch_day(dimension))
            ).alias("_until"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_since")
    prior_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    has_overlap = (
        (n_nonempty > 1)
        | (max_prior_end > F.col("_since"))
        | (F.col("_next") < F.col("_until"))
    )
    counts_by_key = (
        counts_by_day.withColumns(
            {
                "_reach": F.max("_until").over(prior_window),
                "_next": F.lead("_since").over(key_window),
            }
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in row_checks),
            F.sum(F.when(has_overlap, n_nonempty)).alias("overlap"),
            F.sum(F.when(max_prior_end < F.col("_since"), n_nonempty)).alias("gap"),
        )
    )
    return _unpivot_violations(counts_by_key, versions, keys)


def find_type4_violations(
    current: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Count the violating rows of type 4 current and history tables by key and ``problem``.

    The problems are ``null_key`` and ``several_current`` in the current table, and
    ``repeated_history`` (exact duplicates) and ``orphaned_history`` (no current row) in history.
    """
    keys, n_copies = dimension.keys, F.col("_copies")
    history_counts = history.groupBy(
        *dimension.record_columns, dimension.replaced_on
    ).agg(F.count("*").alias("_copies"))
    n_current = F.count_if(n_copies.isNull())
    counts_by_key = (
        history_counts.unionByName(current.select(*keys), allowMissingColumns=True)
        .where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            n_current.alias("several_current"),
            F.sum(F.when(n_copies > 1, n_copies)).alias("repeated_history"),
            F.when(n_current == 0, F.sum(n_copies)).alias("orphaned_history"),
        )
    )
    return _unpivot_violations(counts_by_key, current, keys)


def _unpivot_violations(
    counts_by_key: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Unpivot per-key violation counts, adding a ``null_key`` row if ``table`` has null keys."""
    check_names = counts_by_key.drop(*keys).columns
    counts = F.create_map(
        *(expr for name in check_names for expr in (F.lit(name), F.col(name)))
    )
    max_allowed = F.when(F.col("problem") == "several_current", 1).otherwise(0)
    unpivoted = counts_by_key.select(
        *keys, F.explode(counts).alias("problem", "n_rows")
    )
    null_key_count = table.where(~all_not_null(keys)).agg(
        F.lit("null_key").alias("problem"), F.count("*").alias("n_rows")
    )
    return (
        unpivoted.unionByName(null_key_count, allowMissingColumns=True)
        .where(F.col("n_rows") > max_allowed)
        .select("problem", *keys, "n_rows")
    )


def reconcile(
    tables: Mapping[str, DataFrame], dimension: Dimension, attribute: str
) -> DataFrame:
    """Return the keys whose current records are inconsistent across the given tables.

    ``n_<table>`` is the key's row count per table and ``n_values`` its number of distinct attribute
    values across all tables. ``problem`` is ``missing``, ``repeated`` or ``<attribute>_differs``.
    """
    keys = dimension.keys
    tagged = (
        df.select(*keys, attribute, F.lit(name).alias("_table"))
        for name, df in tables.items()
    )
    count_cols = {name: f"n_{name}" for name in tables}
    problem = (
        F.when(F.least(*count_cols.values()) == 0, "missing")
        .when(F.greatest(*count_cols.values()) > 1, "repeated")
        .when(F.col("n_values") > 1, f"{attribute}_differs")
    )
    return (
        reduce(DataFrame.unionByName, tagged)
        .where(all_not_null(keys))
        .groupBy(*keys, attribute)
        .agg(
            *(
                F.count_if(F.col("_table") == name).alias(col)
                for name, col in count_cols.items()
            )
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(col).alias(col) for col in count_cols.values()),
            F.count("*").alias("n_values"),
        )
        .withColumn("problem", problem)
        .where(F.isnotnull("problem"))
    )


def build_change_log(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with values as strings."""
    keys = dimension.keys
    attributes = dimension.attributes
    valid_versions = versions.where(all_not_null([*keys, dimension.start])).drop(
        dimension.current
    )
    with_previous = scan(
        valid_versions,
        keys,
        version_order(dimension),
        {"_old": lag_value(F.struct(*attributes))},
    )
    entries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    )
    return (
        with_previous.where(F.isnotnull("_old"))
        .select(
            *keys,
            F.col(dimension.start).alias("changed_on"),
            F.inline(F.array(*entries)),
        )
        .where(is_distinct_from("old_value", "new_value"))
    )
