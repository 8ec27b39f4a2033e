"""Validate, cast and deduplicate a source batch before loading it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from dimledger.errors import BatchRefused, MissingColumns
from dimledger.functions.compare import all_of, all_not_null, as_positional_struct
from dimledger.model import Dimension, LoadRules
from dimledger.operators.hot_keys import HotKeys, JoinHotKeys
from dimledger.operators.joins import lookup_join
from dimledger.operators.schema import column_types, require_columns
from dimledger.operators.sequence import OrderedRows, last_per_key, lag_value
from dimledger.scratch import materialize, materialize_if_needed

BatchInput = DataFrame | Iterable[Mapping[str, object]]
LoadDate = date | Column | None

# Whether a record is the first for its key, and the next record's effective date. If every record
# starts a version, the source can supply these columns so a chained type 2 load avoids a shuffle.
CHAIN_COLUMNS = ("_is_first", "_until")


@dataclass(frozen=True)
class Batch:
    """The source records that remain after applying the load rules.

    :param rows: keys and attributes with the target names and types, plus each record's effective
        date as ``_day`` and its sort key within the batch as ``_seq``.
    :param hot: skewed keys in the batch.
    :param hot_stored: skewed keys among the target table's current rows.
    :param pairs: keys with high fan-out when joining the batch (left) to current rows (right).
    """

    rows: DataFrame
    dimension: Dimension
    rules: LoadRules
    hot: HotKeys
    hot_stored: HotKeys
    pairs: JoinHotKeys

    @classmethod
    def prepare(
        cls,
        source: DataFrame,
        current: DataFrame,
        dimension: Dimension,
        rules: LoadRules,
        effective_date: LoadDate = None,
    ) -> Batch:
        """Validate ``source`` against ``current`` and apply the null and duplicate key rules."""
        sequence = rules.sequence if rules.is_ordered else ()
        require_batch_columns(source, dimension, sequence)
        require_columns(current, dimension.record_columns, "stored table")
        _validate_batch(source, current, dimension, rules)
        rows = source.select(
            *stored_column_exprs(dimension, current),
            F.lit(effective_date).cast("date").alias("_day"),
            as_positional_struct(*sequence or [F.lit(0)]).alias("_seq"),
            *(name for name in CHAIN_COLUMNS if name in source.columns),
        )
        has_key = all_not_null(dimension.keys)
        if rules.null_keys == "skip":
            rows = rows.where(has_key)
        if rules.on_duplicate == "last":
            null_key_rows = rows.where(~has_key)
            rows = last_per_key(rows.where(has_key), dimension.keys, ["_seq"])
            rows = materialize_if_needed(
                rows.unionByName(null_key_rows) if rules.null_keys == "insert" else rows
            )
        hot_keys = HotKeys(rows, dimension.keys)
        target_hot_keys = HotKeys(current, dimension.keys)
        return cls(
            rows,
            dimension,
            rules,
            hot_keys,
            target_hot_keys,
            JoinHotKeys(rows, current, dimension.keys),
        )

    @property
    def record(self) -> Column:
        """A struct of the row's attributes, ``_day`` and ``_seq``."""
        return F.struct(*self.dimension.attributes, "_day", "_seq")

    @cached_property
    def steps(self) -> OrderedRows:
        """The rows ordered per key, with the previous record's attributes as ``_previous``."""
        keys = self.dimension.keys
        values = F.struct(*self.dimension.attributes)
        ordered = OrderedRows.of(self.rows, keys, ["_seq"], self.hot)
        return ordered.measure(
            {"_previous": lag_value(F.when(all_not_null(keys), values))}
        )

    @cached_property
    def ends(self) -> DataFrame:
        """One row per key, with its first and last records as ``_first`` and ``_last``."""
        keys, record = self.dimension.keys, self.record
        valid_rows = self.rows.where(all_not_null(keys))
        if self.rules.one_record_per_key:
            return valid_rows.select(
                *keys, record.alias("_first"), record.alias("_last")
            )
        first = F.min_by(record, "_seq")
        last = F.max_by(record, "_seq")
        return materialize_if_needed(
            valid_rows.groupBy(*keys).agg(first.alias("_first"), last.alias("_last"))
        )

    def same(self, attribute: str, left: Column, right: Column) -> Column:
        """Test null-safe equality, normalizing strings with ``rules.compare_as`` if set."""
        identical = left.eqNullSafe(right)
        normalize = self.rules.compare_as
        if normalize is None or not isinstance(
            self.rows.schema[attribute].dataType, StringType
        ):
            return identical
        left = normalize(F.when(~identical, left))
        right = normalize(F.when(~identical, right))
        return identical | left.eqNullSafe(right)

    def repeats(self, struct_col: str, attributes: Sequence[str]) -> Column:
        """Flag rows whose ``attributes`` match ``struct_col``, if the rules skip unchanged rows."""
        if not self.rules.skip_unchanged:
            return F.lit(False)
        matches = (
            self.same(name, F.col(name), F.col(struct_col)[name]) for name in attributes
        )
        return F.isnotnull(struct_col) & all_of(matches)


def resolve_load_date(spark: SparkSession, load_date: LoadDate) -> date | Column:
    """Return ``load_date``, defaulting to today in the session time zone, evaluated once."""
    return (
        spark.sql("SELECT current_date()").first()[0]
        if load_date is None
        else load_date
    )


def require_batch_columns(
    source: DataFrame, dimension: Dimension, sequence: Sequence[str]
) -> None:
    source_cols = map(dimension.delivered, dimension.record_columns)
    require_columns(source, [*source_cols, *sequence], "batch")


def stored_column_exprs(
    dimension: Dimension, target: DataFrame | None = None
) -> list[Column]:
    """Alias source keys and attributes to their target names, casting if ``target`` is given."""
    columns = {
        name: F.col(dimension.delivered(name)) for name in dimension.record_columns
    }
    if target is not None:
        types = column_types(target)
        columns = {
            name: column.cast(types[name.lower()]) for name, column in columns.items()
        }
    return [column.alias(name) for name, column in columns.items()]


def cast_keys_to_stored_types(
    source: DataFrame, target: DataFrame, dimension: Dimension
) -> DataFrame:
    """Cast source keys to the ``target`` types so they compare as they will after loading."""
    require_columns(source, dimension.delivered_keys, "batch")
    require_columns(target, dimension.keys, "stored table")
    types = {
        dimension.delivered(key): column_types(target)[key.lower()]
        for key in dimension.keys
    }
    return source.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )


def select_batch_keys(
    source: DataFrame, target: DataFrame, dimension: Dimension
) -> DataFrame:
    """Select the key of every source row, using the ``target`` column names and types."""
    typed_source = cast_keys_to_stored_types(source, target, dimension)
    return typed_source.select(*dimension.delivered_keys).toDF(*dimension.keys)


def batch_to_dataframe(
    batch: BatchInput, target: DataFrame, dimension: Dimension, sequence: Sequence[str]
) -> DataFrame:
    """Convert a batch of dicts to a DataFrame with the ``target`` types; pass DataFrames through.

    A ``sequence`` column is read from the records and falls back to the list index only if no
    record has that field. The data is passed as an Arrow table so that Spark knows its size when
    choosing a join strategy.
    """
    if isinstance(batch, DataFrame):
        return batch
    require_columns(target, dimension.record_columns, "stored table")
    records = [
        {name.lower(): value for name, value in record.items()} for record in batch
    ]

    def get_field_values(name: str) -> list:
        if missing := [
            index for index, record in enumerate(records) if name.lower() not in record
        ]:
            raise MissingColumns(
                f"record {missing[0]} of the batch lacks the field {name!r}"
            )
        return [record[name.lower()] for record in records]

    target_types = column_types(target)
    types = {
        dimension.delivered(n): target_types[n.lower()]
        for n in dimension.record_columns
    }
    columns = {name: get_field_values(name) for name in types}
    for name in (
        name for name in sequence if name.lower() not in map(str.lower, columns)
    ):
        has_field = any(name.lower() in record for record in records)
        columns[name] = (
            pa.array(get_field_values(name))
            if has_field
            else pa.array(range(len(records)), "i8")
        )
        types[name] = from_arrow_type(columns[name].type, prefer_timestamp_ntz=True)
    schema = StructType([StructField(name, dtype) for name, dtype in types.items()])
    return target.sparkSession.createDataFrame(pa.table(columns), schema)


def dated_records(
    feed: DataFrame, dimension: Dimension, date_expr: Column, sequence: Sequence[str]
) -> DataFrame:
    """Select records with ``sequence`` and ``date_expr`` as ``day``; drop null keys and dates."""
    records = feed.select(
        *map(dimension.delivered, dimension.record_columns),
        *sequence,
        date_expr.alias("day"),
    )
    return records.where(all_not_null([*dimension.delivered_keys, "day"]))


def find_problems(
    source: DataFrame, current: DataFrame, dimension: Dimension, sequence: Sequence[str]
) -> DataFrame:
    """Return one row per key and problem that would make a load ambiguous.

    The problems are ``null_key``, ``repeated_key`` (exact duplicates), ``conflicting_key``
    (duplicates with different values) and ``several_current`` (multiple current target rows).
    ``n_rows`` counts the affected rows, and ``first_<column>`` holds each ``sequence`` column's
    value at the key's first occurrence in the source.
    """
    keys = dimension.keys
    values = as_positional_struct(*dimension.attributes)
    sort_key = as_positional_struct(*sequence or [F.lit(0)]).alias("_place")
    source_stats = (
        source.select(*stored_column_exprs(dimension, current), sort_key)
        .groupBy(*(F.when(all_not_null(keys), F.col(key)).alias(key) for key in keys))
        .agg(
            F.count("*").alias("_sent"),
            F.min("_place").alias("_place"),
            (F.min(values) == F.max(values)).alias("_agree"),
        )
    )
    target_duplicates = (
        current.groupBy(*keys).agg(F.count("*").alias("_stored")).where("_stored > 1")
    )
    source_problem = F.when(~all_not_null(keys), "null_key").when(
        F.col("_sent") > 1,
        F.when(F.col("_agree"), "repeated_key").otherwise("conflicting_key"),
    )
    target_problem = F.when(F.isnotnull("_stored"), "several_current")
    problems = F.stack(
        F.lit(2), source_problem, "_sent", target_problem, "_stored"
    ).alias("problem", "n_rows")
    return (
        source_stats.join(target_duplicates, list(keys), "left")
        .select(*keys, "_place", problems)
        .where(F.isnotnull("problem"))
        .select(
            "problem",
            *(
                F.col("_place")[f"_{i}"].alias(f"first_{name}")
                for i, name in enumerate(sequence)
            ),
            *(F.col(key).alias(dimension.delivered(key)) for key in keys),
            "n_rows",
        )
    )


def find_rejected_rows(
    source: DataFrame, dimension: Dimension, sequence: Sequence[str]
) -> DataFrame:
    """Return rejected rows with a ``reason``: ``null_key``, or ``superseded`` by a later row."""
    keys = dimension.delivered_keys
    sort_key = as_positional_struct(*sequence)
    duplicate_keys = (
        source.groupBy(*keys)
        .agg(F.max(sort_key).alias("_last"), F.count("*").alias("_sent"))
        .where("_sent > 1")
    )
    reason = F.when(~all_not_null(keys), "null_key").when(
        sort_key < F.col("_last"), "superseded"
    )
    return (
        lookup_join(source, duplicate_keys, keys)
        .select(*source.columns, reason.alias("reason"))
        .where(F.isnotnull("reason"))
    )


def _validate_batch(
    source: DataFrame, current: DataFrame, dimension: Dimension, rules: LoadRules
) -> None:
    fatal_problems = ["null_key"] if rules.null_keys == "error" else []
    if rules.on_duplicate == "error":
        fatal_problems += ["repeated_key", "conflicting_key", "several_current"]
    if not fatal_problems:
        return
    sequence = [name for name in rules.sequence if name.lower() in column_types(source)]
    problems = find_problems(source, current, dimension, sequence)
    violations = materialize(problems.where(F.col("problem").isin(fatal_problems)))
    if not violations.isEmpty():
        raise BatchRefused(violations)
