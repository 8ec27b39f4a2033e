"""Type 4: a type 1 table of current records, and a history table of those it has replaced."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.model import Dimension, LoadRules
from dimledger.operators import type1
from dimledger.operators.batch import LoadDate, resolve_load_date
from dimledger.operators.hot_keys import SortedHotKeys
from dimledger.operators.joins import lookup_join, many_to_many_join
from dimledger.operators.schema import (
    conform_to_schema,
    require_columns,
    add_missing_attributes,
)


@dataclass(frozen=True)
class Type4Load:
    """The outcome of a load.

    :param upsert: what happens to the current table.
    :param prior_history: the history table before the load.
    :param archived: the rows that it gains.
    """

    upsert: type1.Type1Load
    prior_history: DataFrame
    archived: DataFrame

    @property
    def current(self) -> DataFrame:
        return self.upsert.table

    @property
    def history(self) -> DataFrame:
        return self.prior_history.unionByName(self.archived)


def merge(
    current: DataFrame,
    history: DataFrame,
    delivered: DataFrame,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    load_date: LoadDate = None,
) -> Type4Load:
    """Upsert a batch and archive what it replaces. Only the schema of ``history`` is needed.

    :param load_date: today by default. A column of the delivery dates each record by itself.
    """
    history = (
        add_missing_attributes(history, delivered, dimension)
        if rules.add_columns
        else history
    )
    require_columns(
        history, [*dimension.record_columns, dimension.replaced_on], "history table"
    )
    day = resolve_load_date(current.sparkSession, load_date)
    upsert = type1.merge(current, delivered, dimension, rules, day)

    def as_history(rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            rows.withColumn(dimension.replaced_on, F.col("_day")), history.schema
        )

    archived = as_history(_archive_stored_rows(upsert))
    if rules.on_duplicate == "chain":
        archived = archived.unionByName(as_history(_archive_chained_records(upsert)))
    elif rules.on_duplicate == "rowwise":
        archived = archived.unionByName(as_history(_archive_rowwise_records(upsert)))
    return Type4Load(upsert, history, archived)


def change_set(
    current: DataFrame,
    delivered: DataFrame,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    load_date: LoadDate = None,
) -> DataFrame:
    """A load's net effect on the current table, as ``old_`` and ``new_`` images per row."""
    if rules.on_duplicate == "fanout":
        raise ValueError("a fanout load has no row-for-row images")
    day = resolve_load_date(current.sparkSession, load_date)
    upsert = type1.merge(current, delivered, dimension, rules, day)
    keys = dimension.keys
    attributes = dimension.attributes
    replaced = upsert.revised.where(F.isnotnull("_new")).select(
        F.lit("replace").alias("action"),
        *keys,
        *(F.col(name).alias(f"old_{name}") for name in attributes),
        *(F.col("_new")[name].alias(f"new_{name}") for name in attributes),
        F.col("_new._day").alias(dimension.replaced_on),
    )
    inserted = upsert.added.select(
        F.lit("insert").alias("action"),
        *keys,
        *(F.col(name).alias(f"new_{name}") for name in attributes),
        F.col("_day").alias(dimension.replaced_on),
    )
    return replaced.unionByName(inserted, allowMissingColumns=True)


def _archive_stored_rows(upsert: type1.Type1Load) -> DataFrame:
    stored = upsert.stored
    batch = upsert.batch
    keys = upsert.batch.dimension.keys
    if batch.rules.on_duplicate == "fanout":
        days = batch.rows.select(*keys, "_day")
        return many_to_many_join(
            stored, days, keys, crowded=batch.pairs.to_slice(flipped=True)
        )
    return (
        lookup_join(stored, batch.ends.drop("_last"), keys, "inner", batch.hot_stored)
        .where(~batch.repeats("_first", batch.dimension.attributes))
        .select(*stored.columns, "_first._day")
    )


def _archive_chained_records(upsert: type1.Type1Load) -> DataFrame:
    """Every record that a later one replaces, once for each current row that held it.

    A key that was not stored has the one row that its first record inserts.
    """
    batch = upsert.batch
    keys = upsert.batch.dimension.keys
    replaces = F.isnotnull("_previous") & ~batch.repeats(
        "_previous", batch.dimension.attributes
    )
    steps = replace(batch, hot=SortedHotKeys.of(batch.pairs.hot_on_left())).steps
    replaced = steps.rows.where(replaces).select(*keys, "_previous.*", "_day")
    holders = upsert.stored.select(*keys)
    crowded = tuple(map(SortedHotKeys.of, batch.pairs.to_slice()))
    return many_to_many_join(replaced, holders, keys, "left", crowded)


def _archive_rowwise_records(upsert: type1.Type1Load) -> DataFrame:
    """With m stored rows each record is applied m times, and each time it is written to all m.

    Every application but the very last is replaced by another one. The applications are only
    spelled out after the join has spread the pairs.
    """
    batch = upsert.batch
    keys = list(upsert.batch.dimension.keys)
    stored_counts = upsert.stored.groupBy(*keys).agg(F.count("*").alias("_stored"))
    per_key = batch.ends.select(*keys, F.col("_last._seq").alias("_end")).join(
        stored_counts, keys
    )
    replaced_times = F.col("_stored") - (F.col("_seq") == F.col("_end")).cast("int")
    records = lookup_join(batch.rows, per_key, keys, "inner", batch.hot).select(
        *batch.dimension.record_columns,
        "_day",
        replaced_times.cast("int").alias("_times"),
    )
    crowded = replace(batch.pairs, right_power=2).to_slice()
    holders = upsert.stored.select(*keys)
    pairs = many_to_many_join(
        records.where("_times > 0"), holders, keys, crowded=crowded
    )
    return pairs.withColumn(
        "_nth", F.explode(F.array_repeat(F.lit(0), F.col("_times")))
    )
