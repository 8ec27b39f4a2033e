"""Type 1: a table of current records that are overwritten in place."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null, as_positional_struct
from dimledger.model import Dimension, LoadRules
from dimledger.operators.batch import Batch, LoadDate, stored_column_exprs
from dimledger.operators.hot_keys import NO_HOT_KEYS, HotKeys
from dimledger.operators.joins import lookup_join, semi_join, anti_join
from dimledger.operators.schema import conform_to_schema, add_missing_attributes


@dataclass(frozen=True)
class Type1Load:
    """The outcome of an upsert.

    :param revised: the stored rows that remain, with the record that overwrites them, if any,
        as ``_new``.
    :param added: the records that become rows of their own.
    """

    stored: DataFrame
    batch: Batch
    revised: DataFrame
    added: DataFrame

    @property
    def untouched(self) -> DataFrame:
        return self.revised.where(F.isnull("_new")).select(*self.stored.columns)

    @property
    def replacements(self) -> DataFrame:
        """The rows whose values come from the batch, updates and inserts alike."""
        return self._with_added(self.revised.where(F.isnotnull("_new")))

    @property
    def table(self) -> DataFrame:
        return self._with_added(self.revised)

    @property
    def table_with_actions(self) -> DataFrame:
        """The table with each row's ``action``: ``kept``, ``updated`` or ``inserted``."""
        action = F.when(F.isnull("_new"), "kept").otherwise("updated")
        rows = self.revised.select(*self._new_values(), action.alias("action"))
        inserted = conform_to_schema(self.added, self.stored.schema)
        if self.batch.rules.on_duplicate == "fanout":
            keys = self.batch.dimension.keys
            updated = semi_join(inserted, self.stored, keys)
            rows = rows.unionByName(updated.withColumn("action", F.lit("updated")))
            inserted = anti_join(inserted, self.stored, keys)
        return rows.unionByName(inserted.withColumn("action", F.lit("inserted")))

    def _with_added(self, revised: DataFrame) -> DataFrame:
        added = conform_to_schema(self.added, self.stored.schema)
        return revised.select(*self._new_values()).unionByName(added)

    def _new_values(self) -> list[Column]:
        attributes = {name.lower() for name in self.batch.dimension.attributes}
        return [
            (
                F.when(F.isnull("_new"), F.col(name))
                .otherwise(F.col("_new")[name])
                .alias(name)
                if name.lower() in attributes
                else F.col(name)
            )
            for name in self.stored.columns
        ]


def merge(
    stored: DataFrame,
    delivered: DataFrame,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    load_date: LoadDate = None,
) -> Type1Load:
    """Overwrite the rows that a batch names, even with nulls, and insert its other records."""
    if rules.untouched == "close":
        raise ValueError("only type 2 rows can be closed")
    stored = (
        add_missing_attributes(stored, delivered, dimension)
        if rules.add_columns
        else stored
    )
    batch = Batch.prepare(delivered, stored, dimension, rules, load_date)
    keys = dimension.keys
    keeps = rules.untouched == "keep"

    if rules.on_duplicate == "fanout":
        kept = (
            anti_join(stored, batch.rows, keys, batch.hot_stored)
            if keeps
            else stored.limit(0)
        )
        nothing = F.lit(None).cast(batch.rows.select(batch.record).schema[0].dataType)
        return Type1Load(stored, batch, kept.withColumn("_new", nothing), batch.rows)

    latest = batch.ends.select(*keys, F.col("_last").alias("_new"))
    revised = lookup_join(
        stored, latest, keys, "left" if keeps else "inner", batch.hot_stored
    )
    changes = F.when(~batch.repeats("_new", dimension.attributes), F.col("_new"))
    insertable, hot = _prepare_inserts(batch)
    added = anti_join(insertable, stored, keys, hot)
    return Type1Load(stored, batch, revised.withColumn("_new", changes), added)


def _prepare_inserts(batch: Batch) -> tuple[DataFrame, HotKeys]:
    """The records as they would be inserted if their keys were new, and their hot keys."""
    if batch.rules.on_duplicate != "chain":
        return batch.rows, batch.hot
    keys = batch.dimension.keys
    last = batch.ends.select(*keys, "_last.*")
    if batch.rules.null_keys == "skip":
        return last, NO_HOT_KEYS
    return (
        last.union(batch.rows.where(~all_not_null(keys)).select(*last.columns)),
        batch.hot,
    )


def merge_partial(
    stored: DataFrame,
    delivered: DataFrame,
    dimension: Dimension,
    sequence: Sequence[str],
) -> DataFrame:
    """Upsert records that may be incomplete: each attribute takes its latest non-null value.

    Records without a key or without a place in the ``sequence`` are ignored.
    """
    keys = dimension.keys
    attributes = dimension.attributes
    records = delivered.where(
        all_not_null([*dimension.delivered_keys, *sequence])
    ).select(
        *stored_column_exprs(dimension, stored),
        as_positional_struct(*sequence).alias("_seq"),
    )
    latest = records.groupBy(*keys).agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col("_seq"))).alias(name)
            for name in attributes
        )
    )
    updated = lookup_join(
        stored, latest.select(*keys, F.struct(*attributes).alias("_new")), keys
    )
    updated = updated.withColumns(
        {n: F.coalesce(F.col("_new")[n], n) for n in attributes}
    )
    inserted = anti_join(latest, stored, keys)
    return conform_to_schema(updated, stored.schema).unionByName(
        conform_to_schema(inserted, stored.schema)
    )
