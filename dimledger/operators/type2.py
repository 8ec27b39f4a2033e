"""Type 2: every version of a key is a row, with validity dates and a current flag."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null, is_true
from dimledger.model import Dimension, LoadRules
from dimledger.operators.batch import CHAIN_COLUMNS, Batch, LoadDate, resolve_load_date
from dimledger.operators.hot_keys import HotKeys
from dimledger.operators.joins import (
    lookup_join,
    semi_join,
    many_to_many_join,
    anti_join,
)
from dimledger.operators.schema import (
    conform_to_schema,
    require_columns,
    add_missing_attributes,
)
from dimledger.operators.sequence import lead_value
from dimledger.scratch import materialize, materialize_if_needed


@dataclass(frozen=True)
class Type2Load:
    """The outcome of a load, in parts that all have the stored table's columns.

    :param was_current: the current rows before the load.
    :param prior_history: the rows that were not current.
    :param revised: the rows that were current, now closed or still open.
    :param opened: the versions that the batch adds.
    """

    dimension: Dimension
    was_current: DataFrame
    prior_history: DataFrame
    revised: DataFrame
    opened: DataFrame

    @property
    def closed(self) -> DataFrame:
        return self.revised.where(~F.col(self.dimension.current))

    @property
    def untouched(self) -> DataFrame:
        return self.revised.where(F.col(self.dimension.current))

    @property
    def new_versions(self) -> DataFrame:
        """The added versions of keys that had a current row."""
        return semi_join(self.opened, self.was_current, self.dimension.keys)

    @property
    def inserts(self) -> DataFrame:
        """The added versions of new keys and of keys with closed history only."""
        return anti_join(self.opened, self.was_current, self.dimension.keys)

    @property
    def successors(self) -> DataFrame:
        """What takes the place of the rows that were current."""
        return self.revised.unionByName(self.opened)

    @property
    def table(self) -> DataFrame:
        return self.prior_history.unionByName(self.successors)

    @property
    def change_set(self) -> DataFrame:
        """The rows that change, with the ``action`` ``close``, ``new_version`` or ``insert``."""
        keys = self.dimension.keys
        columns = self.opened.columns
        closed = self.closed
        renewed = (
            closed.select(*keys).distinct().withColumn("_action", F.lit("new_version"))
        )
        opened = lookup_join(self.opened, renewed, keys).select(
            F.coalesce("_action", F.lit("insert")).alias("action"), *columns
        )
        return closed.select(F.lit("close").alias("action"), *columns).unionByName(
            opened
        )


def merge(
    stored: DataFrame,
    delivered: DataFrame,
    dimension: Dimension,
    rules: LoadRules = LoadRules(),
    load_date: LoadDate = None,
) -> Type2Load:
    """Close the current rows that a batch names and open its records as their successors.

    Only current rows are joined, and only with the batch's keys and days, which are small enough
    to broadcast far more often than the records themselves.

    :param load_date: today by default. A column of the delivery dates each record by itself.
    """
    if rules.untouched == "close" and isinstance(load_date, Column):
        raise ValueError("closing the keys that a batch lacks needs a single load date")
    day = resolve_load_date(stored.sparkSession, load_date)
    stored = (
        add_missing_attributes(stored, delivered, dimension)
        if rules.add_columns
        else stored
    )
    require_columns(stored, dimension.version_columns, "stored table")
    schema = stored.schema
    is_current = F.col(dimension.current)
    was_current = stored.where(is_current)
    batch = Batch.prepare(delivered, was_current, dimension, rules, day)

    starts = _find_version_starts(batch, was_current)
    opened = _open_versions(starts, was_current, batch)
    revised = _close_versions(was_current, starts, batch, day)
    settled = ~is_current if rules.untouched == "drop" else ~is_true(dimension.current)
    hot = HotKeys(stored, dimension.keys)
    parts = (stored.where(settled), hot), (revised, hot), (opened, batch.hot)
    final_parts = (
        conform_to_schema(_overwrite_type1_attributes(rows, hot, batch), schema)
        for rows, hot in parts
    )
    return Type2Load(dimension, was_current, *final_parts)


def _find_version_starts(batch: Batch, current: DataFrame) -> DataFrame:
    """The records that start a version, with the day that ends it again as ``_until``."""
    if batch.rules.on_duplicate != "chain":
        each = batch.rows.withColumn("_until", F.lit(None).cast("date"))
        return _drop_unchanged_first_records(each, batch, current)
    is_linked = set(CHAIN_COLUMNS) <= set(batch.rows.columns)
    chained = batch.rows if is_linked else materialize(_chain_versions(batch))
    firsts = chained.where("_is_first")
    later = chained.where("NOT _is_first")
    return _drop_unchanged_first_records(firsts, batch, current).unionByName(later)


def _chain_versions(batch: Batch) -> DataFrame:
    """Each record that counts after its key's record before, ended by the next such one."""
    changes = batch.steps.where(~batch.repeats("_previous", batch.dimension.versioned))
    until = lead_value(F.when(all_not_null(batch.dimension.keys), F.col("_day")))
    ended = changes.measure({"_until": until}).rows
    return ended.withColumn("_is_first", F.isnull("_previous")).drop("_previous")


def _drop_unchanged_first_records(
    firsts: DataFrame, batch: Batch, current: DataFrame
) -> DataFrame:
    """Leave out a key's first record if the rules skip it because all current rows hold it."""
    if not batch.rules.skip_unchanged:
        return firsts
    keys = batch.dimension.keys
    versioned = batch.dimension.versioned
    offered = firsts.select(*keys, F.struct(*versioned).alias("_first"))
    already_stored = (
        lookup_join(current, offered, keys, "inner", batch.hot_stored)
        .groupBy(*keys)
        .agg(F.bool_and(batch.repeats("_first", versioned)).alias("_holds"))
        .where("_holds")
    )
    return materialize_if_needed(
        lookup_join(firsts, already_stored, keys, "left_anti", batch.hot)
    )


def _open_versions(starts: DataFrame, current: DataFrame, batch: Batch) -> DataFrame:
    dimension = batch.dimension
    keys = batch.dimension.keys
    if batch.rules.multiplies:
        starts = many_to_many_join(
            starts, current.select(*keys), keys, "left", batch.pairs.to_slice()
        )
    return starts.withColumns(
        {
            dimension.start: F.col("_day"),
            dimension.end: F.col("_until"),
            dimension.current: F.isnull("_until"),
        }
    )


def _close_versions(
    current: DataFrame, starts: DataFrame, batch: Batch, day: date | Column
) -> DataFrame:
    dimension = batch.dimension
    rules = batch.rules
    keys = batch.dimension.keys
    how = "inner" if rules.untouched == "drop" else "left"
    is_named = F.lit(True).alias("_named")
    closings = starts.select(*keys, "_day")
    if rules.skip_unchanged and rules.untouched != "keep":
        closings = closings.unionByName(
            batch.rows.select(*keys), allowMissingColumns=True
        )
    if rules.on_duplicate == "fanout":
        crowded = batch.pairs.to_slice(flipped=True)
        rows = many_to_many_join(
            current, closings.select("*", is_named), keys, how, crowded
        )
    else:
        earliest = closings.groupBy(*keys).agg(F.min("_day").alias("_day"), is_named)
        rows = lookup_join(current, earliest, keys, how, batch.hot_stored)
    closed_on = F.col("_day")
    if rules.untouched == "close":
        closed_on = F.when(F.isnull("_named") & all_not_null(keys), day).otherwise(
            closed_on
        )
    return rows.withColumns(
        {
            dimension.end: F.coalesce(closed_on, dimension.end),
            dimension.current: closed_on.isNull(),
        }
    )


def _overwrite_type1_attributes(
    rows: DataFrame, hot: HotKeys, batch: Batch
) -> DataFrame:
    """Give every row of a batch key the latest values of the overwritten attributes."""
    keys = batch.dimension.keys
    overwritten = batch.dimension.overwritten
    if not overwritten:
        return rows
    values = F.struct(*(F.col("_last")[name].alias(name) for name in overwritten))
    latest = batch.ends.select(*keys, values.alias("_latest"))
    return lookup_join(rows, latest, keys, hot=hot).withColumns(
        {
            name: F.when(F.isnull("_latest"), F.col(name)).otherwise(
                F.col("_latest")[name]
            )
            for name in overwritten
        }
    )
