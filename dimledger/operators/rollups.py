"""Aggregations by a slowly changing category, such as a customer's city."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null
from dimledger.functions.periods import epoch_day_to_date
from dimledger.model import Dimension
from dimledger.operators.hot_keys import NO_HOT_KEYS
from dimledger.operators.joins import lookup_join
from dimledger.operators.point_in_time import (
    effective_periods,
    get_current_versions,
    with_version,
)
from dimledger.scratch import materialize_if_needed

# Maps a struct of attributes to a category. All attributes are null when no version matches.
Category = Callable[[Column], Column]


def category_periods(
    versions: DataFrame, dimension: Dimension, category: Category
) -> DataFrame:
    """Return the effective periods of a type 2 table, with ``version`` replaced by its category."""
    return effective_periods(versions, dimension).withColumn(
        "version", category(F.col("version"))
    )


def daily_totals(
    facts: DataFrame,
    periods: DataFrame,
    dimension: Dimension,
    category: Category,
    *,
    at: str,
    amount: str,
) -> DataFrame:
    """Compute ``n_facts`` and ``total`` per key and ``day``, with the ``category`` as of that day.

    Facts are aggregated before the lookup, which eliminates hot keys.
    """
    daily = facts.groupBy(*dimension.keys, F.to_date(at).alias("day")).agg(
        F.count("*").alias("n_facts"), F.zeroifnull(F.sum(amount)).alias("total")
    )
    joined = with_version(daily, periods, dimension, "day", NO_HOT_KEYS)
    as_of_category = F.coalesce("version", _default_category(dimension, category))
    return joined.select(*daily.columns, as_of_category.alias("category"))


def as_was_and_as_is(
    facts: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    category: Category,
    *,
    at: str,
    amount: str,
) -> DataFrame:
    """Compute totals per ``month`` by historical (``as_was``) and current (``as_is``) category."""
    keys = list(dimension.keys)
    periods = category_periods(versions, dimension, category)
    daily = daily_totals(facts, periods, dimension, category, at=at, amount=amount)
    current_df = get_current_versions(versions, dimension).select(
        *keys, category(F.struct(*dimension.attributes)).alias("_now")
    )
    current_category = F.coalesce("_now", _default_category(dimension, category))
    zero = F.col("total") * 0
    stacked = F.stack(
        F.lit(2), "category", "total", zero, current_category, zero, "total"
    )
    return (
        daily.join(current_df, keys, "left")
        .select(
            F.trunc("day", "month").alias("month"),
            stacked.alias("category", "as_was", "as_is"),
        )
        .groupBy("month", "category")
        .agg(F.sum("as_was").alias("as_was"), F.sum("as_is").alias("as_is"))
    )


def month_end_counts(
    versions: DataFrame,
    dimension: Dimension,
    category: Category,
    start: date,
    end: date,
) -> DataFrame:
    """Count keys per category at each month end, from the month of ``start`` through that of ``end``.

    ``n_arrived`` is how many of ``n_keys`` were not in the category at the previous month end.
    Periods are aggregated by month range first, so only the counts are exploded into months.
    """
    start_month = F.lit(start.replace(day=1))
    n_months = (end.year - start.year) * 12 + end.month - start.month + 1

    def to_month_index(day: Column) -> Column:
        return (F.year(day) - start.year) * 12 + F.month(day) - start.month

    periods = category_periods(versions, dimension, category).select(
        *dimension.keys,
        "since",
        F.col("version").alias("category"),
        F.greatest(to_month_index(epoch_day_to_date(F.col("since"))), F.lit(0)).alias(
            "_from"
        ),
        F.least(
            to_month_index(epoch_day_to_date(F.col("until"))), F.lit(n_months)
        ).alias("_to"),
    )
    key_window = Window.partitionBy(*dimension.keys).orderBy("since")
    is_continuation = (F.lag("category").over(key_window) == F.col("category")) & (
        F.lag("_to").over(key_window) == F.col("_from")
    )
    arrivals = F.when(F.col("_month") == F.col("_from"), F.col("_arrivals")).otherwise(
        0
    )
    return (
        periods.where(F.col("_from") < F.col("_to"))
        .withColumn("_arrives", F.when(is_continuation, 0).otherwise(1))
        .groupBy("category", "_from", "_to")
        .agg(F.count("*").alias("_stays"), F.sum("_arrives").alias("_arrivals"))
        .withColumn("_month", F.explode(F.sequence("_from", F.col("_to") - 1)))
        .groupBy(
            F.last_day(F.add_months(start_month, "_month")).alias("month_end"),
            "category",
        )
        .agg(F.sum("_stays").alias("n_keys"), F.sum(arrivals).alias("n_arrived"))
    )


def transitions(
    df: DataFrame, dimension: Dimension, origin: Column, target: Column
) -> DataFrame:
    """Count keys moving from each ``origin`` to a different ``target``, with ``share`` per origin."""
    counts = materialize_if_needed(
        df.select(*dimension.keys, origin.alias("origin"), target.alias("target"))
        .where(all_not_null(dimension.keys) & (F.col("origin") != F.col("target")))
        .distinct()
        .groupBy("origin", "target")
        .agg(F.count("*").alias("n_keys"))
    )
    origin_totals = counts.groupBy("origin").agg(F.sum("n_keys").alias("_leavers"))
    share = (F.col("n_keys") / F.col("_leavers")).alias("share")
    return lookup_join(counts, origin_totals, ["origin"], "inner").select(
        *counts.columns, share
    )


def _default_category(dimension: Dimension, category: Category) -> Column:
    return category(
        F.struct(*(F.lit(None).alias(name) for name in dimension.attributes))
    )
