"""Derive changes and history from a series of full extracts (snapshots) of the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null, is_distinct_from, nulls_last
from dimledger.model import Dimension
from dimledger.operators.batch import stored_column_exprs
from dimledger.operators.point_in_time import change_images
from dimledger.operators.sequence import last_per_day


def record_order(dimension: Dimension) -> list[Column]:
    """Return the deduplication order. Extracts are unordered, so keep the highest-sorting values."""
    return nulls_last(*map(dimension.delivered, dimension.attributes))


def diff_extracts(
    extracts: DataFrame, dimension: Dimension, date_col: str
) -> DataFrame:
    """Return inserts, updates and deletes between consecutive extracts, with old and new values."""
    keys = (F.col(key).alias(dimension.delivered(key)) for key in dimension.keys)
    changes = _changes(extracts, dimension, date_col).where(~F.col("is_initial"))
    return changes.select(
        F.col("day").alias(date_col), *keys, *change_images(dimension)
    )


def build_type2(extracts: DataFrame, dimension: Dimension, date_col: str) -> DataFrame:
    """Build a type 2 table in which each version spans consecutive extracts with equal values."""
    end_date = F.lead("day").over(Window.partitionBy(*dimension.keys).orderBy("day"))
    return (
        _changes(extracts, dimension, date_col)
        .withColumn(dimension.end, end_date)
        .where(F.isnotnull("new"))
        .select(
            *dimension.keys,
            "new.*",
            F.col("day").alias(dimension.start),
            dimension.end,
            F.isnull(dimension.end).alias(dimension.current),
        )
    )


def _changes(extracts: DataFrame, dimension: Dimension, date_col: str) -> DataFrame:
    """Return changes per key and ``day`` with ``old`` and ``new`` values; null means absent."""
    source = extracts.select(
        *map(dimension.delivered, dimension.record_columns), date_col
    )
    keys = dimension.delivered_keys
    deduplicated = last_per_day(
        source.where(all_not_null(keys)), keys, date_col, record_order(dimension)
    )
    records = deduplicated.select(*stored_column_exprs(dimension), date_col)
    window = Window.partitionBy(*dimension.keys).orderBy(date_col)
    values = F.struct(*dimension.attributes)
    in_prev_extract = F.lag(date_col).over(window) == F.col("_before")
    in_next_extract = F.lead(date_col).over(window).eqNullSafe(F.col("_after"))
    compared = records.join(
        F.broadcast(_build_extract_calendar(extracts, date_col)), date_col
    ).withColumns(
        {
            "_old": F.when(in_prev_extract, F.lag(values).over(window)),
            "_gone_on": F.when(~in_next_extract, F.col("_after")),
        }
    )
    upsert_event = date_col, "_old", values, F.isnull("_before")
    delete_event = "_gone_on", values, F.lit(None), F.lit(False)
    events = F.stack(F.lit(2), *upsert_event, *delete_event).alias(
        "day", "old", "new", "is_initial"
    )
    return compared.select(*dimension.keys, events).where(
        F.isnotnull("day") & is_distinct_from("old", "new")
    )


def _build_extract_calendar(extracts: DataFrame, date_col: str) -> DataFrame:
    """Return each extract date with the previous and next ones; at most one row per day."""
    dates = extracts.select(date_col).distinct()
    sorted_dates = dates.agg(F.sort_array(F.collect_list(date_col)).alias("_dates"))
    return sorted_dates.select(
        "_dates", F.posexplode("_dates").alias("_nth", date_col)
    ).select(
        date_col,
        F.get("_dates", F.col("_nth") - 1).alias("_before"),
        F.get("_dates", F.col("_nth") + 1).alias("_after"),
    )
