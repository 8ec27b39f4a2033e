"""Validity periods of SCD type 2 versions.

A version is valid over the half-open interval ``[start, end)``. A null end means the version is
open-ended; a null start means it is never valid.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import nulls_last
from dimledger.model import Dimension

# Sentinel epoch days outside the range of dates that Spark can represent.
MIN_EPOCH_DAY = -(2**32)
MAX_EPOCH_DAY = 2**32


def to_epoch_day(column: Column | str) -> Column:
    """Convert a date or timestamp to days since the Unix epoch."""
    return F.unix_date(F.to_date(column)).cast("bigint")


def end_epoch_day(dimension: Dimension) -> Column:
    """Return a version's end date as an epoch day, or ``MAX_EPOCH_DAY`` if it is null."""
    return F.coalesce(to_epoch_day(dimension.end), F.lit(MAX_EPOCH_DAY))


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert an epoch day to a date, mapping the open-ended ``MAX_EPOCH_DAY`` to null."""
    return F.when(
        epoch_day < MAX_EPOCH_DAY, F.date_from_unix_date(epoch_day.cast("int"))
    )


def is_valid_on(dimension: Dimension, as_of_date: date | Column) -> Column:
    end = F.col(dimension.end)
    return (F.col(dimension.start) <= as_of_date) & (end.isNull() | (end > as_of_date))


def has_nonempty_period(dimension: Dimension) -> Column:
    start = F.col(dimension.start)
    end = F.col(dimension.end)
    return start.isNotNull() & (end.isNull() | (end > start))


def version_order(dimension: Dimension) -> list[Column]:
    """Return the sort order for a key's versions. If they overlap, the last takes precedence."""
    return nulls_last(dimension.start, dimension.end, *dimension.attributes)


def filter_date_range(
    df: DataFrame, column: str, since: date | Column | None, until: date | Column | None
) -> DataFrame:
    """Filter to rows whose timestamp falls in the date range ``[since, until)``.

    The bounds are cast instead of the column so the predicate can be pushed down to the scan.
    """
    timestamp = F.col(column)
    data_type = df.schema[column].dataType
    df = df if since is None else df.where(timestamp >= F.lit(since).cast(data_type))
    return df if until is None else df.where(timestamp < F.lit(until).cast(data_type))


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds between two TIMESTAMP_NTZ values, in any session time zone."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")
