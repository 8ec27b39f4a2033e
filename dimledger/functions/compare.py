"""Null-safe comparison and ordering of rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true where none of the columns is null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def is_true(flag: str) -> Column:
    """Return the boolean column, treating null as false."""
    return F.col(flag).eqNullSafe(True)


def is_distinct_from(left: str, right: str) -> Column:
    """Compare two columns for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)


def as_positional_struct(*fields: Column | str) -> Column:
    """Build a struct with positional field names, so structs of the same types are comparable."""
    columns = (F.col(field) if isinstance(field, str) else field for field in fields)
    return F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions usable in both windows and aggregates."""
    return [expr for name in columns for expr in (F.isnull(name), F.col(name))]
