"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column) -> Column:
    """Project named columns through a generator so downstream filters reuse the computed values.

    Predicate pushdown moves a filter below a projection by inlining the projected expression into
    every condition. The optimizer doesn't push filters through a generator, even a single-row one.
    """
    return F.inline_outer(F.array(F.struct(*columns)))
