"""Half-open word or character intervals, stored as arrays of ``start``, ``end`` structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often a lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint ones. Null gives an empty array.

    Starts and ends are sorted independently; there is a gap where a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.coalesce(
        bind_once(bounds, merge_sorted_bounds), F.array().cast(SPANS_TYPE)
    )


def total_span_length(disjoint_spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        disjoint_spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x.end - x.start
    )
