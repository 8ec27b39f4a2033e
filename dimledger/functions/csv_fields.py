"""Strict RFC 4180 parsing of a single CSV line.

Spark's CSV reader silently repairs malformed quoting and maps the columns of all files by
position. Ingestion needs to validate each line independently and use each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def is_well_formed(line: Column) -> Column:
    """Return true if every field has no quotes or is fully quoted with inner quotes doubled."""
    return line.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(is_well_formed(line), fields)


def unquoted(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
