"""Read batches of CSV files, each with its own header and by default one record per line.

Parsing operates on a DataFrame of lines (``file_name``, ``line_no``, ``line_text``), so large
files are split across tasks and a malformed line never affects adjacent lines. Each file is
identified by its path relative to the input folder.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dimledger.functions.compare import all_of
from dimledger.functions.costly import with_pushdown_barrier
from dimledger.functions.csv_fields import split_raw_fields, unquoted
from dimledger.model import Dimension
from dimledger.operators.joins import lookup_join
from dimledger.operators.schema import column_types, require_columns
from dimledger.operators.sequence import OrderedRows, max_before, sum_before
from dimledger.scratch import materialize, materialize_if_needed
from dimledger.sources import files

LINE_ORDER = ("file_name", "line_no")

# Patterns used to infer column types, narrowest type first.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}
NUMERIC_KEY_PATTERN = r"\A[0-9]{1,18}\z"

# A file too large for one writer may arrive as a partition folder of consecutive part files.
_PARTITION_FOLDER_PATTERN = r"(?<![^/])file_name=([^/]+)/[^/]+\z"
_URI_PREFIX_PATTERN = r"^[^/]*:(?://[^/]*)?"
_GLOB_SUFFIX_PATTERN = r"[^/]*[*?{\[].*"


@dataclass(frozen=True)
class CsvLayout:
    """The columns to load from CSV files. Files may have extra columns and any column order.

    :param columns: the Spark type of each column, keyed by its exact name in the header.
    :param keys: the key columns. A ``bigint`` key must be plain digits, without sign or padding.
    :param any_case: match header names case-insensitively.
    :param line_breaks: allow multiline quoted fields. An unclosed quote then also corrupts the
        following lines, up to the next one with an odd number of quotes.
    """

    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    any_case: bool = False
    line_breaks: bool = False

    @classmethod
    def of_table(
        cls, target_df: DataFrame, dimension: Dimension, line_breaks: bool = False
    ) -> CsvLayout:
        """Build a layout for the dimension's keys and attributes using the target's types."""
        require_columns(target_df, dimension.record_columns, "stored table")
        types = {
            name: dtype.simpleString()
            for name, dtype in column_types(target_df).items()
        }
        columns = {
            dimension.delivered(n): types[n.lower()] for n in dimension.record_columns
        }
        return cls(columns, any_case=True, line_breaks=line_breaks)


@dataclass(frozen=True)
class ParsedLines:
    """Parse results for all non-empty data lines: typed values or a rejection ``reason``."""

    rows: DataFrame
    layout: CsvLayout

    @property
    def records(self) -> DataFrame:
        valid_df = self.rows.where(F.isnull("reason"))
        return valid_df.select("file_name", "line_no", *self.layout.columns)

    @property
    def rejects(self) -> DataFrame:
        rejected_df = self.rows.where(F.isnotnull("reason"))
        return rejected_df.select("file_name", "line_no", "line_text", "reason")


def read_delivery(
    scanned_df: DataFrame, layout: CsvLayout, *, require_keys: bool = False
) -> ParsedLines:
    """Parse the output of :func:`scan_folder` and materialize the result for reuse."""
    parsed = parse(number_lines(scanned_df), layout, require_keys=require_keys)
    return ParsedLines(materialize(parsed.rows), layout)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder, each with its file's ``header``."""
    return number_lines(scan_folder(spark.read, folder))


def scan_folder(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read a folder's lines with their file split metadata, in batch or streaming mode."""
    raw_df = reader.options(lineSep="\n", recursiveFileLookup="true").text(folder)
    line = F.col("value")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    root = re.sub(
        _URI_PREFIX_PATTERN, "", files.qualify_path(raw_df.sparkSession, folder)
    )
    depth = len(re.findall("[^/]+", re.sub(_GLOB_SUFFIX_PATTERN, "", root)))
    return raw_df.select(
        F.lit(depth).alias("_depth"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_offset"),
        without_cr.alias("line_text"),
        line.endswith("\r").alias("has_return"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``header`` to the lines from :func:`scan_folder` without sorting them.

    A split is always read sequentially, so its rows get consecutive IDs. One summary row per
    split then gives its line offset within the file. The files are scanned only once, because
    Spark splits them differently after the cluster gains or loses an executor.
    """
    lines = materialize(scanned_df.withColumn("_id", F.monotonically_increasing_id()))
    split_keys = ["_path", "_offset"]
    split_stats_df = lines.groupBy(*split_keys).agg(
        _relative_file_name(F.col("_path"), F.max("_depth")).alias("file_name"),
        F.count("*").alias("_lines"),
        F.min("_id").alias("_first_id"),
        F.min_by("line_text", "_id").alias("_first_line"),
    )
    file_window = Window.partitionBy("file_name").orderBy(
        F.length("_path"), *split_keys
    )
    lines_before = F.sum("_lines").over(file_window) - F.col("_lines")
    offsets_df = split_stats_df.select(
        *split_keys,
        "file_name",
        (lines_before - F.col("_first_id") + 1).alias("_shift"),
        _parse_header(F.first("_first_line").over(file_window)).alias("header"),
    )
    line_no = (F.col("_id") + F.col("_shift")).alias("line_no")
    # Use a left join: an inner join could broadcast the lines and parse them all in one task.
    numbered_df = lines.join(materialize_if_needed(offsets_df), split_keys, "left")
    return numbered_df.select("file_name", line_no, "line_text", "has_return", "header")


def with_headers(lines: DataFrame) -> DataFrame:
    """Add each file's ``header`` to lines that are already numbered."""
    headers_df = lines.where("line_no = 1").select(
        "file_name", _parse_header(F.col("line_text")).alias("header")
    )
    return lookup_join(
        lines.select(*LINE_ORDER, "line_text"),
        materialize_if_needed(headers_df),
        ["file_name"],
    )


def write_folder(lines: DataFrame, folder: str) -> None:
    """Write archived lines as files for :func:`read_folder`, splitting large files into parts."""
    lines = lines.select("file_name", "line_no", "line_text")
    missing_headers_df = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
        .where("line_no > 1")
        .withColumns({"line_no": F.lit(1), "line_text": F.lit("")})
    )
    (
        lines.unionByName(missing_headers_df)
        .repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name")
        .text(folder, lineSep="\r\n")
    )


def parse(
    lines: DataFrame, layout: CsvLayout, *, require_keys: bool = False
) -> ParsedLines:
    """Validate and cast lines using their ``header``. Empty fields are null; nothing is trimmed.

    ``reason`` is the first of ``bad_header``, ``bad_quoting``, ``field_count``, ``bad_key`` and
    ``bad_value`` that applies.

    :param require_keys: reject lines with an empty key as ``bad_key``.
    """
    header, fields = F.col("header"), F.col("_fields")
    lines = _merge_multiline_records(lines) if layout.line_breaks else lines
    header_names = {
        name: name.lower() if layout.any_case else name for name in layout.columns
    }
    if layout.any_case:
        lines = lines.withColumn(
            "header", F.transform(header, lambda name: F.lower(name))
        )
    positions = {
        name: F.array_position(header, header_names[name]).cast("int")
        for name in header_names
    }
    string_values = {
        name: F.nullif(unquoted(F.get(fields, position - 1)), F.lit(""))
        for name, position in positions.items()
    }
    appears_once = (
        F.array_size(F.array_remove(header, name)) == F.array_size(header) - 1
        for name in header_names.values()
    )

    def is_valid_field(name: str) -> Column:
        text = F.col(name)
        dtype = layout.columns[name]
        is_key = name in layout.keys
        if is_key and dtype == "bigint":
            is_parsable = text.rlike(NUMERIC_KEY_PATTERN)
        else:
            is_parsable = text.try_cast(dtype).isNotNull()
        return F.when(text.isNull(), not (is_key and require_keys)).otherwise(
            is_parsable
        )

    reason = (
        F.when(header.isNull() | ~all_of(appears_once), "bad_header")
        .when(fields.isNull(), "bad_quoting")
        .when(F.array_size(fields) != F.array_size(header), "field_count")
        .when(~all_of(map(is_valid_field, layout.keys)), "bad_key")
        .when(~all_of(map(is_valid_field, layout.columns)), "bad_value")
    )
    parsed_df = (
        _split_data_lines(lines)
        .withColumns(string_values)
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_no",
            F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
            "reason",
            *(
                F.col(name).try_cast(dtype).alias(name)
                for name, dtype in layout.columns.items()
            ),
        )
    )
    return ParsedLines(parsed_df, layout)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file from all of the file's records."""
    records_df = _split_data_lines(lines).where(
        F.array_size("_fields") == F.array_size("header")
    )
    values_df = records_df.select(
        "file_name", F.posexplode("_fields").alias("_place", "_field")
    )
    value = F.col("_value")
    is_non_empty = value != ""
    profiles_df = (
        values_df.withColumn("_value", unquoted(F.col("_field")))
        .groupBy("file_name", "_place")
        .agg(
            F.count_if(is_non_empty).alias("n_values"),
            F.count_if(~is_non_empty).alias("n_empty"),
            *(
                F.bool_and(~is_non_empty | value.rlike(pattern)).alias(f"_is_{dtype}")
                for dtype, pattern in TYPE_PATTERNS.items()
            ),
        )
    )
    inferred_type = F.when(F.zeroifnull("n_values") == 0, "empty")
    for dtype in TYPE_PATTERNS:
        inferred_type = inferred_type.when(F.col(f"_is_{dtype}"), dtype)
    columns_df = lines.where("line_no = 1").select(
        "file_name", F.posexplode("header").alias("_place", "column_name")
    )
    return columns_df.join(profiles_df, ["file_name", "_place"], "left").select(
        "file_name",
        (F.col("_place") + 1).alias("column_no"),
        "column_name",
        inferred_type.otherwise("string").alias("inferred_type"),
        F.zeroifnull("n_values").alias("n_values"),
        F.zeroifnull("n_empty").alias("n_empty"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Append each line that starts inside quotes to the previous one, preserving the line break.

    A line starts inside quotes if an odd number of quotes precede it. That running count can be
    computed across multiple tasks per file.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    n_quotes = F.length(text) - F.length(F.replace(text, F.lit('"')))
    is_record_start = F.col("_quotes") % 2 == 0
    marked_df = (
        OrderedRows.of(materialize_if_needed(lines), ["file_name"], ["line_no"])
        .measure({"_quotes": sum_before(n_quotes)})
        .measure({"_begun": max_before(F.when(is_record_start, line_no))})
        .rows
    )
    newline = F.when(F.col("has_return"), "\r\n").otherwise("\n")
    parts = F.sort_array(
        F.collect_list(F.struct(line_no, F.concat(text, newline).alias("text")))
    )
    return marked_df.groupBy(
        "file_name",
        F.when(is_record_start, line_no).otherwise(F.col("_begun")).alias("line_no"),
        "header",
    ).agg(
        F.regexp_replace(F.array_join(parts["text"], ""), r"\r?\n\z", "").alias(
            "line_text"
        )
    )


def _split_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and split the remaining lines into ``_fields``."""
    fields = with_pushdown_barrier(
        split_raw_fields(F.col("line_text")).alias("_fields")
    )
    return lines.where("line_no > 1 AND line_text != ''").select("*", fields)


def _parse_header(first_line: Column) -> Column:
    return F.when(first_line != "", F.transform(split_raw_fields(first_line), unquoted))


def _relative_file_name(uri: Column, depth: Column) -> Column:
    """Strip the first ``depth`` segments from the path, always keeping the last segment."""
    segments = F.array_remove(
        F.split(F.regexp_replace(uri, _URI_PREFIX_PATTERN, ""), "/"), ""
    )
    relative_segments = F.slice(
        segments, F.least(depth + 1, F.size(segments)), F.size(segments)
    )
    path = _percent_decode(F.array_join(relative_segments, "/"))
    partition_value = _percent_decode(
        F.regexp_extract(path, _PARTITION_FOLDER_PATTERN, 1)
    )
    return F.concat(
        F.regexp_replace(path, _PARTITION_FOLDER_PATTERN, ""), partition_value
    )


def _percent_decode(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
