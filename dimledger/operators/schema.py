"""Schema enforcement and evolution for stored tables. Column matching is case-insensitive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from dimledger.errors import MissingColumns
from dimledger.model import Dimension


def column_types(df: DataFrame) -> dict[str, DataType]:
    """Map each lowercased column name to its data type."""
    return {field.name.lower(): field.dataType for field in df.schema}


def has_column(df: DataFrame, name: str) -> bool:
    return name.lower() in column_types(df)


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    types = column_types(df)
    if missing := [name for name in names if name.lower() not in types]:
        raise MissingColumns(f"the {label} lacks the columns {missing}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    types = column_types(df)
    exact_names = set(df.columns)

    def conform_column(name: str, data_type: DataType) -> Column | str:
        if name in exact_names and types[name.lower()] == data_type:
            return name
        return (
            (F.col(name) if name.lower() in types else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    return df.select(*(conform_column(field.name, field.dataType) for field in schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def add_missing_attributes(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add attributes missing from ``target`` as null columns, after its existing attributes."""
    missing = [
        name
        for name in dimension.attributes
        if name.lower() not in column_types(target)
    ]
    require_columns(source, map(dimension.delivered, missing), "batch")
    types = column_types(source)
    null_cols = [
        F.lit(None).cast(types[dimension.delivered(name).lower()]).alias(name)
        for name in missing
    ]
    record_cols = {name.lower() for name in dimension.record_columns}
    insert_at = 1 + max(
        (i for i, name in enumerate(target.columns) if name.lower() in record_cols),
        default=0,
    )
    return target.select(
        *target.columns[:insert_at], *null_cols, *target.columns[insert_at:]
    )
