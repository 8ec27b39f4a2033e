"""Ingestion and validation of incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimledger.plans.warehouse import CSV_LINES, CUSTOMER_CSV, QUARANTINE, Warehouse
from dimledger.sources import csv


def batch_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a directory of CSV files into one typed batch, using each file's own header."""
    lines = csv.read_folder(spark, Warehouse(spark, tables_dir).csv_folder())
    records = csv.parse(lines, CUSTOMER_CSV).records.drop("line_no")
    return records.toDF(*(name.lower() for name in records.columns))


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their file name, line number and rejection reason."""
    warehouse = Warehouse(spark, tables_dir)
    parsed = csv.parse(csv.with_headers(warehouse.read(CSV_LINES)), CUSTOMER_CSV)
    return warehouse.store().save(QUARANTINE, parsed.rejects)


def csv_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift and malformed keys before loading."""
    return csv.infer_types(
        csv.with_headers(Warehouse(spark, tables_dir).read(CSV_LINES))
    )
