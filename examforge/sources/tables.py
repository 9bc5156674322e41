"""Raw input tables of the warehouse, as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXAM_ROWS = "exam_rows"
EXAM_DELIVERIES = "exam_deliveries"
DICTIONARY_SHEETS = "dictionary_sheets"
DICTIONARY_ARCHIVE = "dictionary_archive"  # earlier editions' dictionaries; only histories read it
RAW_TABLES = [EXAM_ROWS, EXAM_DELIVERIES, DICTIONARY_SHEETS]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
