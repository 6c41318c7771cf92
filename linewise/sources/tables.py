"""Readers for input tables stored as ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.runtime import files
from linewise.runtime.parallel import run_concurrently
from linewise.sources.schemas import COLUMN_TYPES, FEED_TABLES, get_schema_ddl


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(get_schema_ddl(table)).parquet(
        _table_path(data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with ``read_table`` and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_parquet_feed(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = FEED_TABLES
) -> dict[str, DataFrame]:
    """Read the given tables with schemas inferred from their files, skipping any that do not exist."""
    existing_tables = [
        table for table in tables if files.exists(spark, _table_path(data_dir, table))
    ]
    return run_concurrently(
        spark,
        lambda table: spark.read.parquet(_table_path(data_dir, table)),
        existing_tables,
    )


def with_declared_columns(df: DataFrame, table: str) -> DataFrame:
    """Add any declared columns missing from a feed table as typed nulls."""
    missing_columns = {
        name: data_type
        for name, data_type in COLUMN_TYPES[table].items()
        if name not in df.columns
    }
    return df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in missing_columns.items()
        }
    )


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
