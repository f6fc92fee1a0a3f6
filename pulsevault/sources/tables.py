"""Warehouse tables stored as Parquet, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsevault.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; only the columns a plan uses are scanned."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
