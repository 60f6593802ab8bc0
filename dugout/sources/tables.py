"""Reading landed Parquet tables from a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; a column list prunes the read schema."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
