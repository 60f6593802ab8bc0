"""Several tables published together.

A publication is a small versioned list that says where the parts of each
table lie.  Parts are written first and never changed; readers move to all new
tables at the moment the next list is complete, and a run that stops before
that leaves the earlier tables as they were.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.landing import read_current, read_landed, write_once, write_version


def _list(location: str) -> str:
    return f"{location.rstrip('/')}/published"


def write_part(df: DataFrame, location: str, table: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write rows for a later publication; returns the part's place under ``location``."""
    place = f"parts/{table}-{uuid.uuid4().hex[:12]}"
    if partition_by:
        df = df.hint("rebalance", *[F.col(name) for name in partition_by])
    write_once(df, f"{location.rstrip('/')}/{place}", partition_by)
    return place


def publish(spark: SparkSession, location: str, tables: dict[str, list[str]]) -> None:
    """Publish ``tables`` (name to places of its parts) at once, in place of all published before."""
    rows = spark.createDataFrame(sorted(tables.items()), "table_name string, parts array<string>")
    write_version(rows.coalesce(1), _list(location))


def published(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """The tables now published at ``location``; raises if there are none."""
    return {row["table_name"]: row["parts"] for row in read_current(spark, _list(location)).collect()}


def read_parts(spark: SparkSession, location: str, parts: list[str], schema: str) -> DataFrame:
    """The rows of all parts of one table, with the columns that ``schema`` (DDL) names."""
    return reduce(DataFrame.unionByName, [read_landed(spark, f"{location.rstrip('/')}/{part}", schema) for part in parts])
