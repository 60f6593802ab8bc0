"""Records with all their fields, whatever these are: flattening, schema discovery and comparison.

A record is a parsed JSON value.  Its *leaves* are the dotted paths of its
scalars, arrays and nulls, with their values; an empty object has none.
Field names match exactly, case included.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.json import json_kind
from dugout.session import shared_dir
from dugout.sources.landing import read_landed, write_once

LEAVES = "array<struct<path:string,value:variant>>"
#: Numbers written in at most this many characters keep their value as a double.
EXACT_DIGITS = 15


def _members(value: Column) -> Column:
    """The members of a JSON object; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _entries(members: Column, prefix: Column) -> Column:
    entry = lambda e: F.struct(F.concat(prefix, e["key"]).alias("path"), e["value"].alias("value"))
    return F.transform(F.map_entries(members), entry)


def with_leaves(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with their ``leaves`` in place of the column ``record``, written to the checkpoint folder.

    Each pass opens the objects of one more level, and the passes end with the
    first that leaves no object.  A value that is no object has no leaves.
    """
    shared_dir(records.sparkSession)
    leaves = F.coalesce(_entries(_members(F.col(record)), F.lit("")), F.array().cast(LEAVES))
    flat = records.withColumn("leaves", leaves).drop(record).checkpoint()
    open_objects = F.exists("leaves", lambda leaf: _members(leaf["value"]).isNotNull())
    while not flat.where(open_objects).isEmpty():
        opened = F.transform("leaves", lambda leaf: F.coalesce(_entries(_members(leaf["value"]), F.concat(leaf["path"], F.lit("."))), F.array(leaf)))
        flat = flat.withColumn("leaves", F.flatten(opened)).checkpoint()
    return flat


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Column names that differ in case only are different columns within this block."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def column_types(flat: DataFrame) -> dict[str, str]:
    """A column type for each path among ``leaves``, sorted by path.

    Text, whole numbers, other numbers and booleans get their own types.  A
    path with arrays or with several kinds of values is a ``variant``, which
    holds each value as it came; one without any value is text.
    """
    leaf = flat.select(F.explode("leaves").alias("leaf")).select("leaf.path", "leaf.value")
    whole = F.schema_of_variant("value") == "BIGINT"
    kind = F.when(whole, "whole").otherwise(json_kind("value"))
    digits = F.when(kind.isin("whole", "number"), F.length(F.col("value").try_cast("string")))
    found = leaf.groupBy("path").agg(F.collect_set(F.when(kind != "null", kind)).alias("kinds"), F.max(digits).alias("digits"))
    plain = {(): "string", ("string",): "string", ("boolean",): "boolean", ("whole",): "bigint"}
    types = {}
    for row in sorted(found.collect(), key=lambda row: row.path):  # one row for each field of the dataset
        kinds = tuple(sorted(row.kinds))
        number = set(kinds) <= {"number", "whole"} and (row.digits or 0) <= EXACT_DIGITS
        types[row.path] = plain.get(kinds) or ("double" if number else "variant")
    return types


def all_fields(flat: DataFrame, types: dict[str, str]) -> DataFrame:
    """One column for each path; build and use it within :func:`case_sensitive`.

    Where a dotted name and a nested field share a path, the first value counts.
    """
    def column(path: str, dtype: str) -> Column:
        held = F.filter("leaves", lambda leaf: (leaf["path"] == path) & ~F.is_variant_null(leaf["value"]))
        value = F.get(held, F.lit(0))["value"]
        return (value if dtype == "variant" else value.try_cast(dtype)).alias(path)

    # A column needs a name even where no record has a field.
    return flat.select(*[column(path, dtype) for path, dtype in types.items()] or [F.lit(None).cast("string").alias("_none")])


def land_fields(records: DataFrame, location: str) -> tuple[list[str], int, int]:
    """Land one table with every field of ``records``; its field names, rows and filled values.

    A complete table at ``location`` stays as it is and is described instead.
    """
    spark = records.sparkSession
    with case_sensitive(spark):
        flat = with_leaves(records)
        write_once(all_fields(flat, column_types(flat)), location)
        landed = read_landed(spark, location)
        names = sorted(name for name in landed.columns if name != "_none")
        filled = [F.count(F.col(f"`{name.replace('`', '``')}`")) for name in names]
        rows, filled_values = landed.agg(F.count(F.lit(1)), sum(filled, F.lit(0))).first()
    return names, rows, filled_values


def _number_text(value: Column) -> Column:
    """A number's digits, alike for all ways to write it."""
    double = value.try_cast("double")
    size = F.abs(double)
    decimal = lambda scale: double.try_cast(f"decimal(38,{scale})").cast("string")
    digits = F.when(size < 1e7, decimal(30)).when(size < 1e18, decimal(19)).otherwise(decimal(0))
    plain = F.regexp_replace(F.regexp_replace(digits, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    # Only numbers with an exponent are parsed as doubles; all others are decimal text already.
    return F.when(F.schema_of_variant(value) == "DOUBLE", F.coalesce(plain, double.cast("string"))).otherwise(value.try_cast("string"))


def comparable(value: Column) -> Column:
    """Text that is equal for equal JSON values: numbers by value, objects in any order of members.

    Numbers with an exponent that lie in an array within an array or object
    compare as doubles are printed.
    """
    def scalar(v: Column) -> Column:
        return F.when(json_kind(v) == "number", F.concat(F.lit("number "), _number_text(v))).otherwise(F.to_json(v))

    items = F.try_variant_get(value, "$", "array<variant>")
    return F.when(items.isNotNull(), F.to_json(F.transform(items, scalar))).otherwise(scalar(value))
