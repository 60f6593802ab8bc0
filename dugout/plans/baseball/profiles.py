"""Profiles of the landed raw tables, kept season by season.

One versioned table holds the sketches of every table, column and season.  A
season that is there is not read again; a new one adds its own sketches, and
figures over all rows come from adding up those of the seasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.numbers import parse_decimal_int
from dugout.operators.profile import merge, profile, sketch_columns
from dugout.plans.baseball.curate import load_raw
from dugout.session import fresh_location
from dugout.sources.landing import current_version, read_current, write_version

#: Tables whose rows belong to a season.  Listings and rows without a season are small and profiled anew each time.
YEARLY = ("raw_seasons", "raw_divisions", "raw_teams")
KEYS = ("table_name", "column_name", "season")


def add_seasons(location: str, tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Profile the seasons of ``tables`` that ``location`` does not hold yet; returns them as (table, season)."""
    spark = next(iter(tables.values())).sparkSession
    known = read_current(spark, location) if current_version(spark, location) else None
    held: dict[str, list[int]] = {}
    if known is not None:
        for row in known.where("season IS NOT NULL").select("table_name", "season").distinct().collect():
            held.setdefault(row["table_name"], []).append(row["season"])
    parts = [] if known is None else [known.where("season IS NOT NULL")]
    for name, rows in tables.items():
        if name in YEARLY:
            text = rows.schema["season"].dataType.simpleString() == "string"
            season = parse_decimal_int(F.col("season")) if text else F.col("season").cast("long")
            new = rows.withColumn("_season", season).where(F.col("_season").isNull() | ~F.col("_season").isin(held.get(name, [])))
            found = sketch_columns(new, rows.columns, "_season").withColumnRenamed("_season", "season")
        else:
            found = sketch_columns(rows, rows.columns).withColumn("season", F.lit(None).cast("long"))
        parts.append(found.withColumn("table_name", F.lit(name)))
    write_version(reduce(DataFrame.unionByName, parts), location)
    now = read_current(spark, location).where("season IS NOT NULL").select("table_name", "season").distinct().collect()
    return sorted((r["table_name"], r["season"]) for r in now if r["season"] not in held.get(r["table_name"], []))


def column_profiles(sketches: DataFrame) -> DataFrame:
    """Figures per table, column and season, and over all rows where ``season`` is null."""
    whole = merge(sketches, "table_name", "column_name").withColumn("season", F.lit(None).cast("long"))
    return profile(whole.unionByName(sketches.where("season IS NOT NULL").select(*whole.columns)), *KEYS).select(
        *KEYS, "row_count", "null_count", "distinct_values", "frequent_values"
    )


def profile_raw_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rows, nulls, distinct and frequent values of every raw column, per season and overall.

    Sketches are kept at ``target`` (or a new shared folder); a later call
    with the same target reads only the seasons that came since.
    """
    location = target or fresh_location(spark, "profiles")
    add_seasons(location, load_raw(spark, folder))
    return column_profiles(read_current(spark, location))
