"""Division jobs: label fallbacks, name votes, realignments and unstable attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.numbers import parse_decimal_int
from dugout.operators.history import changes, settled_seasons
from dugout.plans.baseball import curated as C
from dugout.sources.tables import read_table


def label_fallbacks(raw_divisions: DataFrame, raw_leagues: DataFrame) -> DataFrame:
    """Division-season rows with a null name, and the label built from the league."""
    labelled = C.division_labels(raw_divisions.where(F.col("name").isNull()), raw_leagues)
    return labelled.select(F.col("id").alias("division_id"), "season", "league_id", "label")


def division_label_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Division-season rows whose missing name is replaced by '<league name>(<id>)'."""
    return label_fallbacks(read_table(spark, folder, "raw_divisions"), read_table(spark, folder, "raw_leagues"))


def name_votes(raw_divisions: DataFrame, raw_leagues: DataFrame) -> DataFrame:
    """Divisions whose settled name joins several tied labels, or has only a null winner."""
    labelled = C.division_labels(raw_divisions, raw_leagues)
    counts = labelled.groupBy("id", "label").count()
    top = counts.withColumn("_top", F.max("count").over(Window.partitionBy("id")))
    winners = top.where(F.col("count") == F.col("_top"))
    votes = winners.groupBy("id").agg(
        F.count(F.lit(1)).alias("winners"),
        F.count_if(F.col("label").isNull()).alias("_null_winner"),
        F.array_join(F.array_sort(F.collect_list("label")), " | ").alias("division_name"),
    )
    return votes.where((F.col("winners") > 1) | (F.col("_null_winner") > 0)).select(
        F.col("id").alias("division_id"), "winners", "division_name"
    )


def division_name_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Divisions whose canonical name joins several equally frequent names, or is empty."""
    return name_votes(read_table(spark, folder, "raw_divisions"), read_table(spark, folder, "raw_leagues"))


def realignments(raw_divisions: DataFrame) -> DataFrame:
    """Seasons where a division's league differs from its previous settled season."""
    rows = raw_divisions.select("id", parse_decimal_int("season").alias("season"), "league_id").where(
        F.col("season").isNotNull()
    )
    settled = settled_seasons(rows, "id", "season", ["league_id"], require_values=True)
    moved = changes(settled, "id", "season", ["league_id"])
    return moved.select(
        F.col("id").alias("division_id"), "season", F.col("from_league_id"), F.col("to_league_id")
    )


def division_realignments(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons in which a division belongs to a different league than in its previous season."""
    return realignments(read_table(spark, folder, "raw_divisions", ["id", "season", "league_id"]))


def unstable_attributes(raw_divisions: DataFrame) -> DataFrame:
    """Divisions with several distinct (league, active, link) triples."""
    triples = raw_divisions.select("id", "league_id", "active", "link").distinct()
    return (
        triples.groupBy("id")
        .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_set("league_id")).alias("league_ids"))
        .where(F.col("variants") > 1)
        .select(F.col("id").alias("division_id"), "variants", "league_ids")
    )


def unstable_division_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Divisions whose league, active flag or link vary across seasons."""
    return unstable_attributes(read_table(spark, folder, "raw_divisions", ["id", "league_id", "active", "link"]))
