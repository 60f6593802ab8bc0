"""Keys of the curated tables, checked snapshot by snapshot.

What is known about keys is kept in one versioned table between snapshots, so
a new season is judged from its own rows and that table alone.  It holds three
kinds of rows:

* ``entity``: each distinct team or division seen so far (``key`` is the row);
* ``key``: how many rows hold a key, by rule;
* ``failures``: the result, one row per table, rule and season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.numbers import parse_decimal_int
from dugout.plans.baseball.curated import NO_LEAGUE
from dugout.session import fresh_location
from dugout.sources.landing import current_version, read_current, write_version
from dugout.sources.tables import read_table

#: Rules by table: the columns that must be unique, and whether rows with a null there pass.
RULES = {
    "teams": {"primary_key": (("id",), False), "team_link:unique": (("link",), True)},
    "team_seasons": {"primary_key": (("id", "season", "league_id"), False)},
    "divisions": {"primary_key": (("id", "league_id"), False), "division_link:unique": (("link",), True)},
    "division_seasons": {"primary_key": (("id", "season"), False)},
}
#: Tables of distinct rows, and their columns.
ENTITIES = {"teams": ("id", "active", "link"), "divisions": ("id", "league_id", "active", "link")}
KNOWN = "kind string, table_name string, rule string, season long, key array<string>, n long"


def _text(*names: str) -> Column:
    return F.array(*[F.col(name).cast("string") for name in names])


def _key_cells(rows: DataFrame, table: str) -> DataFrame:
    """One row for each rule and row of a table: ``table_name, rule, season, key``."""
    cells = [F.when(F.lit(not skips_nulls) | F.col(names[0]).isNotNull(), F.struct(F.lit(rule).alias("rule"), _text(*names).alias("key"))) for rule, (names, skips_nulls) in RULES[table].items()]
    return rows.select(F.lit(table).alias("table_name"), F.col("season").alias("arrived"), F.inline(F.array_compact(F.array(*cells))))


def _season_cells(rows: DataFrame, table: str) -> DataFrame:
    """``table_name, rule, key, arrived, n`` for a table whose only rule is its primary key.

    Nearly every row has a key of its own there, so keys are counted as
    numbers: as text they would take several times the memory of a task.
    """
    names, _ = RULES[table]["primary_key"]
    counted = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), _text(*names).alias("key"), F.col("season").alias("arrived"), "n")


def _new_entities(rows: DataFrame, table: str, known: DataFrame) -> DataFrame:
    """Distinct rows not seen before, with the season that brought them."""
    names = ENTITIES[table]
    seen = known.where((F.col("kind") == "entity") & (F.col("table_name") == table)).select("key")
    found = rows.groupBy(*names).agg(F.min("season").alias("season"))
    return found.withColumn("key", _text(*names)).join(seen, "key", "left_anti").withColumn("table_name", F.lit(table))


def add_snapshots(location: str, raw_teams: DataFrame, raw_divisions: DataFrame) -> None:
    """Judge the seasons after those already known at ``location``, and keep what they add.

    Seasons that are known are not read again, so a repeated call changes nothing.
    """
    spark = raw_teams.sparkSession
    known = read_current(spark, location) if current_version(spark, location) else spark.createDataFrame([], KNOWN)
    last = known.agg(F.max("season")).first()[0]
    newer = F.lit(True) if last is None else F.col("season") > last
    teams = raw_teams.select("id", "season", "active", "link", F.coalesce("league_id", F.lit(NO_LEAGUE)).alias("league_id")).where(newer)
    divisions = raw_divisions.select("id", parse_decimal_int("season").alias("season"), "active", "link", "league_id").where(F.col("season").isNotNull() & newer)
    entities = {"teams": _new_entities(teams, "teams", known), "divisions": _new_entities(divisions, "divisions", known)}
    cells = _key_cells(entities["teams"], "teams").unionByName(_key_cells(entities["divisions"], "divisions"))

    key = ["table_name", "rule", "key"]
    counts = known.where("kind = 'key'").select(*key, F.lit(None).cast("long").alias("arrived"), "n")
    counts = counts.unionByName(cells.groupBy(*key, "arrived").agg(F.count(F.lit(1)).alias("n")))
    counts = counts.unionByName(_season_cells(teams, "team_seasons")).unionByName(_season_cells(divisions, "division_seasons"))
    # Earlier seasons come first, with all that was known before them at the head.
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*key).orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    risen = F.when(before > 1, F.col("n")).when(before == 1, F.col("n") + 1).when(F.col("n") > 1, F.col("n")).otherwise(0)
    rises = counts.withColumn("risen", risen).where("arrived IS NOT NULL").groupBy("table_name", "rule", F.col("arrived").alias("season")).agg(F.sum("risen").alias("risen"))

    seasons = [rows.select("season").distinct().withColumn("tables", F.array(*map(F.lit, names))) for rows, names in ((teams, ("teams", "team_seasons")), (divisions, ("divisions", "division_seasons")))]
    rules = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for table, some in RULES.items() for x in (table, list(some))])
    judged = seasons[0].unionByName(seasons[1]).select("season", F.explode("tables").alias("table_name")).withColumn("rule", F.explode(rules[F.col("table_name")]))
    past = known.where("kind = 'failures'").groupBy("table_name", "rule").agg(F.max_by("n", "season").alias("past"))
    total = F.sum(F.coalesce("risen", F.lit(0))).over(Window.partitionBy("table_name", "rule").orderBy("season")) + F.coalesce("past", F.lit(0))
    failures = judged.join(rises, ["table_name", "rule", "season"], "left").join(past, ["table_name", "rule"], "left").withColumn("n", total)

    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    parts = [
        known.where("kind <> 'key'"),
        counts.groupBy(*key).agg(F.sum("n").alias("n")).select(F.lit("key").alias("kind"), "*", none("long", "season")),
        failures.select(F.lit("failures").alias("kind"), "table_name", "rule", "season", none("array<string>", "key"), "n"),
        *[rows.select(F.lit("entity").alias("kind"), "table_name", none("string", "rule"), "season", "key", none("long", "n")) for rows in entities.values()],
    ]
    grown = parts[0]
    for part in parts[1:]:
        grown = grown.unionByName(part)
    if not judged.isEmpty():
        write_version(grown, location)


def snapshot_failures(known: DataFrame) -> DataFrame:
    """``table_name, rule, season, failing_rows, new_failing_rows`` after each season."""
    earlier = F.lag("n", 1, 0).over(Window.partitionBy("table_name", "rule").orderBy("season"))
    return known.where("kind = 'failures'").select("table_name", "rule", "season", F.col("n").alias("failing_rows"), (F.col("n") - earlier).alias("new_failing_rows"))


def key_failures_by_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rows that fail a key check after each yearly snapshot: the seasons so far at once, then the latest as it arrives.

    What is known about keys is kept at ``target`` (or a new shared folder);
    a later call with the same target reads only seasons that came since.
    """
    location = target or fresh_location(spark, "key_index")
    teams, divisions = read_table(spark, folder, "raw_teams"), read_table(spark, folder, "raw_divisions")
    latest = teams.agg(F.max("season")).first()[0]
    if latest is not None:
        add_snapshots(location, teams.where(F.col("season") < latest), divisions.where(parse_decimal_int("season") < latest))
    add_snapshots(location, teams, divisions)
    return snapshot_failures(read_current(spark, location))
