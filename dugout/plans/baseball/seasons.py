"""League-season calendar jobs: cast failures, repairs, rule failures, summaries, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.dates import parse_iso_date
from dugout.operators.contracts import flag
from dugout.plans.baseball import curated as C
from dugout.plans.baseball.raw import SEASON_DATE_FIELDS
from dugout.session import shared_dir
from dugout.sources.tables import read_table

REPAIRED_DATES = ("pre_end", "off_start", "regular_end", "first_half_end", "off_end")


def date_cast_failures(raw_seasons: DataFrame) -> DataFrame:
    """Per raw row and calendar field: non-null text that is not a real yyyy-MM-dd date."""
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(f"seasonDateInfo_{name}").alias("value"))
            for name in SEASON_DATE_FIELDS
        ]
    )
    exploded = raw_seasons.select(F.col("id").alias("league_id"), "season", F.inline(cells))
    return exploded.where(F.col("value").isNotNull() & parse_iso_date("value").isNull())


def season_date_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Season date texts that are not valid calendar dates."""
    return date_cast_failures(read_table(spark, folder, "raw_seasons"))


def date_repairs(raw_seasons: DataFrame) -> DataFrame:
    """Per row and repaired column whose final value differs from the parsed one."""
    parsed = C.season_calendars(raw_seasons)
    before = parsed.select("*", *[F.col(c).alias(f"_before_{c}") for c in REPAIRED_DATES])
    repaired = C.repair_calendar(before)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"_before_{c}").alias("before"), F.col(c).alias("after")
            )
            for c in REPAIRED_DATES
        ]
    )
    exploded = repaired.select("league_id", "season", "sport_id", F.inline(cells))
    return exploded.where(~F.col("before").eqNullSafe(F.col("after")))


def season_date_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which season dates the repair stages changed, before and after."""
    return date_repairs(read_table(spark, folder, "raw_seasons"))


def date_rule_failures(seasons: DataFrame) -> DataFrame:
    """Per curated season row: each date-order comparison that is false (null passes)."""
    cells = F.array(*[F.when(cmp() == F.lit(False), F.lit(name)) for name, cmp in C.DATE_ORDER])
    return seasons.select("league_id", "season", "sport_id", F.explode(F.array_compact(cells)).alias("comparison"))


def season_date_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The date-order comparisons each repaired league-season fails."""
    return date_rule_failures(C.seasons_table(read_table(spark, folder, "raw_seasons")))


def valid_seasons(raw_seasons: DataFrame) -> DataFrame:
    """Curated season rows passing every check, the key check included."""
    flagged = flag(C.seasons_table(raw_seasons), C.SEASONS)
    return flagged.where(F.size("failed_rules") == 0).select(*C.SEASONS.names)


def calendar_summary(seasons: DataFrame) -> DataFrame:
    """Regular-season length per (sport, season): league count, mean, min and max days."""
    days = F.datediff("regular_end", "regular_start")
    return seasons.groupBy("sport_id", "season").agg(
        F.count(F.lit(1)).alias("leagues"),
        F.avg(days).alias("avg_regular_days"),
        F.min(days).cast("int").alias("min_regular_days"),
        F.max(days).cast("int").alias("max_regular_days"),
    )


def season_calendar_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-season length per sport and season over valid curated league-seasons."""
    return calendar_summary(valid_seasons(read_table(spark, folder, "raw_seasons")))


def overlaps(seasons: DataFrame) -> DataFrame:
    """Pairs of calendars of one league that share a day, once each, with the days they share.

    A calendar runs from the pre-season's start to the later of the season's
    and the off-season's end.  Calendars meet by the years they touch, so those
    far apart are never compared; a pair that shares several years is taken in
    the first of them.
    """
    who = F.struct("season", "sport_id").alias("who")
    spans = seasons.select("league_id", who, F.col("pre_start").alias("start"), F.greatest("season_end", "off_end").alias("end"))
    by_year = spans.select("*", F.explode(F.sequence(F.year("start"), F.year("end"))).alias("year"))
    start, end = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
    met = (F.col("a.who") < F.col("b.who")) & (start <= end) & (F.year(start) == F.col("year"))
    pairs = by_year.alias("a").join(by_year.alias("b"), ["league_id", "year"]).where(met)
    return pairs.select(
        "league_id", "a.who.season", "a.who.sport_id", F.col("b.who.season").alias("other_season"), F.col("b.who.sport_id").alias("other_sport_id"),
        start.alias("overlap_start"), end.alias("overlap_end"),
    )


def overlapping_league_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Valid seasons of one league whose calendars overlap."""
    return overlaps(valid_seasons(read_table(spark, folder, "raw_seasons")))


def in_play_by_day(seasons: DataFrame) -> DataFrame:
    """Per sport and day: leagues and teams whose regular season is under way.

    A league counts once a day even if two of its seasons overlap; the teams
    of both count.  A season without both dates, or that ends before it
    starts, has no days.
    """
    days = seasons.where("regular_start <= regular_end").select(
        "sport_id", "league_id", "n_teams", F.explode(F.sequence("regular_start", "regular_end")).alias("day")
    )
    leagues = days.groupBy("sport_id", "day", "league_id").agg(F.sum("n_teams").alias("teams"))
    return leagues.groupBy("sport_id", "day").agg(F.count("league_id").alias("leagues"), F.sum("teams").alias("teams"))


def leagues_in_play_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Leagues and teams in their regular season on every calendar day."""
    return in_play_by_day(valid_seasons(read_table(spark, folder, "raw_seasons")))


# Calendar measures compared against similar league-seasons, and the robust
# z-score above which a value is called unusual.
CALENDAR_MEASURES = {
    "regular_days": lambda: F.datediff("regular_end", "regular_start"),
    "season_days": lambda: F.datediff("season_end", "season_start"),
    "preseason_days": lambda: F.datediff("pre_end", "pre_start"),
    "regular_start_day": lambda: F.dayofyear("regular_start"),
    "regular_end_day": lambda: F.dayofyear("regular_end"),
    "offseason_gap_days": lambda: F.datediff("off_start", "regular_end"),
}
ANOMALY_Z = 3.5
MAD_TO_SIGMA = 1.4826
#: Values that a peer group needs before it is compared with.
MIN_PEERS = 5


def _with_median(counted: DataFrame, value: str, name: str) -> DataFrame:
    """Add the median of ``value`` among the peers, where each row counts ``n`` times: the lower of two middle ones."""
    group = Window.partitionBy("peer_group", "measure")
    upto, total = F.sum("n").over(group.orderBy(value)), F.sum("n").over(group)
    return counted.withColumn("_half", F.when(2 * upto >= total, F.col(value))).withColumn(name, F.min("_half").over(group)).drop("_half")


def calendar_anomalies(seasons: DataFrame, era_years: int = 10, z: float = ANOMALY_Z) -> DataFrame:
    """League-seasons whose calendar measures sit far from similar league-seasons.

    "Similar" means the same sport in the same era (``era_years``-year
    buckets).  Where that leaves fewer than ``MIN_PEERS`` values, the sport's
    other eras count too, and then all sports.  Each measure is scored by a
    robust z-score: distance from the group median over 1.4826 x the median
    absolute deviation.  Groups whose deviation is zero flag any value away
    from the median.  The measures are numbers of days, so peers are compared
    by distinct value with its count, and only flagged values are looked up
    among the seasons.  Returns one row per flagged (league-season, measure);
    where a league-season repeats, its most unusual value.
    """
    shared_dir(seasons.sparkSession)
    cells = F.array(
        *[F.struct(F.lit(name).alias("measure"), expr().cast("double").alias("value")) for name, expr in CALENDAR_MEASURES.items()]
    )
    era = F.coalesce(F.floor(F.col("season") / era_years), F.lit(-1)).alias("era")
    sport = F.coalesce(F.col("sport_id").cast("string"), F.lit("none")).alias("sport")
    long = seasons.select("league_id", "season", "sport_id", sport, era, F.inline(cells)).where(F.col("value").isNotNull())
    cell = ["sport", "era", "measure", "value"]
    # The peer groups of a value, narrowest first.
    groups = F.array(*map(lambda g: F.concat_ws("/", *g), (["sport", "era"], ["sport"], [F.lit("all")])))
    counted = long.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).select("*", F.posexplode(groups).alias("width", "peer_group")).checkpoint()

    group = ["peer_group", "measure", "value"]
    peers = counted.groupBy(*group).agg(F.sum("n").alias("n"))
    peers = peers.withColumn("peers", F.sum("n").over(Window.partitionBy("peer_group", "measure")))
    peers = _with_median(peers, "value", "median").withColumn("abs_dev", F.abs(F.col("value") - F.col("median")))
    scored = _with_median(peers, "abs_dev", "mad").withColumn(
        "robust_z",
        F.when(F.col("mad") > 0, F.col("abs_dev") / (F.col("mad") * MAD_TO_SIGMA)).when(
            F.col("abs_dev") > 0, F.lit(float("inf"))
        ).otherwise(F.lit(0.0)),
    )
    few = F.col("peers") < MIN_PEERS
    narrowest = F.min_by(F.struct("robust_z", "median", "mad", "peers"), F.struct(few, F.when(few, -F.col("width")).otherwise(F.col("width"))))
    judged = counted.drop("n").join(scored.drop("n"), group).groupBy(*cell).agg(narrowest.alias("_r"))
    flagged = judged.where(F.col("_r.robust_z") > z)
    # The seasons are the large side whatever their estimated size, so they are never the one sent to every task.
    found = long.join(flagged.hint("shuffle_hash"), cell)
    most = F.max(F.struct("_r.robust_z", "value", "_r.median", "_r.mad", "_r.peers")).alias("_m")
    return found.groupBy("league_id", "season", "sport_id", "measure").agg(most).select(
        "league_id", "season", "sport_id", "measure", "_m.value", "_m.median", "_m.mad", "_m.robust_z", "_m.peers"
    )


def season_calendar_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """League-season calendars that look unusual against the same sport's era."""
    return calendar_anomalies(C.seasons_table(read_table(spark, folder, "raw_seasons")))

