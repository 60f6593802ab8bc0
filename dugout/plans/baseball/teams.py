"""Team snapshot jobs: history, counts, references, graphs, sketches and name checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.numbers import parse_decimal_int
from dugout.functions.text import fold_text, squash_lower
from dugout.operators.graph import connected_components, follow_to_root
from dugout.operators.history import changes, intervals, settled_seasons
from dugout.operators.repair import group_mode
from dugout.operators.similarity import near_duplicates
from dugout.plans.baseball.curated import NO_LEAGUE
from dugout.session import shared_dir, spread_for_compute
from dugout.sources.tables import read_table


def teams(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "raw_teams", columns)


# --- history -----------------------------------------------------------------

HISTORY_COLUMNS = ("name", "locationName", "league_id", "division_id")


def history_intervals(raw_teams: DataFrame) -> DataFrame:
    """Runs of consecutive settled seasons with unchanged name, location, league and division."""
    settled = settled_seasons(raw_teams, "id", "season", HISTORY_COLUMNS)
    runs = intervals(settled, "id", "season", HISTORY_COLUMNS)
    return runs.select(
        F.col("id").alias("team_id"),
        "from_season",
        "to_season",
        F.col("name").alias("team_name"),
        F.col("locationName").alias("location_name"),
        "league_id",
        "division_id",
    )


def team_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's yearly snapshots compressed into intervals of unchanged attributes."""
    return history_intervals(teams(spark, folder, ["id", "season", *HISTORY_COLUMNS]))


def relocations(raw_teams: DataFrame) -> DataFrame:
    """Seasons whose settled non-null location differs from the previous one."""
    settled = settled_seasons(raw_teams, "id", "season", ["locationName"], require_values=True)
    return changes(settled, "id", "season", ["locationName"]).select(
        F.col("id").alias("team_id"),
        "season",
        F.col("from_locationName").alias("from_location"),
        F.col("to_locationName").alias("to_location"),
    )


def team_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons in which a team's location differs from its previous known location."""
    return relocations(teams(spark, folder, ["id", "season", "locationName"]))


def membership_changes(raw_teams: DataFrame) -> DataFrame:
    """Seasons whose settled league (null read as -1) differs from the previous one."""
    rows = raw_teams.select("id", "season", F.coalesce(F.col("league_id"), F.lit(NO_LEAGUE)).alias("league"))
    settled = settled_seasons(rows, "id", "season", ["league"])
    return changes(settled, "id", "season", ["league"]).select(
        F.col("id").alias("team_id"),
        "season",
        F.col("from_league").alias("from_league_id"),
        F.col("to_league").alias("to_league_id"),
    )


def league_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons in which a team plays in a different league from its previous listed season."""
    return membership_changes(teams(spark, folder, ["id", "season", "league_id"]))


def turnover(raw_teams: DataFrame) -> DataFrame:
    """Each league's teams by season, and where they came from and went.

    A team counts in a season if all its rows there agree on the league (null
    is -1).  ``new_teams``, ``moved_in`` and ``resumed`` are among ``teams``;
    ``moved_out``, ``folded`` and ``paused`` are missing since the season
    before.
    """
    league = F.coalesce("league_id", F.lit(NO_LEAGUE))
    agreed = F.when(F.min(league) == F.max(league), F.min(league)).alias("league_id")
    history = Window.partitionBy("id").orderBy("season")
    near = lambda step, value: F.when(F.lag("season", step).over(history) == F.col("season") - step, F.lag(value, step).over(history))
    seasons = raw_teams.groupBy("id", "season").agg(agreed).select(
        "*", F.row_number().over(history).alias("nth"), F.lead("season").over(history).alias("next_season"), near(1, "league_id").alias("before"), near(-1, "league_id").alias("after")
    ).where(F.col("league_id").isNotNull())
    here, came = F.col("league_id"), F.col("before")
    kind = F.when(F.col("nth") == 1, "new_teams").when(came.isNull(), "resumed").when(came != here, "moved_in")
    left = F.when(F.col("next_season").isNull(), "folded").when(F.col("after").isNull(), "paused").when(F.col("after") != here, "moved_out")
    event = lambda season, present, what: F.struct(season.alias("season"), F.lit(present).alias("present"), what.alias("event"))
    events = seasons.select("league_id", F.inline(F.array(event(F.col("season"), True, kind), event(F.col("season") + 1, False, left))))
    count = lambda name: F.count_if(F.col("event") == name).alias(name)
    counts = events.groupBy("league_id", "season").agg(F.count_if("present").alias("teams"), *map(count, ("new_teams", "moved_in", "resumed", "moved_out", "folded", "paused")))
    return counts.join(raw_teams.select("season").distinct(), "season", "left_semi").select("league_id", "season", *counts.columns[2:])


def league_team_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Teams founded, folded, paused, resumed or moved between leagues, by league and season."""
    return turnover(teams(spark, folder, ["id", "season", "league_id"]))


def season_gaps(raw_teams: DataFrame) -> DataFrame:
    """Teams whose listed seasons skip years between their first and last."""
    per_team = raw_teams.groupBy("id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").alias("listed_seasons"),
    )
    missing = F.col("last_season") - F.col("first_season") + 1 - F.col("listed_seasons")
    return per_team.select(
        F.col("id").alias("team_id"), "first_season", "last_season", "listed_seasons", missing.alias("missing_seasons")
    ).where(F.col("missing_seasons") > 0)


def team_season_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Teams whose snapshot history skips seasons."""
    return season_gaps(teams(spark, folder, ["id", "season"]))


# --- counts and references -----------------------------------------------------


def active_counts(raw_teams: DataFrame) -> DataFrame:
    """Distinct teams and non-null leagues per (sport, season); null sport is its own group."""
    return raw_teams.groupBy("sport_id", "season").agg(
        F.count_distinct("id").alias("teams"), F.count_distinct("league_id").alias("leagues")
    )


def active_teams_by_sport_season(spark: SparkSession, folder: str) -> DataFrame:
    """Teams and leagues present per sport and season."""
    return active_counts(teams(spark, folder, ["sport_id", "season", "id", "league_id"]))


def affiliate_counts(raw_teams: DataFrame) -> DataFrame:
    """Affiliates per (parent, season), and whether the parent is itself listed that season."""
    affiliates = (
        raw_teams.where(F.col("parentOrgId").isNotNull())
        .groupBy(F.col("parentOrgId").alias("parent_org_id"), "season")
        .agg(F.count_distinct("id").alias("affiliates"))
    )
    listed = raw_teams.select(F.col("id").alias("parent_org_id"), "season").distinct().withColumn("parent_listed", F.lit(True))
    return affiliates.join(listed, ["parent_org_id", "season"], "left").withColumn(
        "parent_listed", F.coalesce(F.col("parent_listed"), F.lit(False))
    )


def affiliate_counts_by_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliated teams per parent organisation and season."""
    return affiliate_counts(teams(spark, folder, ["id", "season", "parentOrgId"]))


def team_counts_vs_declared(raw_teams: DataFrame, raw_seasons: DataFrame) -> DataFrame:
    """Observed distinct teams per (league, season) beside the league-season's declared count."""
    observed = (
        raw_teams.select(F.coalesce(F.col("league_id"), F.lit(NO_LEAGUE)).alias("league_id"), "season", "id")
        .groupBy("league_id", "season")
        .agg(F.count_distinct("id").alias("observed_teams"))
    )
    declared = (
        raw_seasons.select(F.col("id").alias("league_id"), parse_decimal_int("season").alias("season"), "numTeams")
        .where(F.col("season").isNotNull())
        .groupBy("league_id", "season")
        .agg(F.count_distinct("numTeams").alias("_n"), F.max("numTeams").alias("_v"))
        .select("league_id", "season", F.when(F.col("_n") == 1, F.col("_v")).alias("declared_teams"))
    )
    return observed.join(declared, ["league_id", "season"], "left")


def league_season_team_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Teams listed per league and season against the declared team count."""
    return team_counts_vs_declared(
        teams(spark, folder, ["league_id", "season", "id"]), read_table(spark, folder, "raw_seasons", ["id", "season", "numTeams"])
    )


def orphan_divisions(raw_teams: DataFrame, raw_divisions: DataFrame) -> DataFrame:
    """Team seasons naming a division absent from that season's division snapshot."""
    refs = (
        raw_teams.where(F.col("division_id").isNotNull())
        .select(F.col("id").alias("team_id"), "season", "division_id")
        .distinct()
        .withColumn("_season_text", F.col("season").cast("string"))
    )
    known = raw_divisions.select(F.col("id").alias("division_id"), F.col("season").alias("_season_text")).distinct()
    return refs.join(known, ["division_id", "_season_text"], "left_anti").select("team_id", "season", "division_id")


def orphan_division_references(spark: SparkSession, folder: str) -> DataFrame:
    """Team seasons that name a division missing from that season's snapshot."""
    return orphan_divisions(
        teams(spark, folder, ["id", "season", "division_id"]), read_table(spark, folder, "raw_divisions", ["id", "season"])
    )


def undated_league_seasons(raw_teams: DataFrame, raw_seasons: DataFrame) -> DataFrame:
    """(league, season) with teams but no calendar row, and their distinct team count."""
    present = (
        raw_teams.where(F.col("league_id").isNotNull())
        .groupBy("league_id", "season")
        .agg(F.count_distinct("id").alias("teams"))
        .withColumn("_season_text", F.col("season").cast("string"))
    )
    dated = raw_seasons.select(F.col("id").alias("league_id"), F.col("season").alias("_season_text")).distinct()
    return present.join(dated, ["league_id", "_season_text"], "left_anti").select("league_id", "season", "teams")


def teams_in_undated_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """League-seasons that have teams but no season calendar row."""
    return undated_league_seasons(
        teams(spark, folder, ["league_id", "season", "id"]), read_table(spark, folder, "raw_seasons", ["id", "season"])
    )


# --- repairs audited -------------------------------------------------------------


def location_imputations(raw_teams: DataFrame) -> DataFrame:
    """Rows with a null location whose team has a most frequent location, and its votes."""
    modes = group_mode(raw_teams, "id", "locationName")
    return (
        raw_teams.where(F.col("locationName").isNull())
        .select("id", "season")
        .join(modes, "id")
        .select(F.col("id").alias("team_id"), "season", F.col("mode").alias("location_name"), "votes")
    )


def team_location_imputations(spark: SparkSession, folder: str) -> DataFrame:
    """Team seasons whose missing location is filled with the team's usual location."""
    return location_imputations(teams(spark, folder, ["id", "season", "locationName"]))


def unstable_attributes(raw_teams: DataFrame) -> DataFrame:
    """Teams with several distinct (active, link) pairs."""
    pairs = raw_teams.select("id", "active", "link").distinct()
    return (
        pairs.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("active")).alias("active_values"),
            F.array_sort(F.collect_set("link")).alias("links"),
        )
        .where(F.col("variants") > 1)
        .withColumnRenamed("id", "team_id")
    )


def unstable_team_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Teams whose active flag or link vary across seasons."""
    return unstable_attributes(teams(spark, folder, ["id", "active", "link"]))


def normalization_conflicts(raw_teams: DataFrame) -> DataFrame:
    """Per team and column (name, locationName): distinct raw texts sharing one normal form."""
    texts = (
        raw_teams.select(
            F.col("id").alias("team_id"),
            F.inline(
                F.array(
                    F.struct(F.lit("name").alias("column_name"), F.col("name").alias("text")),
                    F.struct(F.lit("locationName").alias("column_name"), F.col("locationName").alias("text")),
                )
            ),
        )
        .where(F.col("text").isNotNull())
        .distinct()
    )
    folded = spread_for_compute(texts, "team_id").withColumn("normalized", fold_text("text"))
    return (
        folded.groupBy("team_id", "column_name", "normalized")
        .agg(F.array_sort(F.collect_list("text")).alias("variants"))
        .where(F.size("variants") > 1)
    )


def name_normalization_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Team names or locations that differ only by case, white space or Unicode form."""
    return normalization_conflicts(teams(spark, folder, ["id", "name", "locationName"]))


def name_near_duplicates(raw_teams: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of normalised team names with 3-gram Jaccard similarity at least ``threshold``."""
    names = raw_teams.select(squash_lower("name").alias("text"))
    return near_duplicates(names, "text", threshold).select(
        F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "similarity"
    )


def team_name_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Nearly identical team names (spelling or spacing variants), found by MinHash banding."""
    return name_near_duplicates(teams(spark, folder, ["name"]))


# --- graphs --------------------------------------------------------------------


def latest_parents(raw_teams: DataFrame) -> DataFrame:
    """One row per team id: the smallest non-null parent on its latest season's rows (or null)."""
    per_season = raw_teams.groupBy("id", "season").agg(F.min("parentOrgId").alias("parent"))
    return per_season.groupBy("id").agg(F.max(F.struct("season", "parent")).alias("_l")).select(
        F.col("id").alias("node"), F.col("_l.parent").alias("parent")
    )


def parent_roots(raw_teams: DataFrame) -> DataFrame:
    """Each team's top parent organisation, chain depth, and loop flag."""
    resolved = follow_to_root(latest_parents(raw_teams))
    team_ids = raw_teams.select(F.col("id").alias("node")).distinct()
    return resolved.join(team_ids, "node", "left_semi").select(
        F.col("node").alias("team_id"), F.col("root").alias("root_id"), "depth", "in_cycle"
    )


def parent_org_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Follow parent-organisation links to the top organisation, detecting loops and dangling parents."""
    return parent_roots(teams(spark, folder, ["id", "season", "parentOrgId"]))


def venue_groups(raw_teams: DataFrame) -> DataFrame:
    """Teams connected through shared venues, transitively: group id (smallest team) and size.

    Each venue links its teams to the venue's smallest team (a star, never all
    pairs), and connected components run over those links.
    """
    links = raw_teams.where(F.col("venue_id").isNotNull()).select("id", "venue_id").distinct()
    hubs = links.groupBy("venue_id").agg(F.min("id").alias("hub"))
    edges = links.join(hubs, "venue_id").where(F.col("id") != F.col("hub")).select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    components = connected_components(edges)
    team_ids = raw_teams.select(F.col("id").alias("team_id")).distinct()
    grouped = team_ids.join(components, F.col("team_id") == F.col("node"), "left").select(
        "team_id", F.coalesce(F.col("component"), F.col("team_id")).alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("team_id", "group_id", "group_size")


def venue_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of teams connected through shared venues across all seasons."""
    return venue_groups(teams(spark, folder, ["id", "venue_id"]))


# Attributes that tie a team id to the one it follows: the same venue, the
# same nickname in the same league, or the same parent organisation.
LINEAGE_EVIDENCE = (
    ("venue", ("venue_id",)),
    ("nickname_league", ("teamName", "league_id")),
    ("parent_org", ("parentOrgId",)),
)


def _lineage_blocks(rows: DataFrame, season: Column, order: list[Column]) -> DataFrame:
    """Ids by what ties them to others: ``evidence, key, season``, their rank among the ids there, and whether ``order`` sets them apart from the one before."""
    ties = [F.struct(F.lit(name).alias("evidence"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key")) for name, columns in LINEAGE_EVIDENCE]
    tied = rows.select("*", season.alias("block_season"), F.inline(F.array(*ties))).where(~F.exists("key", F.isnull))
    ranked, place = Window.partitionBy("evidence", "key", "block_season").orderBy(*order, "id"), F.struct(*order)
    return tied.select("id", F.col("block_season").alias("season"), "evidence", "key", F.row_number().over(ranked).alias("rank"), (~F.lag(place).over(ranked).eqNullSafe(place)).alias("apart"))


def franchise_links(raw_teams: DataFrame, max_gap: int = 3) -> DataFrame:
    """Successor links between team ids that continue one franchise.

    A team id whose snapshots end in season s may continue as an id whose
    snapshots start within ``max_gap`` seasons after s, when they share a
    venue, a nickname in the same league, or a parent organisation (last row
    of the old id against first row of the new one).  Where several ids end
    and start with the same attributes, they are matched by rank, those with
    most seasons first, so no two sets of ids are crossed; an id with as many
    seasons as the one before needs a second kind of evidence.  Each old id keeps its best-supported successor and each new id
    its best-supported predecessor, and only mutual choices become links.
    Returns ``from_team_id, to_team_id, season, evidence, franchise_id`` where
    the franchise id is the smallest team id of the linked chain.
    """
    shared_dir(raw_teams.sparkSession)
    columns = sorted({c for _, cs in LINEAGE_EVIDENCE for c in cs})
    row = F.struct(*columns)
    per_season = raw_teams.groupBy("id", "season").agg(F.min(row).alias("row"))
    spans = per_season.groupBy("id").agg(
        F.min("season").alias("first"), F.max("season").alias("last"), F.count(F.lit(1)).alias("seasons"), F.min_by("row", "season").alias("start"), F.max_by("row", "season").alias("end")
    ).checkpoint()
    longest = [-F.col("seasons")]
    ends = spans.select("id", "last", "seasons", "end.*", F.explode(F.sequence(F.lit(1), F.lit(max_gap))).alias("gap"))
    ends = _lineage_blocks(ends, F.col("last") + F.col("gap"), [F.col("gap"), *longest]).withColumnsRenamed({"id": "from_team_id", "apart": "from_apart"})
    starts = _lineage_blocks(spans.select("id", "first", "seasons", "start.*"), F.col("first"), longest).withColumnRenamed("id", "to_team_id")
    scored = (
        ends.join(starts, ["evidence", "key", "season", "rank"])
        .groupBy("from_team_id", "to_team_id", "season")
        .agg(F.array_sort(F.collect_set("evidence")).alias("evidence"), F.bool_or(F.col("from_apart") & F.col("apart")).alias("apart"))
        .withColumn("score", F.size("evidence"))
        .where(F.col("apart") | (F.col("score") > 1))
        .drop("apart")
        .checkpoint()
    )
    best_next = scored.groupBy("from_team_id").agg(F.min_by("to_team_id", F.struct(-F.col("score"), "to_team_id")).alias("to_team_id"))
    best_previous = scored.groupBy("to_team_id").agg(F.min_by("from_team_id", F.struct(-F.col("score"), "from_team_id")).alias("from_team_id"))
    pair = ["from_team_id", "to_team_id"]
    links = scored.join(best_next, pair, "left_semi").join(best_previous, pair, "left_semi").checkpoint()
    components = connected_components(links, *pair)
    return links.join(components, F.col("from_team_id") == F.col("node")).select(*pair, "season", "evidence", F.col("component").alias("franchise_id"))


def franchise_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Successive team ids that represent one franchise across relocations and renames."""
    return franchise_links(teams(spark, folder, ["id", "season", "venue_id", "teamName", "league_id", "parentOrgId"]))


# --- sketches ------------------------------------------------------------------------


def distinct_teams_per_season(raw_teams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct team ids per season (relative sd ``rsd``)."""
    return raw_teams.groupBy("season").agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_teams"))


def approx_distinct_teams_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct teams listed per season, estimated with bounded relative error."""
    return distinct_teams_per_season(teams(spark, folder, ["season", "id"]))


def frequent_locations(raw_teams: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations held by at least ``share`` of rows with a location.

    Counts are combined map-side per location, so the shuffle carries one
    partial count per location and partition; the total is a scalar subquery.
    The counts are exact, which meets any error bound.
    """
    located = raw_teams.where(F.col("locationName").isNotNull())
    total = located.select(F.count(F.lit(1))).scalar()
    counts = located.groupBy("locationName").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= total * F.lit(share)).select(
        F.col("locationName").alias("location_name"), F.col("rows").cast("double").alias("est_rows")
    )


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent team locations with their counts."""
    return frequent_locations(teams(spark, folder, ["locationName"]))


# --- scoped read ---------------------------------------------------------------------


def scoped(raw_teams: DataFrame, first_season: int, last_season: int, sport_id: int = 0) -> DataFrame:
    """Rows within the season range; a sport above 0 keeps only that sport."""
    out = raw_teams.where(F.col("season").between(first_season, last_season))
    if sport_id > 0:
        out = out.where(F.col("sport_id") == sport_id)
    return out


def scoped_snapshot_read(spark: SparkSession, folder: str, first_season: int = 1990, last_season: int = 1999, sport_id: int = 0) -> DataFrame:
    """Team snapshots limited to a season range (default 1990-1999) and optionally one sport."""
    return scoped(teams(spark, folder), first_season, last_season, sport_id)
