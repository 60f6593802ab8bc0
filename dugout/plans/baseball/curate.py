"""Curation jobs: strict per-table validation, and quarantining end-to-end curation.

Strict jobs raise :class:`~dugout.operators.contracts.ContractViolation`
listing every failed rule and its count, and return nothing.  The end-to-end
job rejects failing rows with their rule names instead, then applies the
cross-table filters: sports and seasons keep only shared sport ids, and
divisions, seasons and team seasons keep only league ids of surviving leagues
(or -1 for none).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.contracts import conform, flag, validate
from dugout.operators.integrity import IntegrityViolation, keep_only, key_set, mutual_filter, reference_report, with_sentinel
from dugout.plans.baseball import curated as C
from dugout.session import fresh_location, shared_dir
from dugout.sources.landing import read_landed, write_once
from dugout.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_TABLES = ("raw_sports", "raw_leagues", "raw_seasons", "raw_divisions", "raw_teams")
CURATED_ORDER = ("sports", "leagues", "seasons", "divisions", "division_seasons", "teams", "team_seasons")
SPORT_FILTER_RULE = "seasons_sports"
LEAGUE_FILTER_RULE = "enforce_foreign_keys"


def load_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}


def curate_sports(spark: SparkSession, folder: str) -> DataFrame:
    """Curated sports, validated strictly."""
    return validate(C.sports_table(read_table(spark, folder, "raw_sports")), C.SPORTS)


def curate_leagues(spark: SparkSession, folder: str) -> DataFrame:
    """Curated leagues (repaired abbreviations and sort orders), validated strictly."""
    return validate(C.leagues_table(read_table(spark, folder, "raw_leagues")), C.LEAGUES)


def curate_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Curated league-season calendars, validated strictly (date cast failures included)."""
    return validate(C.seasons_table(read_table(spark, folder, "raw_seasons")), C.SEASONS)


def curate_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Curated division entities with one settled name each, validated strictly."""
    divisions, _ = C.divisions_tables(read_table(spark, folder, "raw_divisions"), read_table(spark, folder, "raw_leagues"))
    return validate(divisions, C.DIVISIONS)


def curate_division_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season division history, validated strictly."""
    return validate(C.division_seasons_table(read_table(spark, folder, "raw_divisions")), C.DIVISION_SEASONS)


def curate_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct team entities, validated strictly."""
    return validate(C.teams_table(read_table(spark, folder, "raw_teams")), C.TEAMS)


def curate_team_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season team history with imputed locations, validated strictly."""
    return validate(C.team_seasons_table(read_table(spark, folder, "raw_teams")), C.TEAM_SEASONS)


def _split(df: DataFrame, contract) -> tuple[DataFrame, DataFrame]:
    # The flagged table is written once to the shared checkpoint folder; the
    # kept and rejected outputs (and the cross-table filters) read those files,
    # so a lost executor costs a re-read, not a re-run of every check.
    shared_dir(df.sparkSession)
    flagged = flag(df, contract).checkpoint(eager=True)
    passing = F.size("failed_rules") == 0
    kept = conform(flagged.where(passing), contract)
    rejected = flagged.where(~passing).select(*contract.names, "failed_rules")
    return kept, rejected


def curated_parts(raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Curate five raw tables into seven: (kept rows, rejected rows with ``failed_rules``) by table.

    Kept plus rejected equals the rows the table had before checks.  Leagues
    feed the division labels only after their own validation.
    """
    kept: dict[str, DataFrame] = {}
    rejected: dict[str, list[DataFrame]] = {}

    def split(name: str, df: DataFrame) -> None:
        k, r = _split(df, C.CONTRACTS[name])
        kept[name], rejected[name] = k, [r]

    split("leagues", C.leagues_table(raw["raw_leagues"]))
    divisions, division_seasons = C.divisions_tables(raw["raw_divisions"], kept["leagues"], "league_id", "league_name")
    split("sports", C.sports_table(raw["raw_sports"]))
    split("seasons", C.seasons_table(raw["raw_seasons"]))
    split("divisions", divisions)
    split("division_seasons", division_seasons)
    split("teams", C.teams_table(raw["raw_teams"]))
    split("team_seasons", C.team_seasons_table(raw["raw_teams"]))

    sports_k, sports_r, seasons_k, seasons_r = mutual_filter(kept["sports"], kept["seasons"], "sport_id", SPORT_FILTER_RULE)
    kept["sports"], kept["seasons"] = sports_k, seasons_k
    rejected["sports"].append(sports_r)
    rejected["seasons"].append(seasons_r)

    known = with_sentinel(key_set(kept["leagues"], "league_id"), "league_id", C.NO_LEAGUE)
    for member in ("divisions", "seasons", "team_seasons"):
        k, r = keep_only(kept[member], known, "league_id", LEAGUE_FILTER_RULE)
        kept[member] = k
        rejected[member].append(r)
    return kept, {name: reduce(DataFrame.unionByName, parts) for name, parts in rejected.items()}


def curate_all(raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Curate five raw tables into seven, quarantining failures, and land them.

    Writes ``<target>/<table>`` (kept rows) and ``<target>/<table>_rejected``
    (rows with ``failed_rules``) once each, and returns one row per table:
    ``table_name, kept_rows, rejected_rows``.
    """
    kept, rejected = curated_parts(raw)
    target = target.rstrip("/")
    for name in CURATED_ORDER:
        write_once(kept[name], f"{target}/{name}")
        write_once(rejected[name], f"{target}/{name}_rejected")
    spark = next(iter(raw.values())).sparkSession
    parts = [
        read_landed(spark, f"{target}/{name}{suffix}").select(
            F.lit(name).alias("table_name"), F.lit(suffix == "").alias("kept")
        )
        for name in CURATED_ORDER
        for suffix in ("", "_rejected")
    ]
    landed = parts[0]
    for more in parts[1:]:
        landed = landed.unionByName(more)
    summary = landed.groupBy("table_name").agg(
        F.count_if("kept").alias("kept_rows"), F.count_if(~F.col("kept")).alias("rejected_rows")
    )
    return spark.createDataFrame(summary.collect(), summary.schema)


def curate_all_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """End-to-end curation of the raw tables in ``folder`` into ``target``, or else a new shared folder."""
    return curate_all(load_raw(spark, folder), target or fresh_location(spark, "curated"))


def season_directory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per team season with the names behind its ids and its league's season dates.

    ``tables`` are the curated tables by name.  Each lookup has one row per
    key, so no team season is lost or doubled; what finds no row is null.  A
    parent's name is that of the same season, where its rows agree on one.
    """
    seasons = tables["team_seasons"].select("team_id", "season", "league_id", "team_name", "location_name", "sport_id", "division_id", "parent_org_id")
    one_name = (F.min("team_name") == F.max("team_name")) & (F.count("team_name") == F.count(F.lit(1)))
    parents = seasons.groupBy(F.col("team_id").alias("parent_org_id"), "season").agg(F.when(one_name, F.min("team_name")).alias("parent_name"))
    divisions = tables["divisions"].groupBy("division_id").agg(F.min("division_name").alias("division_name"))
    return (
        seasons.join(tables["teams"].select("team_id", "is_active"), "team_id", "left")
        .join(tables["leagues"].select("league_id", "league_name", "league_abbr"), "league_id", "left")
        .join(tables["sports"].select("sport_id", "sport_name"), "sport_id", "left")
        .join(divisions, "division_id", "left")
        .join(parents, ["parent_org_id", "season"], "left")
        .join(tables["seasons"].select("league_id", "season", "sport_id", "regular_start", "regular_end"), ["league_id", "season", "sport_id"], "left")
        .select(
            "team_id", "season", "league_id", "team_name", "location_name", "is_active", "league_name", "league_abbr",
            "sport_id", "sport_name", "division_id", "division_name", "parent_org_id", "parent_name", "regular_start", "regular_end",
        )
    )


def team_season_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Curated team seasons as one flat table, ready for analysis."""
    target = fresh_location(spark, "curated")
    curate_all(load_raw(spark, folder), target)
    return season_directory({name: read_landed(spark, f"{target}/{name}") for name in CURATED_ORDER})


def valid_rows(df: DataFrame, contract) -> DataFrame:
    """Conformed rows passing every check of the contract."""
    return conform(flag(df, contract).where(F.size("failed_rules") == 0), contract)


def sports_seasons(raw_sports: DataFrame, raw_seasons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid sports no valid season has, valid seasons whose sport is not a valid sport)."""
    sports = valid_rows(C.sports_table(raw_sports), C.SPORTS)
    seasons = valid_rows(C.seasons_table(raw_seasons), C.SEASONS)
    _, sports_rejected, _, seasons_rejected = mutual_filter(sports, seasons, "sport_id", SPORT_FILTER_RULE)
    return sports_rejected, seasons_rejected


def sports_without_seasons(spark: SparkSession, folder: str, rejected: str | None = None) -> DataFrame:
    """Valid sports that no valid season references.

    Valid seasons whose sport is not a valid sport are written to ``rejected``
    or else to a new location under the shared folder.
    """
    lonely, orphans = sports_seasons(read_table(spark, folder, "raw_sports"), read_table(spark, folder, "raw_seasons"))
    write_once(orphans, rejected or fresh_location(spark, "seasons_without_sport"))
    return lonely.select("sport_id", "sport_code", "sport_name")


class UnknownLeagueReferences(IntegrityViolation):
    """Members reference leagues that are not known; the message gives every member's counts."""

    def __init__(self, rows: list):
        super().__init__("league_id", {r["member"]: r["rejected_rows"] for r in rows if r["rejected_rows"]})
        members = "; ".join(f"{r['member']}: checked_rows {r['checked_rows']}, rejected_rows {r['rejected_rows']}" for r in rows)
        self.args = (f"rows reference unknown league_id values ({members})",)


def league_members(raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The members whose league must be known, and the known leagues (valid leagues plus -1)."""
    leagues = valid_rows(C.leagues_table(raw["raw_leagues"]), C.LEAGUES)
    known = with_sentinel(key_set(leagues, "league_id"), "league_id", C.NO_LEAGUE).checkpoint(eager=True)
    divisions, _ = C.divisions_tables(raw["raw_divisions"], raw["raw_leagues"])
    sports = valid_rows(C.sports_table(raw["raw_sports"]), C.SPORTS)
    seasons = valid_rows(C.seasons_table(raw["raw_seasons"]), C.SEASONS)
    _, _, seasons, _ = mutual_filter(sports, seasons, "sport_id", SPORT_FILTER_RULE)
    members = {
        "divisions": divisions,
        "seasons": seasons,
        "team_seasons": C.team_seasons_table(raw["raw_teams"]),
    }
    return members, known


def league_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Per member: rows checked and rows whose league is not a valid league or -1."""
    members, known = league_members(raw)
    return reference_report(members, known, "league_id")


def league_reference_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Strict league references: report per member, then fail if any row is rejected."""
    report = league_references(load_raw(spark, folder))
    rows = report.collect()
    for r in rows:
        log.warning("league references %s: checked %d, rejected %d", r["member"], r["checked_rows"], r["rejected_rows"])
    if any(r["rejected_rows"] for r in rows):
        raise UnknownLeagueReferences(rows)
    return spark.createDataFrame(rows, report.schema)
