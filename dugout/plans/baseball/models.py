"""Learned imputation of missing team leagues and locations.

Both models are decision lists (:mod:`dugout.operators.models`) over team
snapshot attributes, trained on labelled rows with 10% held out; the held-out
accuracy is logged and kept on the returned model.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.models import DecisionList, Feature, fit
from dugout.sources.tables import read_table

log = logging.getLogger(__name__)


def _team_season(offset: int = 0):
    return lambda: F.concat_ws(":", F.col("id").cast("string"), (F.col("season") + F.lit(offset)).cast("string"))


# Evidence for a team-season's league, from the most to the least specific.
LEAGUE_FEATURES = (
    Feature("same_team_season", _team_season()),
    Feature("previous_season", _team_season(), _team_season(-1)),
    Feature("next_season", _team_season(), _team_season(1)),
    Feature("division", lambda: F.col("division_id")),
    Feature("team", lambda: F.col("id")),
    Feature("spring_league", lambda: F.col("springLeague_id")),
    Feature("venue", lambda: F.col("venue_id")),
    Feature("parent_org", lambda: F.col("parentOrgId")),
    Feature("team_code", lambda: F.col("teamCode")),
    Feature("sport_season", lambda: F.concat_ws(":", F.col("sport_id").cast("string"), F.col("season").cast("string"))),
    Feature("sport", lambda: F.col("sport_id")),
)


# Raw team columns the league features read.
LEAGUE_INPUTS = ("id", "season", "division_id", "springLeague_id", "venue_id", "parentOrgId", "teamCode", "sport_id")


def fit_league_model(raw_teams: DataFrame, raw_leagues: DataFrame, holdout: float = 0.1, seed: int = 7) -> DecisionList:
    """Train on team rows whose league is a known league id."""
    known = raw_leagues.select(F.col("id").alias("league_id")).distinct()
    labelled = raw_teams.join(known, "league_id", "left_semi")
    model = fit(labelled, "league_id", LEAGUE_FEATURES, holdout, seed, inputs=LEAGUE_INPUTS)
    log.warning("league imputation held-out accuracy: %s", model.accuracy)
    return model


def impute_leagues(raw_teams: DataFrame, model: DecisionList) -> DataFrame:
    """Predicted league for every row with a null league (non-null leagues are never touched)."""
    missing = raw_teams.where(F.col("league_id").isNull())
    predicted = model.predict(missing, ["id", "season"], "p")
    return predicted.select(
        F.col("id").alias("team_id"),
        "season",
        F.col("p").cast("bigint").alias("predicted_league_id"),
        F.col("p_confidence").alias("confidence"),
    )


def league_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the league of team-seasons whose league is missing."""
    raw_teams = read_table(spark, folder, "raw_teams")
    model = fit_league_model(raw_teams, read_table(spark, folder, "raw_leagues"))
    return impute_leagues(raw_teams, model)


def _name_prefix():
    """The team name with its trailing nickname removed ('Lake Belgate Ravens' -> 'Lake Belgate')."""
    name, nick = F.col("name"), F.col("teamName")
    stem = F.trim(F.expr("substring(name, 1, char_length(name) - char_length(teamName))"))
    return F.when(nick.isNotNull() & name.endswith(nick) & (F.char_length(name) > F.char_length(nick)), stem)


def _venue_prefix():
    """The venue name without its last word ('Lake Belgate Park' -> 'Lake Belgate')."""
    return F.nullif(F.regexp_extract(F.col("venue_name"), r"^(.*\S)\s+\S+$", 1), F.lit(""))


# Evidence for a team-season's location: the team's own other rows, texts that
# spell the location, and other teams at the same venue.
LOCATION_FEATURES = (
    Feature("same_team_season", _team_season()),
    Feature("previous_season", _team_season(), _team_season(-1)),
    Feature("next_season", _team_season(), _team_season(1)),
    Feature("team", lambda: F.col("id")),
    Feature("name_prefix", _name_prefix, copy=True),
    Feature("name_prefix_seen", _name_prefix),
    Feature("venue", lambda: F.col("venue_id")),
    Feature("venue_prefix", _venue_prefix, copy=True),
)


# Raw team columns the location features read.
LOCATION_INPUTS = ("id", "season", "name", "teamName", "venue_id", "venue_name")


def fit_location_model(raw_teams: DataFrame, holdout: float = 0.1, seed: int = 7) -> DecisionList:
    """Train on team rows that report a location."""
    labelled = raw_teams.where(F.col("locationName").isNotNull())
    model = fit(labelled, "locationName", LOCATION_FEATURES, holdout, seed, inputs=LOCATION_INPUTS)
    log.warning("location imputation held-out accuracy: %s", model.accuracy)
    return model


def impute_locations(raw_teams: DataFrame, model: DecisionList) -> DataFrame:
    """Predicted location, its evidence and confidence for every row with a null location."""
    missing = raw_teams.where(F.col("locationName").isNull())
    predicted = model.predict(missing, ["id", "season"], "p")
    return predicted.select(
        F.col("id").alias("team_id"),
        "season",
        F.col("p").alias("predicted_location"),
        F.col("p_source").alias("source"),
        F.col("p_confidence").alias("confidence"),
    )


def location_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict missing team locations, including for teams that never report one."""
    raw_teams = read_table(spark, folder, "raw_teams")
    return impute_locations(raw_teams, fit_location_model(raw_teams))
