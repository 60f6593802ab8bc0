"""Raw baseball tables: their columns, and the extract jobs that land them.

Each dataset's columns are the flattened record fields the curation reads,
with nested objects joined by '_' (``league_id``).  Request defaults follow the
API's history: divisions exist from 1963, league calendars from 1894 and team
snapshots from 1871; the sports listing is completed by the separate
responses for sports 15 and 5442, which the general listing leaves out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.extract import extract_records, season_filter, sport_filter
from dugout.sources.tables import read_table

SPORTS_FIELDS = (
    ("id", "bigint"),
    ("code", "string"),
    ("link", "string"),
    ("name", "string"),
    ("abbreviation", "string"),
    ("sortOrder", "bigint"),
    ("activeStatus", "boolean"),
)

LEAGUES_FIELDS = (
    ("id", "bigint"),
    ("name", "string"),
    ("link", "string"),
    ("abbreviation", "string"),
    ("nameShort", "string"),
    ("seasonState", "string"),
    ("hasWildCard", "boolean"),
    ("hasSplitSeason", "boolean"),
    ("numGames", "bigint"),
    ("hasPlayoffPoints", "boolean"),
    ("numTeams", "bigint"),
    ("numWildcardTeams", "bigint"),
    ("season", "string"),
    ("orgCode", "string"),
    ("conferencesInUse", "boolean"),
    ("divisionsInUse", "boolean"),
    ("sport_id", "bigint"),
    ("sport_link", "string"),
    ("sortOrder", "bigint"),
    ("active", "boolean"),
)

# The fifteen calendar fields of a league-season, in calendar order.  The
# source spells the last one 'offSeasonEndDate' but 'offseasonStartDate'.
SEASON_DATE_FIELDS = (
    "preSeasonStartDate",
    "preSeasonEndDate",
    "seasonStartDate",
    "springStartDate",
    "springEndDate",
    "regularSeasonStartDate",
    "lastDate1stHalf",
    "allStarDate",
    "firstDate2ndHalf",
    "regularSeasonEndDate",
    "postSeasonStartDate",
    "postSeasonEndDate",
    "seasonEndDate",
    "offseasonStartDate",
    "offSeasonEndDate",
)

SEASONS_FIELDS = (
    ("id", "bigint"),
    ("name", "string"),
    ("link", "string"),
    ("abbreviation", "string"),
    ("season", "string"),
    ("numGames", "bigint"),
    ("numTeams", "bigint"),
    ("numWildcardTeams", "bigint"),
    ("divisionsInUse", "boolean"),
    ("hasSplitSeason", "boolean"),
    ("sport_id", "bigint"),
    ("seasonDateInfo_seasonId", "string"),
    *((f"seasonDateInfo_{name}", "string") for name in SEASON_DATE_FIELDS),
    ("seasonDateInfo_qualifierPlateAppearances", "double"),
)

DIVISIONS_FIELDS = (
    ("id", "bigint"),
    ("name", "string"),
    ("season", "string"),
    ("nameShort", "string"),
    ("link", "string"),
    ("abbreviation", "string"),
    ("league_id", "bigint"),
    ("league_link", "string"),
    ("sport_id", "bigint"),
    ("sport_link", "string"),
    ("hasWildcard", "boolean"),
    ("sortOrder", "bigint"),
    ("numPlayoffTeams", "bigint"),
    ("active", "boolean"),
)

TEAMS_FIELDS = (
    ("id", "bigint"),
    ("name", "string"),
    ("link", "string"),
    ("season", "bigint"),
    ("teamCode", "string"),
    ("abbreviation", "string"),
    ("teamName", "string"),
    ("locationName", "string"),
    ("firstYearOfPlay", "string"),
    ("active", "boolean"),
    ("allStarStatus", "string"),
    ("parentOrgName", "string"),
    ("parentOrgId", "bigint"),
    ("venue_id", "bigint"),
    ("venue_name", "string"),
    ("venue_link", "string"),
    ("league_id", "bigint"),
    ("league_name", "string"),
    ("league_link", "string"),
    ("division_id", "bigint"),
    ("division_name", "string"),
    ("division_link", "string"),
    ("sport_id", "bigint"),
    ("sport_link", "string"),
    ("sport_name", "string"),
    ("springLeague_id", "bigint"),
    ("springLeague_name", "string"),
    ("springLeague_link", "string"),
    ("springLeague_abbreviation", "string"),
    ("springVenue_id", "bigint"),
    ("springVenue_link", "string"),
)

# The team fields a field-limited read asks for, flattened to the columns the
# API returns for them.
TEAM_FIELD_LIST = (
    "id",
    "name",
    "link",
    "season",
    "venue",
    "teamCode",
    "firstYearOfPlay",
    "league",
    "sport",
    "division",
    "allStarStatus",
    "parentOrgName",
    "parentOrgId",
    "active",
    "locationName",
    "springLeague",
    "springVenue",
)
LIMITED_TEAMS_COLUMNS = (
    "id",
    "name",
    "link",
    "season",
    "venue_id",
    "venue_name",
    "venue_link",
    "teamCode",
    "firstYearOfPlay",
    "league_id",
    "league_link",
    "sport_id",
    "sport_link",
    "sport_name",
    "division_id",
    "division_link",
    "allStarStatus",
    "parentOrgName",
    "parentOrgId",
    "active",
    "locationName",
    "springLeague_id",
    "springLeague_link",
    "springVenue_id",
)

# Default request scopes.
DIVISION_YEARS = range(1963, 2027)
SEASON_YEARS = range(1894, 2027)
TEAM_YEARS = range(1871, 2027)
# Sports the general listing omits, fetched by their own requests.
EXTRA_SPORT_IDS = (15, 5442)

DATASETS = ("sports", "leagues", "divisions", "seasons", "teams")
# A condition on requests, and the years that a record's own season must be in.
Scope = tuple[Column | None, Iterable[int] | None]


def sports_scope() -> Scope:
    """The general sports listing plus the responses for sports 15 and 5442."""
    return F.col("sport_id").isNull() | F.col("sport_id").isin(*EXTRA_SPORT_IDS), None


def yearly_scope(years: Iterable[int], sport_id: int = 0) -> Scope:
    """Snapshots requested for ``years``; sport 0 (or below) means requests naming none."""
    return sport_filter(sport_id) & season_filter(F.col("season"), years), None


def default_scope(dataset: str) -> Scope:
    """The requests a full extract takes, and the years it keeps of records that cover many."""
    if dataset == "sports":
        return sports_scope()
    if dataset == "seasons":
        return sport_filter(0), SEASON_YEARS
    return (None, None) if dataset == "leagues" else yearly_scope({"divisions": DIVISION_YEARS, "teams": TEAM_YEARS}[dataset])


def extract_sports(responses: DataFrame) -> DataFrame:
    """The general sports listing plus the responses for sports 15 and 5442."""
    return extract_records(responses, "sports", SPORTS_FIELDS, *sports_scope())


def extract_leagues(responses: DataFrame) -> DataFrame:
    """The league listing, every page."""
    return extract_records(responses, "leagues", LEAGUES_FIELDS)


def extract_divisions(responses: DataFrame, years: Iterable[int] = DIVISION_YEARS, sport_id: int = 0) -> DataFrame:
    """Yearly division snapshots for ``years``; sport 0 (or below) means requests naming none."""
    return extract_records(responses, "divisions", DIVISIONS_FIELDS, *yearly_scope(years, sport_id))


def extract_seasons(responses: DataFrame, years: Iterable[int] = SEASON_YEARS, sport_id: int = 0) -> DataFrame:
    """League-season calendars; one request covers many seasons, so records are scoped by their own season."""
    return extract_records(responses, "seasons", SEASONS_FIELDS, sport_filter(sport_id), years)


def extract_teams(
    responses: DataFrame,
    years: Iterable[int] = TEAM_YEARS,
    sport_id: int = 0,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Yearly team snapshots; ``columns`` limits the fields read (combined with the scope)."""
    fields = TEAMS_FIELDS if columns is None else tuple(f for f in TEAMS_FIELDS if f[0] in set(columns))
    if columns is not None:
        order = {c: i for i, c in enumerate(columns)}
        fields = tuple(sorted(fields, key=lambda f: order[f[0]]))
    return extract_records(responses, "teams", fields, *yearly_scope(years, sport_id))


EXTRACTORS = {
    "sports": extract_sports,
    "leagues": extract_leagues,
    "divisions": extract_divisions,
    "seasons": extract_seasons,
    "teams": extract_teams,
}


def extract(responses: DataFrame, dataset: str) -> DataFrame:
    """Dispatch by dataset name with default parameters."""
    return EXTRACTORS[dataset](responses)


def responses_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")
