"""The seven curated baseball tables: their contracts and how they are built.

Builders rename raw columns, apply the repairs, and carry a ``_cast_<col>``
flag for every column parsed from text.  They remove no rows, except league
seasons without game or team counts, which the calendar repair drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.dates import parse_iso_date, text_cast_failed
from dugout.functions.numbers import parse_decimal_int
from dugout.operators.contracts import I32, U32, Col, Contract, cast_flag
from dugout.operators.repair import (
    canonicalize,
    clamp_to,
    columns_matching,
    disambiguate,
    fill_from,
    impute_mode,
    label_from_parent,
    null_inverted,
    offset_where,
    split_history,
    trim_overlap,
)

# League repairs: a repeated abbreviation gets its last season appended except
# for current leagues (last season '2026'); names holding 'CONCEBE' move one
# place down the sort order.
CURRENT_SEASON = "2026"
SORT_SHIFT_MARKER = "CONCEBE"
# League id given to team seasons that name no league.
NO_LEAGUE = -1

# Raw calendar field -> curated date column, in curated column order.
SEASON_DATES = (
    ("preSeasonStartDate", "pre_start"),
    ("preSeasonEndDate", "pre_end"),
    ("springStartDate", "spring_start"),
    ("springEndDate", "spring_end"),
    ("seasonStartDate", "season_start"),
    ("regularSeasonStartDate", "regular_start"),
    ("lastDate1stHalf", "first_half_end"),
    ("allStarDate", "all_star_game"),
    ("firstDate2ndHalf", "second_half_start"),
    ("regularSeasonEndDate", "regular_end"),
    ("postSeasonStartDate", "post_start"),
    ("postSeasonEndDate", "post_end"),
    ("seasonEndDate", "season_end"),
    ("offseasonStartDate", "off_start"),
    ("offSeasonEndDate", "off_end"),
)
OPTIONAL_DATES = (
    "spring_start",
    "spring_end",
    "first_half_end",
    "all_star_game",
    "second_half_start",
    "post_start",
    "post_end",
    "off_end",
)

# The calendar's date-order comparisons, named as written.
DATE_ORDER = (
    ("pre_start<=pre_end", lambda: F.col("pre_start") <= F.col("pre_end")),
    ("pre_end<=season_start", lambda: F.col("pre_end") <= F.col("season_start")),
    ("season_start<season_end", lambda: F.col("season_start") < F.col("season_end")),
    ("season_start<=regular_start", lambda: F.col("season_start") <= F.col("regular_start")),
    ("regular_start<regular_end", lambda: F.col("regular_start") < F.col("regular_end")),
    ("regular_end<=season_end", lambda: F.col("regular_end") <= F.col("season_end")),
    ("regular_end<=off_start", lambda: F.col("regular_end") <= F.col("off_start")),
    ("off_start<off_end", lambda: (F.col("off_start") < F.col("off_end")) | F.col("off_end").isNull()),
    ("first_half_end<=second_half_start", lambda: F.col("first_half_end") <= F.col("second_half_start")),
)


def general_causality() -> Column:
    """All date-order comparisons together; a null result passes under SQL logic."""
    rule = DATE_ORDER[0][1]()
    for _, cmp in DATE_ORDER[1:]:
        rule = rule & cmp()
    return rule


SPORTS = Contract(
    "sports",
    (
        Col("sport_id", "bigint", bounds=U32),
        Col("sport_code", "string", unique=True, max_bytes=3),
        Col("sport_name", "string", unique=True),
        Col("sport_abbr", "string", unique=True),
        Col("sort_order", "bigint", unique=True, bounds=U32),
        Col("sport_link", "string", unique=True, link=True),
    ),
    key=("sport_id",),
)

LEAGUES = Contract(
    "leagues",
    (
        Col("league_id", "bigint", bounds=U32),
        Col("league_name", "string"),
        Col("league_abbr", "string", unique=True),
        Col("last_season", "bigint", bounds=U32, parsed=True),
        Col("is_active", "boolean"),
        Col("sort_order", "bigint", unique=True, bounds=U32),
        Col("league_link", "string", unique=True, link=True),
    ),
    key=("league_id",),
)

SEASONS = Contract(
    "seasons",
    (
        Col("league_id", "bigint", bounds=U32),
        Col("season", "bigint", bounds=U32, parsed=True),
        Col("sport_id", "bigint", bounds=U32),
        Col("n_games", "bigint", bounds=U32),
        Col("n_teams", "bigint", bounds=U32),
        Col("has_divisions", "boolean"),
        Col("has_split_season", "boolean"),
        Col("n_wildcard_teams", "bigint", bounds=U32),
        *(Col(name, "date", nullable=name in OPTIONAL_DATES, parsed=True) for _, name in SEASON_DATES),
    ),
    key=("league_id", "season", "sport_id"),
    rules=(("general_causality", general_causality),),
)

DIVISIONS = Contract(
    "divisions",
    (
        Col("division_id", "bigint", bounds=U32),
        Col("division_name", "string", unique=True),
        Col("league_id", "bigint", bounds=U32),
        Col("is_active", "boolean"),
        Col("division_link", "string", unique=True, link=True),
    ),
    key=("division_id", "league_id"),
)

DIVISION_SEASONS = Contract(
    "division_seasons",
    (Col("division_id", "bigint", bounds=U32), Col("season", "bigint", bounds=U32, parsed=True)),
    key=("division_id", "season"),
)

TEAMS = Contract(
    "teams",
    (
        Col("team_id", "bigint", bounds=U32),
        Col("is_active", "boolean"),
        Col("team_link", "string", unique=True, link=True),
    ),
    key=("team_id",),
)

TEAM_SEASONS = Contract(
    "team_seasons",
    (
        Col("team_id", "bigint", bounds=U32),
        Col("season", "bigint", bounds=U32),
        Col("team_name", "string"),
        Col("team_code", "string"),
        Col("league_id", "bigint", bounds=I32),
        Col("sport_id", "bigint", bounds=U32),
        Col("division_id", "bigint", nullable=True, bounds=U32),
        Col("location_name", "string", nullable=True),
        Col("venue_id", "bigint", nullable=True, bounds=U32),
        Col("spring_league_id", "bigint", nullable=True, bounds=U32),
        Col("spring_venue_id", "bigint", nullable=True, bounds=U32),
        Col("parent_org_id", "bigint", nullable=True, bounds=U32),
    ),
    key=("team_id", "season", "league_id"),
)

CONTRACTS = {
    c.table: c for c in (SPORTS, LEAGUES, SEASONS, DIVISIONS, DIVISION_SEASONS, TEAMS, TEAM_SEASONS)
}


def _parsed(name: str, text: Column, parsed: Column) -> dict[str, Column]:
    return {name: parsed, cast_flag(name): text_cast_failed(text, parsed)}


def sports_table(raw_sports: DataFrame) -> DataFrame:
    """Raw sports renamed; values unchanged."""
    return raw_sports.select(
        F.col("id").alias("sport_id"),
        F.col("code").alias("sport_code"),
        F.col("name").alias("sport_name"),
        F.col("abbreviation").alias("sport_abbr"),
        F.col("sortOrder").alias("sort_order"),
        F.col("link").alias("sport_link"),
    )


def league_abbreviations(raw_leagues: DataFrame) -> DataFrame:
    """Raw leagues with ``league_abbr``: repeated abbreviations disambiguated by season."""
    return disambiguate(raw_leagues, "abbreviation", "season", CURRENT_SEASON, out="league_abbr")


def league_sort_order() -> Column:
    """``sortOrder`` shifted down one place where the name holds the marker."""
    return offset_where("sortOrder", F.col("name").contains(SORT_SHIFT_MARKER))


def leagues_table(raw_leagues: DataFrame) -> DataFrame:
    """Leagues with repaired abbreviations and sort orders; last season parsed from text."""
    df = league_abbreviations(raw_leagues)
    last = parse_decimal_int(F.col("season"))
    return df.select(
        F.col("id").alias("league_id"),
        F.col("name").alias("league_name"),
        "league_abbr",
        last.alias("last_season"),
        F.col("active").alias("is_active"),
        league_sort_order().alias("sort_order"),
        F.col("link").alias("league_link"),
        text_cast_failed(F.col("season"), last).alias(cast_flag("last_season")),
    )


def season_calendars(raw_seasons: DataFrame) -> DataFrame:
    """Renamed league seasons with defaults, required counts, and parsed (unrepaired) dates."""
    renamed = raw_seasons.select(
        F.col("id").alias("league_id"),
        F.col("season").alias("season_text"),
        F.col("sport_id"),
        F.col("numGames").alias("n_games"),
        F.col("numTeams").alias("n_teams"),
        F.col("divisionsInUse").alias("has_divisions"),
        F.coalesce(F.col("hasSplitSeason"), F.lit(False)).alias("has_split_season"),
        F.coalesce(F.col("numWildcardTeams"), F.lit(0)).alias("n_wildcard_teams"),
        *(F.col(f"seasonDateInfo_{raw}").alias(f"{name}_text") for raw, name in SEASON_DATES),
    ).where(F.col("n_games").isNotNull() & F.col("n_teams").isNotNull())
    parsed: dict[str, Column] = _parsed("season", F.col("season_text"), parse_decimal_int(F.col("season_text")))
    # Every date column (named *_start / *_end, plus the all-star date) is parsed from text.
    date_texts = columns_matching(renamed, r"_(start|end)_text$") + ["all_star_game_text"]
    for text in date_texts:
        name = text[: -len("_text")]
        parsed.update(_parsed(name, F.col(text), parse_iso_date(F.col(text))))
    return renamed.withColumns(parsed).drop("season_text", *date_texts)


def repair_calendar(df: DataFrame) -> DataFrame:
    """Two repair stages; the second sees the first stage's values."""
    stage1 = df.withColumns(
        {
            "pre_end": fill_from("pre_end", "season_start"),
            "off_start": fill_from("off_start", "season_end", days=1),
        }
    )
    return stage1.withColumns(
        {
            "regular_end": clamp_to("regular_end", "season_end"),
            "first_half_end": trim_overlap("first_half_end", "second_half_start"),
            "off_end": null_inverted("off_start", "off_end"),
        }
    )


def seasons_table(raw_seasons: DataFrame) -> DataFrame:
    """Curated league seasons: defaulted, filtered, parsed and repaired."""
    repaired = repair_calendar(season_calendars(raw_seasons))
    flags = [c for c in repaired.columns if c.startswith("_cast_")]
    return repaired.select(*SEASONS.names, *flags)


def division_labels(raw_divisions: DataFrame, leagues: DataFrame, league_key: str = "id", league_name: str = "name") -> DataFrame:
    """Raw divisions with ``label``: the name, or '<league name>(<id>)' when it is null."""
    return label_from_parent(raw_divisions, leagues, "league_id", league_key, league_name, "id", "name", "label")


def divisions_tables(
    raw_divisions: DataFrame, leagues: DataFrame, league_key: str = "id", league_name: str = "name"
) -> tuple[DataFrame, DataFrame]:
    """(divisions, division_seasons): one settled name per division, then the entity/history split."""
    labelled = division_labels(raw_divisions, leagues, league_key, league_name)
    named = canonicalize(labelled, "id", "label")
    divisions, _ = split_history(
        named.select(
            F.col("id").alias("division_id"),
            F.col("label").alias("division_name"),
            "league_id",
            F.col("active").alias("is_active"),
            F.col("link").alias("division_link"),
        ),
        DIVISIONS.names,
        [],
    )
    return divisions, division_seasons_table(raw_divisions)


def division_seasons_table(raw_divisions: DataFrame) -> DataFrame:
    """One row per raw division row: id and season parsed from text."""
    season = parse_decimal_int(F.col("season"))
    return raw_divisions.select(
        F.col("id").alias("division_id"),
        season.alias("season"),
        text_cast_failed(F.col("season"), season).alias(cast_flag("season")),
    )


def _team_rows(raw_teams: DataFrame) -> DataFrame:
    return raw_teams.select(
        F.col("id").alias("team_id"),
        "season",
        F.col("name").alias("team_name"),
        F.col("teamCode").alias("team_code"),
        F.col("locationName").alias("location_name"),
        "league_id",
        "sport_id",
        "division_id",
        "venue_id",
        F.col("springLeague_id").alias("spring_league_id"),
        F.col("springVenue_id").alias("spring_venue_id"),
        F.col("link").alias("team_link"),
        F.col("active").alias("is_active"),
        F.col("parentOrgId").alias("parent_org_id"),
    )


def teams_table(raw_teams: DataFrame) -> DataFrame:
    """Distinct team entity rows (id, active flag, link)."""
    return _team_rows(raw_teams).select(*TEAMS.names).distinct()


def team_seasons_table(raw_teams: DataFrame) -> DataFrame:
    """Per-season team history with imputed locations and -1 for a missing league."""
    imputed = impute_mode(_team_rows(raw_teams), "team_id", "location_name")
    return imputed.withColumn("league_id", F.coalesce(F.col("league_id"), F.lit(NO_LEAGUE))).select(*TEAM_SEASONS.names)


def build_all(raw: dict[str, DataFrame], leagues_for_divisions: DataFrame | None = None) -> dict[str, DataFrame]:
    """All seven curated tables, before any check.

    Division labels read league names from ``leagues_for_divisions`` (columns
    ``league_id``, ``league_name``) when given, else from the raw leagues.
    """
    if leagues_for_divisions is None:
        divisions, division_seasons = divisions_tables(raw["raw_divisions"], raw["raw_leagues"])
    else:
        divisions, division_seasons = divisions_tables(
            raw["raw_divisions"], leagues_for_divisions, "league_id", "league_name"
        )
    return {
        "sports": sports_table(raw["raw_sports"]),
        "leagues": leagues_table(raw["raw_leagues"]),
        "seasons": seasons_table(raw["raw_seasons"]),
        "divisions": divisions,
        "division_seasons": division_seasons,
        "teams": teams_table(raw["raw_teams"]),
        "team_seasons": team_seasons_table(raw["raw_teams"]),
    }
