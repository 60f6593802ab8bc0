"""Each strict curation job returns its rows when the data is clean."""

import datetime as dt
import os

import pytest

from dugout.plans.baseball import curate
from dugout.plans.baseball.curated import SEASON_DATES

LINK = "/api/v1/things/"
DATES = {name: dt.date(2020, 1, 1) + dt.timedelta(days=20 * n) for n, name in enumerate(
    ["pre_start", "pre_end", "season_start", "spring_start", "spring_end", "regular_start", "first_half_end", "all_star_game", "second_half_start", "regular_end", "post_start", "post_end", "season_end", "off_start", "off_end"]
)}


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clean"))
    calendar = "".join(f", seasonDateInfo_{raw} string" for raw, _ in SEASON_DATES)
    tables = {
        "raw_sports": ("id long, code string, name string, abbreviation string, sortOrder long, link string", [(1, "mlb", "Major", "MLB", 1, LINK + "1"), (2, "aaa", "Triple", "AAA", 2, LINK + "2")]),
        "raw_leagues": (
            "id long, name string, abbreviation string, season string, active boolean, sortOrder long, link string",
            [(10, "North", "N", "2026", True, 1, LINK + "10"), (11, "South", "S", "2020", False, 2, LINK + "11")],
        ),
        "raw_seasons": (
            "id long, season string, sport_id long, numGames long, numTeams long, divisionsInUse boolean, hasSplitSeason boolean, numWildcardTeams long" + calendar,
            [(10, "2020", 1, 100, 8, True, None, None, *(str(DATES[name]) for _, name in SEASON_DATES))],
        ),
        "raw_divisions": (
            "id long, name string, season string, league_id long, active boolean, link string",
            [(5, "East", "2020", 10, True, LINK + "5"), (5, "East", "2021", 10, True, LINK + "5"), (6, None, "2021", 11, True, LINK + "6")],
        ),
        "raw_teams": (
            "id long, season long, name string, teamCode string, locationName string, league_id long, sport_id long, division_id long, venue_id long,"
            " springLeague_id long, springVenue_id long, link string, active boolean, parentOrgId long",
            [(7, 2020, "Owls", "owl", "Ash", 10, 1, 5, 3, None, None, LINK + "7", True, None), (7, 2021, "Owls", "owl", None, None, 1, 5, 3, None, None, LINK + "7", True, None)],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize(
    ("job", "columns", "rows"),
    [
        (curate.curate_sports, ["sport_id", "sport_code"], [(1, "mlb"), (2, "aaa")]),
        (curate.curate_leagues, ["league_id", "last_season"], [(10, 2026), (11, 2020)]),
        (curate.curate_seasons, ["league_id", "season", "n_wildcard_teams", "regular_end"], [(10, 2020, 0, DATES["regular_end"])]),
        (curate.curate_divisions, ["division_id", "division_name"], [(5, "East"), (6, "South(6)")]),
        (curate.curate_division_seasons, ["division_id", "season"], [(5, 2020), (5, 2021), (6, 2021)]),
        (curate.curate_teams, ["team_id", "is_active"], [(7, True)]),
        (curate.curate_team_seasons, ["season", "league_id", "location_name"], [(2020, 10, "Ash"), (2021, -1, "Ash")]),
    ],
)
def test_clean_tables_pass(spark, clean, job, columns, rows):
    assert sorted(tuple(r) for r in job(spark, clean).select(*columns).collect()) == rows
