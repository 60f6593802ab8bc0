"""Hand-built cases for the repairs, the curated builders and the contracts.

All rows are made up for the tests; dates are in 2020 unless stated.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout.operators.contracts import ContractViolation, failure_counts, quarantine, validate
from dugout.plans.baseball import curated as C
from dugout.plans.baseball.raw import DIVISIONS_FIELDS, LEAGUES_FIELDS, SEASONS_FIELDS, SPORTS_FIELDS, TEAMS_FIELDS


def _schema(fields):
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def _frame(spark, fields, rows):
    names = [n for n, _ in fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, _schema(fields))


def test_league_abbreviations_and_sort_orders(spark):
    rows = [
        dict(id=10, name="Alpha League", abbreviation="AL", season="2026", sortOrder=10, link="/api/v1/league/10", active=True),
        dict(id=11, name="Old Alpha", abbreviation="AL", season="1950", sortOrder=20, link="/api/v1/league/11", active=False),
        dict(id=12, name="Beta League", abbreviation="BL", season="1999", sortOrder=30, link="/api/v1/league/12", active=False),
        dict(id=13, name="Liga CONCEBE", abbreviation="LC", season="2026", sortOrder=30, link="/api/v1/league/13", active=True),
        dict(id=14, name="Liga Concebe B", abbreviation="LB", season="2026", sortOrder=40, link="/api/v1/league/14", active=True),
    ]
    leagues = C.leagues_table(_frame(spark, LEAGUES_FIELDS, rows))
    got = {r["league_id"]: (r["league_abbr"], r["sort_order"]) for r in leagues.collect()}
    assert got == {10: ("AL", 10), 11: ("AL (1950)", 20), 12: ("BL", 30), 13: ("LC", 31), 14: ("LB", 40)}
    assert validate(leagues, C.LEAGUES).count() == 5
    # A second AL league for 1950 collides with league 11 after disambiguation.
    extra = rows + [dict(id=15, name="Alpha Two", abbreviation="AL", season="1950", sortOrder=50, link="/api/v1/league/15", active=False)]
    with pytest.raises(ContractViolation) as err:
        validate(C.leagues_table(_frame(spark, LEAGUES_FIELDS, extra)), C.LEAGUES)
    assert err.value.counts == {"league_abbr:unique": 2}


BASE_DATES = {
    "preSeasonStartDate": "2020-01-01",
    "preSeasonEndDate": "2020-02-20",
    "seasonStartDate": "2020-02-21",
    "springStartDate": "2020-02-21",
    "springEndDate": "2020-03-25",
    "regularSeasonStartDate": "2020-03-26",
    "lastDate1stHalf": "2020-07-12",
    "allStarDate": "2020-07-14",
    "firstDate2ndHalf": "2020-07-16",
    "regularSeasonEndDate": "2020-09-27",
    "postSeasonStartDate": "2020-09-29",
    "postSeasonEndDate": "2020-10-28",
    "seasonEndDate": "2020-10-28",
    "offseasonStartDate": "2020-10-29",
    "offSeasonEndDate": "2020-12-31",
}


def _season(league_id, **changes):
    row = dict(id=league_id, season="2020", sport_id=1, numGames=100, numTeams=8, numWildcardTeams=2,
               divisionsInUse=True, hasSplitSeason=False)
    row.update({f"seasonDateInfo_{k}": v for k, v in BASE_DATES.items()})
    for k, v in changes.items():
        row[k if not k in BASE_DATES else f"seasonDateInfo_{k}"] = v
    return row


def _d(mmdd):
    return dt.date(2020, int(mmdd[:2]), int(mmdd[3:]))


def test_season_repairs_and_rules(spark):
    cases = {
        1: _season(1),
        2: _season(2, numWildcardTeams=None, hasSplitSeason=None),
        3: _season(3, numGames=None),
        4: _season(4, preSeasonEndDate=None),
        5: _season(5, offseasonStartDate=None),
        6: _season(6, regularSeasonEndDate="2020-11-05"),
        7: _season(7, lastDate1stHalf="2020-07-20"),
        8: _season(8, offSeasonEndDate="2020-10-01"),
        9: _season(9, offseasonStartDate=None, offSeasonEndDate="2020-10-28"),
        10: _season(10, offSeasonEndDate="2020-10-29"),
        11: _season(11, lastDate1stHalf=None, firstDate2ndHalf=None, preSeasonStartDate="2020-03-01"),
        12: _season(12, preSeasonEndDate="soon"),
        13: _season(13, regularSeasonEndDate=None),
    }
    raw = _frame(spark, SEASONS_FIELDS, list(cases.values()))
    seasons = C.seasons_table(raw)
    got = {r["league_id"]: r for r in seasons.collect()}
    assert 3 not in got
    assert (got[2]["n_wildcard_teams"], got[2]["has_split_season"]) == (0, False)
    assert got[4]["pre_end"] == _d("02-21")
    assert got[5]["off_start"] == _d("10-29")
    assert got[6]["regular_end"] == _d("10-28")
    assert got[7]["first_half_end"] == _d("07-15")
    assert got[8]["off_end"] is None
    assert (got[9]["off_start"], got[9]["off_end"]) == (_d("10-29"), None)
    assert got[12]["pre_end"] == _d("02-21") and got[12]["_cast_pre_end"]
    _, rejected = quarantine(seasons, C.SEASONS)
    failed = {r["league_id"]: set(r["failed_rules"]) for r in rejected.collect()}
    assert failed == {
        10: {"general_causality"},
        11: {"general_causality"},
        12: {"pre_end:cast"},
        13: {"regular_end:nullability"},
    }


def test_division_names(spark):
    leagues = _frame(spark, LEAGUES_FIELDS, [dict(id=10, name="Alpha League"), dict(id=11, name="Beta League")])
    rows = []
    for season, name in zip(("2018", "2019", "2020"), ("East", "East", "Eastern")):
        rows.append(dict(id=200, name=name, season=season, league_id=10, active=True, link="/api/v1/divisions/200"))
    for season, name in zip(("2019", "2020"), ("West", "Pacific")):
        rows.append(dict(id=201, name=name, season=season, league_id=10, active=True, link="/api/v1/divisions/201"))
    rows.append(dict(id=202, name=None, season="2020", league_id=10, active=True, link="/api/v1/divisions/202"))
    for season, name in zip(("2018", "2019", "2020"), (None, None, "North")):
        rows.append(dict(id=203, name=name, season=season, league_id=10, active=True, link="/api/v1/divisions/203"))
    rows.append(dict(id=204, name=None, season="2020", league_id=99, active=True, link="/api/v1/divisions/204"))
    rows.append(dict(id=205, name="South", season="2019", league_id=10, active=True, link="/api/v1/divisions/205"))
    rows.append(dict(id=205, name="South", season="2020", league_id=11, active=True, link="/api/v1/divisions/205"))
    divisions, history = C.divisions_tables(_frame(spark, DIVISIONS_FIELDS, rows), leagues)
    names = {(r["division_id"], r["league_id"]): r["division_name"] for r in divisions.collect()}
    assert names == {
        (200, 10): "East",
        (201, 10): "Pacific | West",
        (202, 10): "Alpha League(202)",
        (203, 10): "Alpha League(203)",
        (204, 99): "",
        (205, 10): "South",
        (205, 11): "South",
    }
    assert history.count() == len(rows)
    counts = {r["rule"]: r["failing_rows"] for r in failure_counts(divisions, C.DIVISIONS).collect()}
    assert counts["division_name:unique"] == 2 and counts["division_link:unique"] == 2 and counts["primary_key"] == 0


def test_team_locations_and_leagues(spark):
    rows = []
    for season, loc in zip((2017, 2018, 2019, 2020), ("Aville", "Aville", "Btown", None)):
        rows.append(dict(id=300, season=season, name="Owls", teamCode="owl", league_id=10, sport_id=1, locationName=loc,
                         link="/api/v1/teams/300", active=True))
    for season, loc in zip((2018, 2019, 2020), ("Btown", "Aville", None)):
        rows.append(dict(id=301, season=season, name="Bats", teamCode="bat", league_id=10, sport_id=1, locationName=loc,
                         link="/api/v1/teams/301", active=True))
    rows.append(dict(id=302, season=2020, name="Cats", teamCode="cat", league_id=10, sport_id=1, link="/api/v1/teams/302", active=True))
    rows.append(dict(id=303, season=2020, name="Dogs", teamCode="dog", league_id=None, sport_id=1, link="/api/v1/teams/303", active=True))
    rows.append(dict(id=305, season=2019, name="Elks", teamCode="elk", league_id=10, sport_id=1, link="/api/v1/teams/305", active=True))
    rows.append(dict(id=305, season=2020, name="Elks", teamCode="elk", league_id=10, sport_id=1, link="/api/v1/teams/305", active=False))
    raw = _frame(spark, TEAMS_FIELDS, rows)
    history = {(r["team_id"], r["season"]): r for r in C.team_seasons_table(raw).collect()}
    assert [history[(300, s)]["location_name"] for s in (2017, 2018, 2019, 2020)] == ["Aville", "Aville", "Btown", "Aville"]
    assert history[(301, 2020)]["location_name"] == "Aville"
    assert history[(302, 2020)]["location_name"] is None
    assert history[(303, 2020)]["league_id"] == -1
    teams = C.teams_table(raw)
    assert teams.where("team_id = 305").count() == 2
    counts = {r["rule"]: r["failing_rows"] for r in failure_counts(teams, C.TEAMS).collect()}
    assert counts["primary_key"] == 2 and counts["team_link:unique"] == 2


def test_sport_codes_ids_and_links(spark):
    rows = [
        dict(id=0, code="abc", name="A", abbreviation="A", sortOrder=1, link="/api/v1/sports/1"),
        dict(id=4294967295, code="abcd", name="B", abbreviation="B", sortOrder=2, link="/api/v1.1/game/5"),
        dict(id=-1, code="ééé", name="C", abbreviation="C", sortOrder=3, link="xx/api/v1/a??"),
        dict(id=4294967296, code="xyz", name="D", abbreviation="D", sortOrder=4, link="/api/v1/"),
        dict(id=5, code="pqr", name="E", abbreviation="E", sortOrder=5, link="/api/v10/a"),
        dict(id=6, code="stu", name="F", abbreviation="F", sortOrder=6, link="/api/v1/-"),
        dict(id=7, code="vwx", name="G", abbreviation="G", sortOrder=7, link="/API/v1/a"),
        dict(id=8, code="yza", name="H", abbreviation="H", sortOrder=8, link="/api/v1/" + "x/" * 30000),
    ]
    sports = C.sports_table(_frame(spark, SPORTS_FIELDS, rows))
    _, rejected = quarantine(sports, C.SPORTS)
    failed = {r["sport_id"]: set(r["failed_rules"]) for r in rejected.collect()}
    assert failed == {
        4294967295: {"sport_code:max_length"},
        -1: {"sport_code:max_length", "sport_id:range"},
        4294967296: {"sport_id:range", "sport_link:regex"},
        5: {"sport_link:regex"},
        6: {"sport_link:regex"},
        7: {"sport_link:regex"},
    }


def test_strict_validation_reports_every_rule(spark):
    rows = [dict(id=1, code="abc", name="A", abbreviation=None, sortOrder=1, link="/api/v1/sports/1")] * 2
    sports = C.sports_table(_frame(spark, SPORTS_FIELDS, rows))
    with pytest.raises(ContractViolation) as err:
        validate(sports, C.SPORTS)
    assert err.value.counts == {
        "primary_key": 2,
        "sport_abbr:nullability": 2,
        "sport_code:unique": 2,
        "sport_name:unique": 2,
        "sort_order:unique": 2,
        "sport_link:unique": 2,
    }


def test_quarantine_keeps_every_row(spark, sf001):
    from dugout.plans.baseball.curate import load_raw

    tables = C.build_all(load_raw(spark, sf001))
    for name, contract in C.CONTRACTS.items():
        kept, rejected = quarantine(tables[name], contract)
        assert kept.count() + rejected.count() == tables[name].count()
        assert rejected.where(F.size("failed_rules") == 0).count() == 0
