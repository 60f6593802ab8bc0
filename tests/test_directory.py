from collections import defaultdict
from datetime import date, timedelta

from dugout.plans.baseball.curate import season_directory
from dugout.plans.baseball.seasons import in_play_by_day


def test_days_in_play_match_a_plain_count(spark):
    rows = [
        (1, 10, 5, date(2020, 12, 30), date(2021, 1, 2)),
        (1, 10, 7, date(2021, 1, 1), date(2021, 1, 3)),
        (1, 11, 2, date(2021, 1, 2), date(2021, 1, 2)),
        (2, 12, 3, date(2021, 1, 2), date(2021, 1, 1)),
        (2, 12, 3, None, date(2021, 1, 1)),
    ]
    want = defaultdict(lambda: (set(), []))
    for sport, league, teams, start, end in rows[:3]:
        for n in range((end - start).days + 1):
            want[sport, start + timedelta(n)][0].add(league)
            want[sport, start + timedelta(n)][1].append(teams)
    seasons = spark.createDataFrame(rows, "sport_id long, league_id long, n_teams long, regular_start date, regular_end date")
    found = {(r.sport_id, r.day): (r.leagues, r.teams) for r in in_play_by_day(seasons).collect()}
    assert found == {key: (len(leagues), sum(teams)) for key, (leagues, teams) in want.items()}


def test_directory_keeps_each_team_season_once(spark):
    make = spark.createDataFrame
    tables = {
        "team_seasons": make(
            [(1, 2020, 5, "Aces", "Town", 1, 9, 2), (2, 2020, 5, "Big", "City", 1, 9, None), (2, 2020, -1, "Big", "City", 1, None, None), (3, 2020, -1, "Cubs", None, 8, 77, 4), (4, 2020, 5, "X", None, 1, 9, 1), (4, 2020, -1, "Y", None, 1, 9, 1)],
            "team_id long, season long, league_id long, team_name string, location_name string, sport_id long, division_id long, parent_org_id long",
        ),
        "teams": make([(1, True), (2, False)], "team_id long, is_active boolean"),
        "leagues": make([(5, "Five", "FV")], "league_id long, league_name string, league_abbr string"),
        "sports": make([(1, "Ball")], "sport_id long, sport_name string"),
        "divisions": make([(9, 5, "East"), (9, 6, "East")], "division_id long, league_id long, division_name string"),
        "seasons": make([(5, 2020, 1, date(2020, 4, 1), date(2020, 9, 1))], "league_id long, season long, sport_id long, regular_start date, regular_end date"),
    }
    found = {(r.team_id, r.league_id): r for r in season_directory(tables).collect()}
    assert len(found) == season_directory(tables).count() == 6
    first = found[1, 5]
    assert (first.is_active, first.league_name, first.sport_name, first.division_name, first.parent_name, first.regular_end) == (True, "Five", "Ball", "East", "Big", date(2020, 9, 1))
    assert (found[3, -1].league_name, found[3, -1].parent_name, found[4, 5].parent_name) == (None, None, "Aces")
