"""Jobs without a fixed result, checked by their purpose on rows built here (made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dugout.plans.baseball import curate, seasons, teams
from dugout.sources.landing import read_landed


def test_calendar_anomaly_flags_the_outlier(spark):
    rows = []
    for league in range(1, 13):
        start = dt.date(2001, 4, 1) + dt.timedelta(days=league % 3)
        length = 150 + league % 4
        if league == 7:
            length = 40
        rows.append((league, 2001, 1, start, start + dt.timedelta(days=length)))
    df = spark.createDataFrame(rows, "league_id bigint, season bigint, sport_id bigint, regular_start date, regular_end date")
    for c in ("season_start", "season_end", "pre_start", "pre_end", "off_start"):
        df = df.withColumn(c, F.lit(None).cast("date"))
    flagged = seasons.calendar_anomalies(df).where("measure = 'regular_days'").collect()
    assert {r["league_id"] for r in flagged} == {7}


def test_calendar_anomalies_look_up_few_values_among_all_seasons(spark):
    day = dt.date(2001, 4, 1)
    rows = [(league, 2001, 1, day, day + dt.timedelta(days=150 + league % 4)) for league in range(1, 40)]
    rows += [(40, 2001, None, day, day + dt.timedelta(days=length)) for length in (151, 60, 70)]
    df = spark.createDataFrame(rows, "league_id bigint, season bigint, sport_id bigint, regular_start date, regular_end date")
    for c in ("season_start", "season_end", "pre_start", "pre_end", "off_start"):
        df = df.withColumn(c, F.lit(None).cast("date"))
    found = seasons.calendar_anomalies(df)
    # A league-season that repeats is reported once, with its most unusual value.
    assert [(r.league_id, r.value, r.median, r.mad, r.peers) for r in found.where("measure = 'regular_days'").collect()] == [(40, 60.0, 151.0, 1.0, 42)]
    # The seasons are the large side: no join sends them to every task.
    assert "ShuffledHashJoin [sport" in found._jdf.queryExecution().executedPlan().toString()


def _team_rows(spark, rows):
    return spark.createDataFrame(rows, "id bigint, season bigint, venue_id bigint, teamName string, league_id bigint, parentOrgId bigint")


def test_franchise_links_follow_the_best_successions(spark):
    rows = [(1, s, 500, "Owls", 10, None) for s in (1998, 1999, 2000)]
    rows += [(2, s, 500, "Hawks", 10, None) for s in (2001, 2002)]
    # Two ids end and two start at venue 600 in the same seasons: one of each is linked.
    rows += [(3, 2000, 600, "Bats", 11, None), (4, 2000, 600, "Cats", 11, None)]
    rows += [(5, 2001, 600, "Rats", 11, None), (6, 2001, 600, "Dogs", 11, None)]
    # A rename with the same nickname and league, at a new venue.
    rows += [(7, 1990, 700, "Elks", 12, None), (8, 1991, 701, "Elks", 12, None)]
    links = {(r["from_team_id"], r["to_team_id"]): r for r in teams.franchise_links(_team_rows(spark, rows)).collect()}
    assert set(links) == {(1, 2), (3, 5), (7, 8)}
    assert links[(1, 2)]["franchise_id"] == 1 and links[(1, 2)]["evidence"] == ["venue"]
    assert links[(7, 8)]["evidence"] == ["nickname_league"]


def test_curate_all_lands_kept_and_rejected(spark, sf001, scratch):
    target = os.path.join(scratch, "curated")
    summary = {r["table_name"]: (r["kept_rows"], r["rejected_rows"]) for r in curate.curate_all(curate.load_raw(spark, sf001), target).collect()}
    for name, (kept, rejected) in summary.items():
        assert read_landed(spark, f"{target}/{name}").count() == kept
        rejects = read_landed(spark, f"{target}/{name}_rejected")
        assert rejects.count() == rejected
        assert rejects.where(F.size("failed_rules") == 0).count() == 0
    seasons_rejected = read_landed(spark, f"{target}/seasons_rejected")
    assert seasons_rejected.where(F.array_contains("failed_rules", "seasons_sports")).count() > 0


def test_league_reference_validation_reports_then_fails(spark, sf001):
    with pytest.raises(curate.UnknownLeagueReferences) as err:
        curate.league_reference_validation(spark, sf001)
    assert "team_seasons" in str(err.value)
