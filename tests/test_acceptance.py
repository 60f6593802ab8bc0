"""Which bodies count as whole JSON objects.  All bodies are made up for the tests."""

import json

from pyspark.sql import functions as F

from dugout.functions.numbers import parse_decimal_int
from dugout.plans.baseball.seasons import calendar_anomalies
from dugout.plans.baseball.teams import franchise_links
from dugout.sources.responses import classify, schema_drift

BODY = '{"teams": [{"id": 1}]}'
SCHEMA = "response_id long, dataset string, endpoint string, season int, sport_id long, page_offset long, status int, fetched_at timestamp, body string"


def responses(spark, bodies):
    rows = [(i, "teams", "teams", 2020, 1, None, 200, None, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def test_white_space_is_allowed_and_other_text_is_not(spark):
    accepted = [BODY, BODY + "\n", BODY + "\r\n", "\t" + BODY + "\t ", '{"teams": []}']
    refused = [BODY + ' {"x": 1}', BODY + "}", BODY + ",", BODY + " trailing", BODY + ',"x":1', BODY + ',"seal":1', BODY + ',"seal":1} x', BODY[:-1], '{"teams": [], "teams": []}', "[1]", ""]
    found = {r.response_id: r.reason for r in classify(responses(spark, accepted + refused)).collect()}
    assert [found[i] for i in range(len(accepted))] == [None] * len(accepted)
    assert [found[len(accepted) + i] for i in range(len(refused))] == ["malformed"] * len(refused)


def test_deep_fields_and_odd_seasons_are_reported(spark):
    record = {"season": 99999999999, "leaf": 1}
    for level in range(12):
        record = {f"level{level}": record, "season": 99999999999}
    fields = {r.field: r for r in schema_drift(responses(spark, [json.dumps({"teams": [record]})])).collect()}
    deepest = ".".join(f"level{level}" for level in reversed(range(12))) + ".leaf"
    assert fields[deepest].records == 1 and fields[deepest].first_season == 2020


def test_digits_with_a_line_end_are_no_number(spark):
    values = spark.createDataFrame([("2020",), ("2020\n",), ("-1",), (None,)], "t string")
    assert [r[0] for r in values.select(parse_decimal_int("t")).collect()] == [2020, None, None, None]


def test_small_groups_are_compared_with_wider_ones(spark):
    dates = "regular_start date, regular_end date, season_start date, season_end date, pre_start date, pre_end date, off_start date"
    rows = [(i, 2000 + i % 3, 1, 180) for i in range(30)] + [(90, 2001, 2, 20), (91, None, None, 15)]
    seasons = spark.createDataFrame(rows, "league_id long, season int, sport_id long, days int")
    start = F.to_date(F.lit("2001-04-01"))
    columns = {name.split()[0]: F.lit(None).cast("date") for name in dates.split(", ")}
    seasons = seasons.withColumns(columns | {"regular_start": start, "regular_end": F.date_add(start, F.col("days"))})
    found = {r.league_id for r in calendar_anomalies(seasons).where("measure = 'regular_days'").collect()}
    assert found == {90, 91}


def test_crowded_block_yields_all_its_links(spark):
    rows = [(1, s, 7) for s in range(2000, 2010)] + [(2, 2009, 7)] + [(3, s, 7) for s in range(2011, 2020)] + [(4, 2011, 7)]
    teams = spark.createDataFrame(rows, "id long, season long, venue_id long")
    teams = teams.withColumns({"teamName": F.lit(None).cast("string"), "league_id": F.lit(None).cast("long"), "parentOrgId": F.lit(None).cast("long")})
    assert sorted((r.from_team_id, r.to_team_id, r.season) for r in franchise_links(teams).collect()) == [(1, 3, 2011), (2, 4, 2011)]
