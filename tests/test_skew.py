"""One key holding a third of all rows: results stay exact (rows made up for the tests)."""

import collections
import datetime as dt

from dugout.operators.contracts import failure_counts, quarantine
from dugout.operators.repair import group_mode, impute_mode
from dugout.plans.baseball import curated as C
from dugout.plans.baseball.raw import TEAMS_FIELDS
from dugout.sources import responses as R

N = 3000
TEAM_COLUMNS = [n for n, _ in TEAMS_FIELDS]


def test_hot_team_mode_and_keys(spark):
    rows = []
    for i in range(N):
        team = 1 if i % 3 == 0 else 100 + i
        loc = None if i % 7 == 0 else ("Hot" if (team == 1 and i % 2 == 0) else f"L{i % 5}")
        rows.append((i, team, 2000 + (i % 40), loc))
    df = spark.createDataFrame(rows, "row bigint, team bigint, season bigint, loc string")
    counts = collections.Counter(loc for _, team, _, loc in rows if team == 1 and loc is not None)
    best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    modes = {r["team"]: (r["mode"], r["votes"]) for r in group_mode(df, "team", "loc").collect()}
    assert modes[1] == best
    filled = {r["row"]: r["loc"] for r in impute_mode(df, "team", "loc").where("team = 1").collect()}
    assert all(v == best[0] for i, v in filled.items() if rows[i][3] is None)

    raw = spark.createDataFrame(
        [{**dict.fromkeys(TEAM_COLUMNS), "id": t, "season": s, "name": "N", "teamCode": "c", "league_id": 10,
          "sport_id": 1, "locationName": loc, "link": f"/api/v1/teams/{t}", "active": True} for _, t, s, loc in rows],
        ", ".join(f"`{n}` {t}" for n, t in TEAMS_FIELDS),
    )
    history = C.team_seasons_table(raw)
    key_counts = collections.Counter((t, s) for _, t, s, _ in rows)
    repeated_rows = sum(n for n in key_counts.values() if n > 1)
    got = {r["rule"]: r["failing_rows"] for r in failure_counts(history, C.TEAM_SEASONS).collect()}
    assert got["primary_key"] == repeated_rows
    kept, rejected = quarantine(history, C.TEAM_SEASONS)
    assert rejected.count() == repeated_rows and kept.count() == N - repeated_rows


def test_hot_request_key_keeps_one_winner(spark):
    base = dt.datetime(2026, 1, 5)
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        rows.append(
            (i, "teams", "teams", 2000 if hot else 3000 + i, None, 0, 200 if i % 11 else 500,
             base + dt.timedelta(minutes=(N - i) if hot else i), '{"teams":[{"id":%d}]}' % i)
        )
    df = spark.createDataFrame(
        rows,
        "response_id bigint, dataset string, endpoint string, season int, sport_id bigint, page_offset bigint, "
        "status int, fetched_at timestamp_ntz, body string",
    )
    hot_ok = [r for r in rows if r[3] == 2000 and r[6] == 200]
    earliest = min(hot_ok, key=lambda r: (r[7], r[0]))[0]
    latest = max(hot_ok, key=lambda r: (r[7], r[0]))[0]
    first = {r["response_id"] for r in R.first_accepted(df).where("season = 2000").collect()}
    assert first == {earliest}
    current = R.current_per_request(df).where("season = 2000").collect()
    assert [r["response_id"] for r in current] == [latest]
    assert current[0]["attempts"] == N // 3 and current[0]["accepted"] == len(hot_ok)
