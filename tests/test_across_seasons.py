"""Jobs that compare seasons with each other, against plain computations over small made-up tables."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from dugout.plans.baseball.key_index import _season_cells, add_snapshots, snapshot_failures
from dugout.plans.baseball.seasons import overlaps
from dugout.plans.baseball.teams import turnover
from dugout.sources.landing import current_version, read_current


def test_overlaps_match_all_pairs(spark):
    draw = random.Random(1)
    day = lambda: dt.date(2000, 1, 1) + dt.timedelta(draw.randrange(1500))
    rows = []
    for i in range(80):
        start, end = sorted([day(), day()])
        rows.append((i % 3, 2000 + i, draw.choice([1, 2]), start, end, draw.choice([None, end - dt.timedelta(5), end + dt.timedelta(400)])))
    expected = set()
    for a, b in combinations(rows, 2):
        start, end = max(a[3], b[3]), min(max(a[4], a[5] or a[4]), max(b[4], b[5] or b[4]))
        if a[0] == b[0] and start <= end:
            expected.add((a[0], a[1], a[2], b[1], b[2], start, end))
    schema = "league_id long, season long, sport_id long, pre_start date, season_end date, off_end date"
    found = list(map(tuple, overlaps(spark.createDataFrame(rows, schema)).collect()))
    assert len(found) == len(expected) > 100 and set(found) == expected


def test_turnover_adds_up(spark):
    draw = random.Random(2)
    rows = [(i, s, draw.choice([1, 2, 3, None])) for i in range(40) for s in draw.sample([2000, 2001, 2002, 2004, 2005], draw.randrange(1, 6)) for _ in range(draw.choice([1, 1, 1, 2]))]
    leagues = {}
    for i, s, league in rows:
        leagues.setdefault((i, s), set()).add(-1 if league is None else league)
    counted = {key: min(found) for key, found in leagues.items() if len(found) == 1}
    expected = {}
    for s in {s for _, s in leagues}:
        for league in {1, 2, 3, -1}:
            now, before = ({i for (i, t), at in counted.items() if t == year and at == league} for year in (s, s - 1))
            if now or before:
                had = lambda i, test: any(j == i and test(t) for j, t in leagues)
                new = {i for i in now if not had(i, lambda t: t < s)}
                moved = {i for i in now if counted.get((i, s - 1), league) != league}
                out = {i for i in before if counted.get((i, s), league) != league}
                folded = {i for i in before if not had(i, lambda t: t >= s)}
                expected[league, s] = (len(now), len(new), len(moved), len(now - before - new - moved), len(out), len(folded), len(before - now - out - folded))
    found = {(r.league_id, r.season): tuple(r)[2:] for r in turnover(spark.createDataFrame(rows, "id long, season long, league_id long")).collect()}
    assert found == expected


def failing(rows, key):
    counts = Counter(key(row) for row in rows if key(row) is not None)
    return sum(n for n in counts.values() if n > 1)


def test_keys_by_snapshot_match_full_checks(spark, scratch):
    draw = random.Random(3)
    teams = [(draw.randrange(12), s, draw.random() < 0.9, draw.choice([None, "a", "b", "c", "d"]), draw.choice([None, 1, 2])) for s in (2000, 2001, 2003, 2004) for _ in range(9)]
    divisions = [(draw.randrange(5), s, True, draw.choice(["x", "y", None]), 1) for s in ("2001", "2003", "x", "2004") for _ in range(4)]
    expected = {}
    for table, rows in (("team", teams), ("division", [(i, int(s), *rest) for i, s, *rest in divisions if s.isdigit()])):
        for season in {row[1] for row in rows}:
            past = [row for row in rows if row[1] <= season]
            entities = {(row[0], row[2], row[3], row[4] if table == "division" else None) for row in past}
            expected[f"{table}s", "primary_key", season] = failing(entities, lambda e: (e[0], e[3]))
            expected[f"{table}s", f"{table}_link:unique", season] = failing(entities, lambda e: e[2])
            expected[f"{table}_seasons", "primary_key", season] = failing(past, lambda r: (r[0], r[1], -1 if r[4] is None else r[4]) if table == "team" else (r[0], r[1]))
    frame = lambda rows, season: spark.createDataFrame(rows, f"id long, season {season}, active boolean, link string, league_id long")
    for last in (2001, 2003, 2004):  # the first call brings two seasons, the others one each
        add_snapshots(scratch, frame([r for r in teams if r[1] <= last], "long"), frame([r for r in divisions if r[1] <= str(last) or r[1] == "x"], "string"))
    found = snapshot_failures(read_current(spark, scratch)).collect()
    assert {(r.table_name, r.rule, r.season): r.failing_rows for r in found} == expected and len(found) == len(expected)
    for r in found:
        earlier = [s for table, rule, s in expected if (table, rule) == (r.table_name, r.rule) and s < r.season]
        assert r.new_failing_rows == r.failing_rows - (expected[r.table_name, r.rule, max(earlier)] if earlier else 0)
    before = current_version(spark, scratch)
    add_snapshots(scratch, frame(teams, "long"), frame(divisions, "string"))
    assert current_version(spark, scratch) == before


def test_keys_of_team_seasons_are_counted_as_numbers(spark):
    rows = spark.createDataFrame([(1, 2000, -1), (1, 2000, -1), (1, 2001, 5)], "id long, season long, league_id long")
    cells = _season_cells(rows, "team_seasons")
    assert {(tuple(r.key), r.arrived, r.n) for r in cells.collect()} == {(("1", "2000", "-1"), 2000, 2), (("1", "2001", "5"), 2001, 1)}
    grouped = [line for line in cells._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate(keys=" in line]
    assert grouped and all("HashAggregate(keys=[id#" in line for line in grouped)
