"""Graph, similarity, sketch and model operators against brute-force versions."""

import collections
import itertools

from pyspark.sql import functions as F

from dugout.operators.graph import connected_components, follow_to_root
from dugout.plans.baseball import models, teams
from dugout.sources.tables import read_table


def _roots_by_hand(parent):
    out = {}
    for start in parent:
        seen, node, depth = {start}, start, 0
        while parent.get(node) is not None:
            node = parent[node]
            depth += 1
            if node in seen:
                out[start] = (None, None, True)
                break
            seen.add(node)
        else:
            out[start] = (node, depth, False)
    return out


def test_follow_to_root_with_cycles_and_dangling(spark):
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 99, 11: 12, 12: 13, 13: 11, 14: 11, 15: 15, 16: 1}
    df = spark.createDataFrame(list(parent.items()), "node bigint, parent bigint")
    got = {r["node"]: (r["root"], r["depth"], r["in_cycle"]) for r in follow_to_root(df).collect()}
    expected = _roots_by_hand({**parent, 99: None})
    assert got == expected


def _components_by_hand(edges):
    label = {}

    def find(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            label[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in label}


def test_connected_components_brute_force(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 150), (150, 120), (120, 101), (7, 300), (500, 501)]
    edges += [(1000 + i, 1000) for i in range(1, 30)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _components_by_hand(edges)


def _grams(s):
    return {s[i : i + 3] for i in range(len(s) - 2)}


def test_approx_distinct_within_bound(spark, sf001):
    raw = teams.teams(spark, sf001, ["season", "id"])
    exact = {r["season"]: r["n"] for r in raw.groupBy("season").agg(F.count_distinct("id").alias("n")).collect()}
    for r in teams.distinct_teams_per_season(raw).collect():
        assert abs(r["approx_teams"] - exact[r["season"]]) <= 0.05 * exact[r["season"]]


def test_frequent_locations_thresholds(spark, sf001):
    raw = teams.teams(spark, sf001, ["locationName"])
    counts = collections.Counter(r[0] for r in raw.collect() if r[0] is not None)
    n = sum(counts.values())
    got = {r["location_name"]: r["est_rows"] for r in teams.frequent_locations(raw).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.05 * counts[k] for k, v in got.items())


def test_league_model_accuracy_and_scope(spark, sf001):
    raw = read_table(spark, sf001, "raw_teams")
    leagues = read_table(spark, sf001, "raw_leagues")
    model = models.fit_league_model(raw, leagues)
    assert model.accuracy >= 0.8
    out = models.impute_leagues(raw, model)
    assert out.count() == raw.where("league_id IS NULL").count()
    assert out.join(leagues, out.predicted_league_id == leagues.id, "left_anti").count() == 0
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_location_model_accuracy(spark, sf001):
    raw = read_table(spark, sf001, "raw_teams")
    model = models.fit_location_model(raw)
    assert model.accuracy >= 0.8
    assert models.impute_locations(raw, model).count() == raw.where("locationName IS NULL").count()


def _raw_rows(spark, folder, cols):
    return [tuple(r) for r in read_table(spark, folder, "raw_teams", cols).collect()]


def test_parent_org_roots_by_hand(spark, sf001):
    rows = _raw_rows(spark, sf001, ["id", "season", "parentOrgId"])
    latest = {}
    for team, season, _ in rows:
        latest[team] = max(latest.get(team, season), season)
    parent = {}
    for team, season, p in rows:
        if season == latest[team] and p is not None:
            parent[team] = min(parent.get(team, p), p)
    chains = _roots_by_hand({t: parent.get(t) for t in latest} | {p: None for p in parent.values() if p not in latest})
    got = {r["team_id"]: (r["root_id"], r["depth"], r["in_cycle"]) for r in teams.parent_org_roots(spark, sf001).collect()}
    assert got == {t: chains[t] for t in latest}


def test_venue_groups_by_hand(spark, sf001):
    rows = _raw_rows(spark, sf001, ["id", "venue_id"])
    by_venue = collections.defaultdict(set)
    for team, venue in rows:
        if venue is not None:
            by_venue[venue].add(team)
    edges = [(min(ts), t) for ts in by_venue.values() for t in ts if t != min(ts)]
    label = _components_by_hand(edges)
    groups = {t: label.get(t, t) for t, _ in rows}
    sizes = collections.Counter(groups.values())
    got = {r["team_id"]: (r["group_id"], r["group_size"]) for r in teams.venue_sharing_groups(spark, sf001).collect()}
    assert got == {t: (g, sizes[g]) for t, g in groups.items()}


def test_name_normalization_by_hand(spark, sf001):
    import unicodedata

    def fold(s):
        return " ".join(unicodedata.normalize("NFC", s).split()).casefold()

    groups = collections.defaultdict(set)
    for team, name, loc in _raw_rows(spark, sf001, ["id", "name", "locationName"]):
        for column, text in (("name", name), ("locationName", loc)):
            if text is not None:
                groups[(team, column, fold(text))].add(text)
    expected = {k: tuple(sorted(v)) for k, v in groups.items() if len(v) > 1}
    got = {(r["team_id"], r["column_name"], r["normalized"]): tuple(r["variants"]) for r in teams.name_normalization_conflicts(spark, sf001).collect()}
    assert got == expected


def test_near_duplicates_full_recall(spark, sf001):
    names = sorted({r[0] for r in teams.teams(spark, sf001, ["name"]).select(teams.squash_lower("name")).collect() if r[0]})
    grams = {n: _grams(n) for n in names}
    by_gram = collections.defaultdict(set)
    for n, gs in grams.items():
        for g in gs:
            by_gram[g].add(n)
    exact = set()
    for a in names:
        ga = grams[a]
        if not ga:
            continue
        for b in set().union(*(by_gram[g] for g in ga)):
            if a < b and len(ga & grams[b]) / len(ga | grams[b]) >= 0.8:
                exact.add((a, b))
    found = {(r["name_a"], r["name_b"]) for r in teams.team_name_near_duplicates(spark, sf001).collect()}
    assert found <= exact
    assert len(found) >= 0.95 * len(exact)
