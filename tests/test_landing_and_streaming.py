"""Write-once landing, response decoding and the streaming jobs' restart behaviour.

The responses here are made up for the tests, including broken ones.
"""

import collections
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from dugout.plans.baseball import landing
from dugout.plans.baseball.landing import land_all
from dugout.sources import responses as R
from dugout.sources.landing import is_complete, read_landed, write_once
from dugout.streaming import responses as S

SCHEMA = (
    "response_id bigint, dataset string, endpoint string, season int, sport_id bigint, "
    "page_offset bigint, status int, fetched_at timestamp_ntz, body string"
)


def _at(hour, day=5):
    return dt.datetime(2026, 1, day, hour, 30)


def _teams(*ids, season=2020):
    return json.dumps({"teams": [{"id": i, "name": f"T{i}", "season": season, "league": {"id": 10}} for i in ids]})


RESPONSES = [
    (1, "teams", "teams", 2020, None, 0, 200, _at(1), _teams(1, 2)),
    (2, "teams", "teams", 2020, None, 0, 200, _at(2), _teams(1, 2, 3)),
    (3, "teams", "teams", 2021, None, 0, 500, _at(2), '{"message":"err"}'),
    (4, "teams", "teams", 2021, None, 0, 200, _at(3), None),
    (5, "teams", "teams", 2022, None, 0, 200, _at(3), '{"teams":[{"id":1}'),
    (6, "teams", "teams", 2023, None, 0, 200, _at(4), '{"other":[]}'),
    (7, "teams", "teams", 2024, None, 0, 200, _at(4), '{"teams":null}'),
    (8, "teams", "teams", 2025, None, 0, 200, _at(5), '{"teams":[]}'),
    (9, "teams", "teams", 2026, None, 0, 200, _at(6), '{"teams":[{"id":"12"},{"id":1.5},{"name":"x"},{"id":"-3"},{"id":-3},{"id":true}]}'),
    # A late arrival: fetched before response 2 but landed after it.
    (10, "teams", "teams", 2020, None, 0, 200, _at(0), _teams(7)),
    (11, "sports", "sports", None, None, None, 200, _at(7), '{"sports":[{"id":1,"code":"abc"}]}'),
    (12, "sports", "sports", None, 15, None, 200, _at(7), '{"sports":[{"id":15,"code":"ssa"}]}'),
    (13, "leagues", "leagues", None, None, 0, 200, _at(8), '{"leagues":[{"id":10,"season":2026,"name":"L"}]}'),
    (14, "divisions", "divisions", 1970, None, 0, 200, _at(8), '{"divisions":[{"id":200,"season":"1970","league":{"id":10}}]}'),
    (15, "seasons", "leagues", None, None, 0, 200, _at(9),
     '{"leagues":[{"id":10,"season":"1900","seasonDateInfo":{"seasonStartDate":"1900-04-01"}},{"id":10,"season":"1800"}]}'),
]


def _responses(spark, rows=RESPONSES):
    return spark.createDataFrame(rows, SCHEMA)


def test_reasons_and_decode(spark):
    df = _responses(spark)
    reasons = {r["response_id"]: r["reason"] for r in R.rejected(df).collect()}
    assert reasons == {3: "status", 4: "no_body", 5: "malformed", 6: "missing_key", 7: "null_records"}
    decoded = {(r["response_id"], r["record_index"]): r["record_id"] for r in R.decode(df).collect()}
    assert decoded[(9, 0)] == 12 and decoded[(9, 1)] is None and decoded[(9, 2)] is None
    assert decoded[(9, 3)] is None and decoded[(9, 4)] == -3 and decoded[(9, 5)] is None
    assert not any(k[0] == 8 for k in decoded)


def test_first_and_latest_per_request(spark):
    df = _responses(spark)
    first = {r["response_id"] for r in R.first_accepted(df).where("dataset = 'teams' AND season = 2020").collect()}
    assert first == {10}
    latest = {r["response_id"] for r in R.current_per_request(df).where("dataset = 'teams' AND season = 2020").collect()}
    assert latest == {2}


def test_extract_all_is_resumable(spark, scratch):
    df = _responses(spark)
    target = os.path.join(scratch, "raw")
    first = {r["dataset"]: (r["written"], r["row_count"]) for r in land_all(df, target).collect()}
    assert first["sports"] == (True, 2)
    assert first["seasons"] == (True, 1)
    assert first["divisions"] == (True, 1)
    again = {r["dataset"]: (r["written"], r["row_count"]) for r in land_all(df, target).collect()}
    assert all(not w for w, _ in again.values())
    assert {k: n for k, (_, n) in again.items()} == {k: n for k, (_, n) in first.items()}


def test_write_once_skips_and_ignores_unfinished(spark, scratch):
    location = os.path.join(scratch, "t")
    # An unfinished attempt left by a stopped writer: files but no marker.
    os.makedirs(os.path.join(location, "attempt-0-stopped"))
    open(os.path.join(location, "attempt-0-stopped", "part-0.parquet"), "w").close()
    assert not is_complete(spark, location)
    assert write_once(spark.range(5), location)
    assert not write_once(spark.range(2), location)
    assert read_landed(spark, location).count() == 5


def _land_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:03d}"))


def test_streams_resume_without_loss_or_repeats(spark, scratch):
    landed = os.path.join(scratch, "landed")
    sinks = {name: os.path.join(scratch, name) for name in ("decode", "rejected", "current", "hourly")}
    rows = sorted(RESPONSES, key=lambda r: r[0])
    _land_batches(spark, landed, [rows[:6]])

    def run_all():
        S.run_decode(S.response_stream(spark, landed + "/*"), sinks["decode"])
        S.run_rejected(S.response_stream(spark, landed + "/*"), sinks["rejected"])
        S.run_current(S.response_stream(spark, landed + "/*"), sinks["current"])
        S.run_hourly_status(S.response_stream(spark, landed + "/*"), sinks["hourly"])

    run_all()
    # More responses land after a stop; the same sinks resume from their checkpoints.
    spark.createDataFrame(rows[6:], SCHEMA).coalesce(1).write.parquet(os.path.join(landed, "arrival-001"))
    run_all()
    run_all()

    everything = _responses(spark)
    rejected = collections.Counter(tuple(r) for r in S.read_rejected(spark, sinks["rejected"]).collect())
    assert rejected == collections.Counter(tuple(r) for r in R.rejected(everything).collect())

    current = collections.Counter(tuple(r) for r in S.read_current(spark, sinks["current"]).collect())
    expected = R.current_per_request(everything).drop("attempts", "accepted")
    assert current == collections.Counter(tuple(r) for r in expected.collect())

    decoded = S.read_decoded(spark, sinks["decode"])
    assert decoded.groupBy("response_id", "record_index").count().where("count > 1").count() == 0
    # Response 1 arrived first for its request key, so the later 2 and 10 are ignored.
    assert {r["response_id"] for r in decoded.collect()} == {1, 9, 11, 12, 13, 14, 15}

    hourly = {(r["window_start"], r["status"]): r["responses"] for r in S.read_hourly_status(spark, sinks["hourly"]).collect()}
    assert sum(hourly.values()) == len(RESPONSES)
    assert hourly[(dt.datetime(2026, 1, 5, 0, 0), 200)] == 1


def test_body_size_quantiles_bracket(spark, sf001):
    from dugout.plans.baseball.landing import approx_body_size_quantiles, responses

    sizes = R.accepted(responses(spark, sf001)).select("dataset", F.char_length("body").alias("n")).collect()
    by_ds = {}
    for r in sizes:
        by_ds.setdefault(r["dataset"], []).append(r["n"])
    for row in approx_body_size_quantiles(spark, sf001).collect():
        values = by_ds[row["dataset"]]
        for q, v in ((0.5, row["q50"]), (0.9, row["q90"]), (0.99, row["q99"])):
            at_or_below = sum(x <= v for x in values) / len(values)
            below = sum(x < v for x in values) / len(values)
            assert v in values
            assert below - 0.01 <= q <= at_or_below + 0.01


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "null"


def _flatten(obj, prefix=""):
    for k, v in obj.items():
        if isinstance(v, dict):
            yield from _flatten(v, f"{prefix}{k}.")
        else:
            yield f"{prefix}{k}", v


def test_schema_drift_by_hand(spark, sf001):
    from dugout.plans.baseball.landing import raw_schema_drift_report, responses

    stats = {}
    for r in R.accepted(responses(spark, sf001)).select("dataset", "endpoint", "season", "body").collect():
        for el in json.loads(r["body"])[r["endpoint"]]:
            if not isinstance(el, dict):
                continue
            own = el.get("season")
            season = int(own) if own is not None and str(own).lstrip("-").isdigit() else r["season"]
            for field, value in _flatten(el):
                s = stats.setdefault((r["dataset"], field), [0, None, None, set()])
                if value is None:
                    continue
                s[0] += 1
                s[3].add(_kind(value))
                if season is not None:
                    s[1] = season if s[1] is None else min(s[1], season)
                    s[2] = season if s[2] is None else max(s[2], season)
    expected = {k: (v[0], v[1], v[2], tuple(sorted(v[3]))) for k, v in stats.items()}
    got = {
        (r["dataset"], r["field"]): (r["records"], r["first_season"], r["last_season"], tuple(r["kinds"]))
        for r in raw_schema_drift_report(spark, sf001).collect()
    }
    assert got == expected


def test_extract_scope_and_missing_fields(spark):
    from dugout.plans.baseball import raw

    spring = '{"teams":[{"id":1,"season":1995,"springLeague":{"id":50,"link":"/api/v1/league/50"}}]}'
    rows = [
        (101, "teams", "teams", 1985, None, 0, 200, _at(1), '{"teams":[{"id":1,"season":1985}]}'),
        (102, "teams", "teams", 1995, None, 0, 200, _at(1), spring),
        (103, "teams", "teams", 1995, 7, 0, 200, _at(1), '{"teams":[{"id":2,"season":1995}]}'),
        (104, "teams", "teams", 1860, None, 0, 200, _at(1), '{"teams":[{"id":3,"season":1860}]}'),
    ]
    df = _responses(spark, rows)
    default = {(r["id"], r["season"]): r["springLeague_id"] for r in raw.extract_teams(df).collect()}
    assert default == {(1, 1985): None, (1, 1995): 50}
    assert {r["id"] for r in raw.extract_teams(df, sport_id=7).collect()} == {2}
    assert {r["id"] for r in raw.extract_teams(df, sport_id=-3).collect()} == {1}
    assert {r["season"] for r in raw.extract_teams(df, years=range(1990, 2000)).collect()} == {1995}


def test_jobs_given_a_target_resume_there(spark, scratch):
    folder, more = os.path.join(scratch, "tables"), os.path.join(scratch, "target")
    _responses(spark).write.parquet(os.path.join(folder, "api_responses.parquet"))
    first = landing.extract_all_datasets(spark, folder, f"{more}/all").collect()
    again = landing.extract_all_datasets(spark, folder, f"{more}/all").collect()
    assert all(r["written"] for r in first) and not any(r["written"] for r in again)
    landing.extract_teams(spark, folder, f"{more}/teams")
    landing.extract_teams(spark, folder, f"{more}/teams")
    assert len([n for n in os.listdir(f"{more}/teams") if n.startswith("attempt-")]) == 1

    seen = S.stream_decode_responses(spark, folder, f"{more}/stream").count()
    assert seen and S.stream_decode_responses(spark, folder, f"{more}/stream").count() == seen


def test_decoding_writes_what_it_rejects(spark, scratch):
    _responses(spark).write.parquet(os.path.join(scratch, "api_responses.parquet"))
    assert landing.decode_responses(spark, scratch, f"{scratch}/rejected").count()
    assert read_landed(spark, f"{scratch}/rejected").count() == R.rejected(_responses(spark)).count() > 0
