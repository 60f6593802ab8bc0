"""Refreshed snapshots and revisions between fetches.  All responses are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dugout.plans.baseball import landing, raw
from dugout.sources import landing as files
from dugout.sources.revisions import revisions

SCHEMA = "response_id long, dataset string, endpoint string, season int, sport_id long, page_offset long, status int, fetched_at timestamp, body string"


def responses(spark, *found):
    """Responses from (id, season requested, day fetched, text of the records)."""
    rows = [(i, "teams", "teams", season, None, None, 200, dt.datetime(2026, 1, day), f'{{"teams": [{records}]}}') for i, season, day, records in found]
    return spark.createDataFrame(rows, SCHEMA)


def teams(spark, *rows):
    columns = [(F.col(name) if name in ("id", "season", "name") else F.lit("old" if kind == "string" else None)).cast(kind).alias(name) for name, kind in raw.TEAMS_FIELDS]
    return spark.createDataFrame(rows, "id long, season long, name string").select(*columns)


def names(table):
    return sorted((r.id, r.season, r.name, r.link) for r in table.collect())


def test_only_the_team_seasons_of_newer_responses_are_replaced(spark, scratch, monkeypatch):
    files.write_version(teams(spark, (1, 2020, "a"), (1, 2020, "a"), (1, 2021, "b"), (2, 2020, "c"), (3, 2020, "d")), scratch)
    newer = responses(
        spark,
        (10, 2020, 5, '{"id": 1, "season": 2020, "name": "late"}, {"id": "1", "season": "2020", "name": "late"}, {"id": 4, "season": 2020, "name": "new"}'),
        (11, 2020, 3, '{"id": 1, "season": 2020, "name": "early"}, {"id": 2, "season": 2020, "name": "only here"}, {"season": 2020}'),
        (12, 2020, 5, '{"id": 4, "season": 2020, "name": "same day, higher id"}'),
    )
    written = []
    monkeypatch.setattr(landing, "write_version", lambda df, to: written.append(to))
    assert landing.refresh(scratch, newer) and written == [f"{scratch}/rejected", scratch]
    assert len(names(files.read_current(spark, scratch))) == 5  # a refresh that never finished leaves the old table
    monkeypatch.undo()
    assert landing.refresh(scratch, newer)
    expected = [(1, 2020, "late", None)] * 2 + [(1, 2021, "b", "old"), (2, 2020, "only here", None), (3, 2020, "d", "old"), (4, 2020, "same day, higher id", None)]
    assert names(files.read_current(spark, scratch)) == expected
    assert [(r.response_id, r.record_index) for r in files.read_current(spark, f"{scratch}/rejected").collect()] == [(11, 2)]
    before = files.current_version(spark, scratch)
    assert not landing.refresh(scratch, newer) and files.current_version(spark, scratch) == before


def test_only_team_seasons_that_differ_are_moved(spark):
    schema = "id long, season long, name string, link string"
    landed = spark.createDataFrame([(1, 2020, "a", None), (1, 2020, "b", None), (2, 2020, "a", None), (3, 2020, "a", "a"), (3, 2020, "a", "a"), (5, 2020, "a", "b")], schema)
    rows = [(1, 2020, "b", None, 7), (1, 2020, "a", None, 7), (1, 2020, "old", None, 6), (2, 2020, None, "a", 7), (3, 2020, "a", "a", 7), (4, 2020, "a", "a", 7), (5, 2020, "a", "b", 6), (5, 2020, "b", "a", 8)]
    changed = landing.changed_team_seasons(landed, spark.createDataFrame(rows, f"{schema}, _source long"))
    assert sorted(map(tuple, changed.collect())) == [(2, 2020, 7), (3, 2020, 7), (4, 2020, 7), (5, 2020, 8)]


def test_an_unfinished_version_is_not_current(spark, scratch):
    first = files.write_version(spark.range(3), scratch)
    second = files.write_version(spark.range(4), scratch)
    os.rename(f"{second}/_SUCCESS", f"{second}/_unfinished")
    assert files.current_version(spark, scratch) == first and files.read_current(spark, scratch).count() == 3
    with pytest.raises(FileNotFoundError):
        files.read_current(spark, f"{scratch}/none")


def test_revisions_ignore_order_repeats_and_ways_to_write_numbers(spark):
    same = '{"id": 1, "season": 2020, "n": 100, "x": {"a": 1.5, "b": null}, "list": [1, {"p": 1, "q": 2}]}'
    rewritten = '{"list":[1.0,{"q":2,"p":1}],"x":{"a":15e-1},"n":1e2,"season":"2020","id":"1"}'
    found = revisions(
        responses(
            spark,
            (1, 2020, 1, f'{same}, {{"id": 2, "season": 2020, "v": "1"}}, {{"id": 3}}, {{"id": "x"}}'),
            (3, 2020, 2, f'{{"id": 2, "season": 2020, "v": 1, "w": {{"z": [2, 1]}}}}, {rewritten}, {rewritten}, {{"name": "nobody"}}'),
            (2, 2020, 2, f'{same}, {{"id": 2, "season": 2020, "v": "1", "w": {{"z": [1, 2]}}}}, {{"id": 3}}, {{"id": "x"}}'),
            (4, 2021, 1, same),
        )
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            (2, 1, "teams", 2, 2020, "changed", ["w.z"]),
            (3, 2, "teams", 2, 2020, "changed", ["v", "w.z"]),
            (3, 2, "teams", 3, None, "removed", None),
            (3, 2, "teams", None, None, "changed", ["name"]),
        ],
        key=str,
    )
