"""Tables with every field of the records.  All responses are made up for the tests."""

import json

from dugout.plans.baseball import landing
from dugout.sources.landing import read_landed

SCHEMA = "response_id long, dataset string, endpoint string, season int, sport_id long, page_offset long, status int, fetched_at timestamp, body string"


def responses(spark, *teams, dataset="teams"):
    rows = [(i, dataset, dataset, 2000 + i, None, None, 200, None, json.dumps({dataset: records})) for i, records in enumerate(teams)]
    return spark.createDataFrame(rows, SCHEMA)


def test_no_field_or_kind_is_lost(spark, scratch):
    early = [{"id": 1, "ID": "x", "league": {"id": 7, "tags": {}}, "odd`name": True, "mixed": 1, "share": 0.5}, 5, {}]
    late = [{"id": 2, "league": None, "deep": {"er": {"est": [1, {"a": 2}]}}, "mixed": "1", "share": 2, "never": None}] * 2
    found = {r.dataset: tuple(r)[1:] for r in landing.land_every_field(responses(spark, early, late), scratch).collect()}
    names = sorted(["id", "ID", "league", "league.id", "odd`name", "mixed", "share", "deep.er.est", "never"])
    assert found["teams"] == (5, names, 6 + 2 * 4)
    assert found["sports"] == (0, [], 0) and len(found) == 5
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        table = read_landed(spark, f"{scratch}/teams")
        assert dict(table.dtypes) == {
            "id": "bigint", "ID": "string", "league": "string", "league.id": "bigint", "odd`name": "boolean", "mixed": "variant", "share": "double", "deep.er.est": "variant", "never": "string",
        }
        assert sorted(r[0] for r in table.selectExpr("schema_of_variant(mixed)").dropna().collect()) == ["BIGINT", "STRING", "STRING"]
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
