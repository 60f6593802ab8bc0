"""Flattening nested records and appending drifting frames (rows made up for the tests)."""

import pytest

from dugout.sources.extract import SchemaConflict, flatten_struct, union_drifting


def test_flatten_struct_walks_nested_objects(spark):
    df = spark.createDataFrame(
        [(1, (10, "L", (3,)), [1, 2]), (2, None, None)],
        "id bigint, league struct<id: bigint, name: string, sport: struct<id: bigint>>, tags array<int>",
    )
    flat = flatten_struct(df)
    assert flat.columns == ["id", "league_id", "league_name", "league_sport_id", "tags"]
    assert [tuple(r) for r in flat.orderBy("id").collect()] == [(1, 10, "L", 3, [1, 2]), (2, None, None, None, None)]


def test_union_drifting_fills_missing_columns_and_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, name string")
    b = spark.createDataFrame([(2, True)], "id bigint, active boolean")
    out = union_drifting([a, b])
    assert out.columns == ["id", "name", "active"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None), (1, "x", None), (2, None, True)]


def test_union_drifting_refuses_type_conflicts(spark):
    a = spark.createDataFrame([("2026",)], "season string")
    b = spark.createDataFrame([(2026,)], "season bigint")
    with pytest.raises(SchemaConflict):
        union_drifting([a, b])
