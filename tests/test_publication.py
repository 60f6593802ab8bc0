"""Tables published together, late leagues, and profiles kept by season.  All rows are made up for the tests."""

import collections

import pytest
from pyspark.sql import functions as F

from dugout.operators import profile as operators
from dugout.plans.baseball import curate, profiles, publish
from dugout.sources import publication as files


def test_readers_move_to_all_new_tables_at_once(spark, scratch):
    first = {name: [files.write_part(spark.range(n), scratch, name)] for name, n in (("a", 2), ("b", 3))}
    files.publish(spark, scratch, first)
    second = {"a": [*first["a"], files.write_part(spark.range(1), scratch, "a")], "b": first["b"]}
    assert files.published(spark, scratch) == first  # parts alone change nothing
    files.publish(spark, scratch, second)
    assert {name: files.read_parts(spark, scratch, parts, "id long").count() for name, parts in files.published(spark, scratch).items()} == {"a": 3, "b": 3}


def test_a_season_of_a_published_table_opens_only_its_files(spark, scratch):
    rows = spark.range(60).select("id", (2000 + F.col("id") % 3).alias("season"))
    place = files.write_part(rows, scratch, "yearly", ("season",))
    some = files.read_parts(spark, scratch, [place], "id long, season long").where("season = 2001")
    assert some.count() == 20 and {path.split("season=")[1][:4] for path in some.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == {"2001"}


@pytest.fixture()
def raw(spark, sf001):
    """The raw tables with two more active leagues, each holding the link of an earlier one with many team seasons."""
    tables = curate.load_raw(spark, sf001)
    leagues = tables["raw_leagues"]
    members = tables["raw_teams"].groupBy(F.col("league_id").alias("id")).count()
    early = leagues.where("NOT coalesce(active, false)").join(members, "id").orderBy(F.desc("count"), "id").limit(2).select(*leagues.columns)
    taken = early.withColumns({"id": F.col("id") + 900_000, "active": F.lit(True)})
    tables["raw_leagues"] = leagues.unionByName(taken).checkpoint()
    # Divisions without a name are called after their league, so late leagues rename them.
    tables["raw_divisions"] = tables["raw_divisions"].withColumn("name", F.when(F.col("id") % 3 > 0, F.col("name"))).withColumn("link", F.concat("link", F.col("id").cast("string")))
    return tables


def counted(df, columns):
    return collections.Counter(map(str, df.select(*columns).collect()))


def test_adding_leagues_gives_what_full_curation_gives(spark, raw, scratch):
    early = raw["raw_leagues"].where("NOT coalesce(active, false)")
    publish.publish_curated({**raw, "raw_leagues": early}, scratch)
    before = publish.read_published(spark, scratch)
    moves = {row["table_name"]: row for row in publish.add_leagues(scratch, raw).collect()}
    after = publish.read_published(spark, scratch)
    kept, rejected = curate.curated_parts(raw)
    for name in curate.CURATED_ORDER:
        columns = after[name].columns
        assert counted(after[name], columns) == counted(kept[name], columns), name
        assert counted(after[f"{name}_rejected"], [*columns, "failed_rules"]) == counted(rejected[name], [*columns, "failed_rules"]), name
        row, new = moves[name], after[name].count() - before[name].count()
        assert row["rejected_rows"] == rejected[name].count()
        assert row["readmitted_rows"] - row["withdrawn_rows"] == new or name == "leagues"
    assert moves["leagues"]["withdrawn_rows"] and moves["team_seasons"]["withdrawn_rows"] and moves["team_seasons"]["readmitted_rows"]


def test_profile_of_parts_adds_up_and_holds_its_bounds(spark):
    # 1% 'often', 0.4% 'seldom', a tenth null, some blank text, the rest all different.
    value = F.expr("CASE WHEN id % 10 = 0 THEN NULL WHEN id % 1000 < 10 THEN 'often' WHEN id % 1000 < 13 THEN 'seldom' WHEN id % 1000 < 40 THEN '' ELSE concat('v', id) END")
    rows = spark.range(60_000).select((F.col("id") % 7).alias("part"), value.alias("a.value"))
    whole = operators.merge(operators.sketch_columns(rows, ["a.value"], "part"), "column_name")
    got = operators.profile(whole, "column_name").first()
    exact = rows.select(F.count(F.lit(1)), F.count("`a.value`"), F.countDistinct("`a.value`")).first()
    assert (got["row_count"], got["row_count"] - got["null_count"]) == exact[:2]
    assert abs(got["distinct_values"] - exact[2]) <= 0.05 * exact[2] and got["frequent_values"] == ["", "often"]
    none = operators.profile(operators.sketch_columns(rows.where("part > 9"), ["a.value"]), "column_name").first()
    assert tuple(none) == ("a.value", 0, 0, 0.0, [])


def test_a_new_season_is_profiled_from_its_own_rows(spark, scratch):
    def seasons(*rows):
        return {"raw_divisions": spark.createDataFrame(rows, "season string, name string")}

    old = [("2019", "x"), ("2020", "x"), ("2020", None), ("soon", "z")]
    assert profiles.add_seasons(scratch, seasons(*old)) == [("raw_divisions", 2019), ("raw_divisions", 2020)]
    # Rows of seasons that are known are not read again, so the altered one shows nowhere.
    assert profiles.add_seasons(scratch, seasons(("2019", "altered"), *old[1:], ("2021", "y"))) == [("raw_divisions", 2021)]
    got = {r["season"]: r for r in profiles.column_profiles(profiles.read_current(spark, scratch)).where("column_name = 'name'").collect()}
    assert {k: (r["row_count"], r["null_count"], r["frequent_values"]) for k, r in got.items()} == {
        None: (5, 1, ["x", "y", "z"]), 2019: (1, 0, ["x"]), 2020: (2, 1, ["x"]), 2021: (1, 0, ["y"]),
    }
