"""Properties of the repairs and checks over generated rows (values made up by Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dugout.operators.contracts import failure_counts, quarantine
from dugout.operators.repair import impute_mode
from dugout.plans.baseball import curated as C

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

dates = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 12, 31)))
calendar = st.lists(st.tuples(*([dates] * 8)), min_size=1, max_size=25)
CAL_COLS = ["pre_start", "pre_end", "season_start", "regular_start", "first_half_end", "second_half_start", "regular_end", "season_end"]


def _calendar_frame(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} date" for c in CAL_COLS))
    return df.withColumns({"off_start": F.lit(None).cast("date"), "off_end": F.date_add("season_end", 30)})


@SETTINGS
@given(rows=calendar)
def test_calendar_repairs_are_idempotent(spark, rows):
    once = C.repair_calendar(_calendar_frame(spark, rows))
    twice = C.repair_calendar(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


teams = st.lists(
    st.tuples(st.integers(1, 5), st.one_of(st.none(), st.sampled_from(["A", "B", "b", "C "]))), min_size=1, max_size=40
)


@SETTINGS
@given(rows=teams)
def test_mode_imputation_only_fills_nulls(spark, rows):
    df = spark.createDataFrame([(i, t, loc) for i, (t, loc) in enumerate(rows)], "row bigint, team bigint, loc string")
    out = {r["row"]: r["loc"] for r in impute_mode(df, "team", "loc").collect()}
    for i, (team, loc) in enumerate(rows):
        if loc is not None:
            assert out[i] == loc
        elif any(l is not None for t, l in rows if t == team):
            assert out[i] is not None


sports = st.lists(
    st.tuples(
        st.integers(-1, 4),
        st.sampled_from(["abc", "ab", "abcd", "ñüé", None]),
        st.sampled_from(["One", "Two", None]),
        st.sampled_from(["/api/v1/sports/1", "/api/v1/", "x/api/v2.1/a", None]),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=sports)
def test_quarantine_partitions_rows_and_ignores_layout(spark, rows):
    df = spark.createDataFrame(
        [(i, code, name, name, i % 3, link) for (i, code, name, link) in rows],
        "sport_id bigint, sport_code string, sport_name string, sport_abbr string, sort_order bigint, sport_link string",
    )
    kept, rejected = quarantine(df, C.SPORTS)
    assert kept.count() + rejected.count() == len(rows)
    one = {r["rule"]: r["failing_rows"] for r in failure_counts(df.repartition(1), C.SPORTS).collect()}
    many = {r["rule"]: r["failing_rows"] for r in failure_counts(df.repartition(7).orderBy(F.rand(3)), C.SPORTS).collect()}
    assert one == many
    per_rule = {}
    for r in rejected.collect():
        for rule in r["failed_rules"]:
            per_rule[rule] = per_rule.get(rule, 0) + 1
    assert per_rule == {k: v for k, v in one.items() if v}
