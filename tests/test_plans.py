"""Physical plan checks: pushdown, pruning, no Python in the hot path, no cartesian products."""

import pytest
from dugout.plans.baseball import curate, landing, raw, teams


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_pushes_scope_to_the_scan(spark, sf001):
    df = raw.extract_teams(landing.responses(spark, sf001), years=range(1990, 2000))
    plan = _plan(df)
    assert "PushedFilters" in plan and "season" in plan.split("PushedFilters")[1][:400]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoped_read_prunes_and_filters(spark, sf001):
    plan = _plan(teams.scoped(teams.teams(spark, sf001, ["id", "season"]), 1990, 1999))
    assert "GreaterThanOrEqual(season,1990)" in plan
    assert "ReadSchema: struct<id:bigint,season:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        teams.team_history_intervals,
        teams.affiliate_counts_by_parent,
        curate.sports_without_seasons,
    ],
)
def test_no_cartesian_product_or_row_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_strict_jobs_fail_on_dirty_snapshots(spark, sf001):
    from dugout.operators.contracts import ContractViolation

    with pytest.raises(ContractViolation) as err:
        curate.curate_team_seasons(spark, sf001)
    assert err.value.counts.get("primary_key", 0) > 0


def test_winning_responses_do_not_shuffle_bodies(spark, sf001):
    df = raw.extract_teams(landing.responses(spark, sf001))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "LeftAnti" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" not in plan
