"""Physical plans: no Python evaluation, scans read only needed columns, day filters prune."""

import pytest
from helpers import rows

from strata.plans import cleansed, history, integrated, marts, reports, steps
from strata.plans.sources import wide

JOBS = [
    integrated.member_wide_zero_filled,
    integrated.lifetime_payment,
    marts.member_count_report,
    marts.top_payers_detail,
    reports.daily_website_revenue,
    reports.tier_revenue,
    reports.unresolved_dimension_ids,
    history.vip_level_changes,
    cleansed.log_quality_report,
    steps.rank_payers,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_raw_scans_skip_unused_columns(spark, small_dir):
    plan = _plan(reports.daily_website_revenue(spark, small_dir))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("landed_at" not in s and "line:string" in s for s in schemas)


def test_day_filter_reaches_the_raw_scan(spark, small_dir):
    plan = _plan(history.daily_payment_increment(spark, small_dir))
    assert "PushedFilters: [IsNotNull(log_day), EqualTo(log_day,20261121)]" in plan


def test_member_keyed_joins_are_not_broadcast(spark, small_dir):
    plan = _plan(wide(spark, small_dir))
    assert plan.count("SortMergeJoin") == 2


@pytest.mark.parametrize("zero_filled", [False, True])
def test_colocated_members_join_without_a_shuffle(spark, odd_dir, zero_filled):
    found = integrated.member_wide_colocated(spark, odd_dir, zero_filled, buckets=5)
    plan = _plan(found)
    assert plan.count("SortMergeJoin") == 2 and "hashpartitioning(uid" not in plan
    below = plan[plan.index("SortMergeJoin") :].split("BroadcastExchange")[0]
    assert "Exchange" not in below
    assert found.count() > 0 and rows(found) == rows(wide(spark, odd_dir, zero_filled))
