"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

from centroidal.plans import scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_does_not_shuffle(spark, sf001):
    plan = _plan(scoring.assign_nearest_job(spark, sf001))
    assert "Exchange" not in plan and "Join" not in plan


def test_per_cluster_top_k_limits_before_the_shuffle(spark, sf001):
    for df in (scoring.top_outliers_per_cluster_job(spark, sf001), scoring.cluster_members_job(spark, sf001)):
        plan = _plan(df)
        partial = plan.find("WindowGroupLimit")
        assert partial >= 0 and "Partial" in plan
        last_exchange = plan.rfind("Exchange")
        assert plan.rfind("Partial") > last_exchange


def test_cluster_aggregates_combine_map_side(spark, sf001):
    plan = _plan(scoring.cluster_sums_job(spark, sf001))
    assert "partial_sum" in plan and plan.count("Exchange") == 1
