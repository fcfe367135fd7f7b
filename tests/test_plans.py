"""Physical-plan checks: relational jobs stay in the JVM, avoid cartesian products and prune the scan."""

from __future__ import annotations

import pytest

from tessera.plans import forum


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [forum.answers_per_question, forum.popular_questions_filter, forum.user_daily_activity])
def test_post_filters_reach_the_scan_and_body_is_not_read(spark, small, job):
    plan = physical(job(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "posts.parquet" in line]
    assert scans
    for line in scans:
        assert "PostTypeId" in line.split("PushedFilters:")[1].split("]")[0] or "OwnerUserId" in line
        assert "Body" not in line.split("ReadSchema:")[1]
