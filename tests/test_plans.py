import contextlib
import io
import re

import pytest

from revlens import jobs
from revlens.operators.dedupe import latest_values
from revlens.tables import load

REPORTS = ["most_useful_reviews", "top_users_by_city", "businesses_with_photos", "top_early_tippers",
           "most_reviewed_cities"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "TakeOrderedAndProject(limit=20" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
    # Scans read only the columns a report uses (at most five); business has 13.
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert schema.count(":") <= 5, schema


def test_filters_reach_the_scan(spark, small):
    plan = _plan(jobs.most_useful_reviews(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(stars,3\.0\)", plan)


def test_group_rankings_limit_before_the_shuffle(spark, small):
    for name in ("top_reviewers_per_city", "top_businesses_by_state"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_current_values_leave_texts_behind(spark, small):
    plan = _plan(latest_values(load(spark, small).review, ["date", "stars", "useful"]))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("text" not in s for s in schemas)
