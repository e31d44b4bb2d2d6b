"""Every job that has reference SQL returns exactly the rows of that SQL (sf0.01,
in a session whose time zone is not UTC)."""

import pytest

from compare import assert_same_rows
from starhouse.catalog import JOBS
from starhouse.plans import sql


# The one job that runs a Python (numpy) step by design: the blocked co-occurrence product.
PYTHON_STEPS = {"artist_listener_overlap"}


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    if name not in PYTHON_STEPS:
        assert "Python" not in plan and "ArrowEval" not in plan
    assert_same_rows(df, sf001, sql.load(name))
