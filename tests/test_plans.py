"""Physical plans stay on the JVM, prune columns and avoid Cartesian products."""

import os

import pytest

from accessflow.plans import correlation, inventory, review

SPARK_ONLY = [
    correlation.correlated_persons, correlation.uncorrelated_accounts, correlation.ambiguous_matches,
    inventory.import_group_permissions, inventory.membership_report, review.permission_drift,
    review.person_access_summary, review.unknown_permission_ids, review.validate_requests,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SPARK_ONLY, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = correlation.persons_in_evaluation(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<ExternalId:string,DisplayName:string>" in plan
    assert "PrimaryContract" not in plan
