"""Physical plans: pruned scans, pushed filters, no cartesian products, no Python in the rules."""

import os

from cardwatch.plans import jobs
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fraud_rules_stay_in_the_jvm_and_prune_the_fact(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for job in (jobs.account_hits, jobs.passport_hits, jobs.orphan_account_hits):
        plan = _plan(job(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        fact = [line for line in plan.splitlines() if "transaction_feed" in line and "FileScan" in line]
        assert fact and all("oper_type" not in line for line in fact)


def test_dimension_filters_reach_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.expired_accounts(spark, folder))
    scan = [line for line in plan.splitlines() if "bank_accounts" in line and "FileScan" in line]
    assert scan and "PushedFilters: [IsNotNull(valid_to), LessThan(valid_to," in scan[0]
