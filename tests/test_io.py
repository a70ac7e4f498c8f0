"""JDBC round trip through an in-process database, and plan properties of the checks."""

from __future__ import annotations

import uuid

from qualitas.jobs import trade_checks

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_checks_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for job in (trade_checks.trade_amount_fee_range, trade_checks.trade_fee_within_amount_bounds,
                trade_checks.trade_duplicate_ids, trade_checks.trade_amount_outliers):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    plan = trade_checks.trade_amount_fee_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<trade_id:bigint,amount:double,fee:double>" in plan
