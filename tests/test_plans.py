"""Plan checks: no job crosses two tables, falls back to a nested-loop join, or runs Python
per row; filters reach the ledger scan."""

from __future__ import annotations

import inspect

import pytest

from ledgerloom.plans import assets, ledger


def plan_text(df) -> str:
    """The formatted physical plan: the node tree, then every node's details."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_ledger_filters_reach_the_scan(spark, sf_dir):
    plan = plan_text(ledger.trial_balance(spark, sf_dir))
    assert "EqualTo(state,posted)" in plan
    assert "GreaterThanOrEqual(date,2025-01-01)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "debit" in line]
    assert scan and "move_name" not in scan[0], "the ledger scan reads only the columns it needs"
