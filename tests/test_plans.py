"""Physical plans of the batch jobs: built-in expressions only, partitioned work, pruned scans."""

from __future__ import annotations

import pytest

from quotelake.plans import dashboards, history, ingest

BATCH_JOBS = {n: getattr(m, n) for m in (history, dashboards, ingest) for n in dir(m)
              if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
              and n not in {"midpoint_of_first_writes"}}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_has_no_python_and_no_single_partition_step(spark, data_dir, name):
    plan = _plan(BATCH_JOBS[name](spark, str(data_dir / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python: {node}"
    assert "SinglePartition" not in plan.replace("Exchange SinglePartition, ENSURE_REQUIREMENTS", ""), name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_history_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(dashboards.stock_kpi(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(c), IsNotNull(fetched_at)" in plan
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line)
    assert "h:" not in scan and "pc:" not in scan


def test_dedup_is_a_partial_hash_aggregate(spark, data_dir):
    plan = _plan(history.silver_stocks(spark, str(data_dir / "sf0.001")))
    assert "partial_min_by" in plan and "HashAggregate" in plan
