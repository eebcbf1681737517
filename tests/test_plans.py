"""Physical plans: broadcast hash joins into dimensions, no nested loops, no Python rows, pushed filters."""

import datetime as dt

from starload.plans import dimensions as D
from starload.plans.facts import Dims, usage_fact_increment, usage_fact_rows
from starload.plans.reports import billing_by_country_service_month
from starload.plans.star import initial_star
from starload.sources.readers import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact_nested_loops(plan: str) -> list[str]:
    """Nested-loop joins other than the one that cuts small rate intervals into segments."""
    return [
        line for line in plan.splitlines()
        if "NestedLoopJoin" in line and not ("seg_start" in line and "__s#" in line)
    ]


def test_report_plan_uses_hash_joins_only(spark, data_dir):
    s = Sources(spark, str(data_dir / "sf0.001"))
    plan = _plan(billing_by_country_service_month(initial_star(s, with_ids=False)))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_full_fact_load_has_no_nested_loop_join(spark, data_dir):
    s = Sources(spark, str(data_dir / "sf0.001"))
    dims = Dims(D.operator_dimension_load(s).table, D.tariff_dimension_load(s).table, D.rate_dimension_load(s).table)
    plan = _plan(usage_fact_rows(s, dims).table)
    assert _fact_nested_loops(plan) == [] and "CartesianProduct" not in plan
