"""Physical plans: no Cartesian product, no nested-loop join, no Python evaluation."""

import inspect

import pytest

from skewer.plans import customer_reports, ingest_jobs, skew_jobs, spatial_jobs
from tests.conftest import sf_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF",
             "FlatMapGroupsInPandas", "MapInPandas")


def _queries():
    found = []
    for module in (customer_reports, skew_jobs, spatial_jobs, ingest_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and name != "skew_join_benchmark":
                found.append((module.__name__.rsplit(".", 1)[1], name, fn))
    return found


@pytest.mark.parametrize("module,name,fn", _queries(), ids=[f"{m}.{n}" for m, n, _ in _queries()])
def test_plan_has_no_forbidden_operator(spark, module, name, fn):
    df = fn(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_filters_and_columns_reach_the_scan(spark):
    df = customer_reports.basket_size_stats(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trans_total), GreaterThanOrEqual(trans_total,200.0)]" in plan
    assert "ReadSchema: struct<trans_id:bigint,trans_total:double,num_items:int>" in plan
