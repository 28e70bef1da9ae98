"""Properties of the jobs, and a check that Python stays out of the JVM plans."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodestone.operators import allocation, panel, prices, returns
from lodestone.plans import analysis, frontier, market

prices_strategy = st.lists(st.floats(min_value=1.0, max_value=500.0), min_size=3, max_size=12)


@settings(max_examples=5, deadline=None)
@given(closes=prices_strategy)
def test_compounding_in_true_percent_is_the_price_ratio(spark, closes):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(len(closes))]
    rows = [(1, "member", "AAA", d, c) for d, c in zip(days, closes)]
    p = panel.returns_panel(spark.createDataFrame(
        rows, "request_id long, role string, symbol string, date date, close double"))
    cum = returns.cumulative_returns(panel.kept_returns(p), scale=100).orderBy("date").collect()
    for r, c in zip(cum, closes[1:]):
        assert math.isclose(r["cum"], 100 * (c / closes[0] - 1), rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000),
       n=st.integers(min_value=3, max_value=8))
def test_quadratic_form_is_the_weighted_series_variance(spark, seed, n):
    rng = np.random.default_rng(seed)
    rets = rng.normal(0, 0.02, size=(n, 3))
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    rows = [(1, s, d, float(rets[i, j])) for i, d in enumerate(days)
            for j, s in enumerate(["A", "B", "C"])]
    kept = spark.createDataFrame(rows, "request_id long, symbol string, date date, ret double")
    reqs = spark.createDataFrame([(1, seed, 5, 0.0)], "request_id long, seed long, "
                                 "num_portfolios long, risk_free_rate double")
    scored = allocation.scored_candidates(allocation.moments(kept, reqs)).collect()
    for r in scored:
        w = np.array(r["weights"])
        series = rets @ w
        assert math.isclose(r["portfolio_std_dev"] ** 2, 252 * series.var(ddof=1), rel_tol=1e-9)
        assert math.isclose(sum(r["weights"]), 1.0, rel_tol=1e-12)


def test_results_do_not_depend_on_input_order_or_partitioning(spark, tiny_dir):
    vendor = market.vendor_bars(spark, tiny_dir)
    shuffled = vendor.orderBy(F.xxhash64("ticker", "date", "loaded_at", "close")).repartition(7)
    a, b = prices.stored_bars(vendor), prices.stored_bars(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loading_twice_equals_loading_once(spark, tiny_dir):
    from lodestone.sources.store import TableStore
    store = TableStore.fresh(spark, "twice")
    once = market.load_price_bars(spark, tiny_dir, store)
    rows = once.count()
    again = market.load_price_bars(spark, tiny_dir, store)
    assert again.count() == rows


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python(spark, tiny_dir):
    jobs = [market.load_price_bars, market.resample_bars, analysis.simple_returns,
            analysis.portfolio_benchmark_curves, frontier.efficient_frontier,
            frontier.efficient_frontier_report, frontier.historical_scenario_values]
    for job in jobs:
        plan = _plan(job(spark, tiny_dir))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_frontier_moments_are_read_from_the_checkpoint(spark, tiny_dir):
    inputs = frontier.FrontierInputs(spark, tiny_dir)
    plan = _plan(inputs.moments)
    assert "vendor_bars" not in plan and "Window" not in plan
    assert inputs.moments is inputs.moments
