"""Request-panel jobs against their equivalent SQL, plus the worked cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from lodestone.operators import panel, returns
from lodestone.plans import analysis
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (analysis.simple_returns, analysis.SIMPLE_RETURNS_SQL),
    (analysis.drop_incomplete_symbols, analysis.DROPPED_SYMBOLS_SQL),
    (analysis.cumulative_returns, analysis.CUMULATIVE_RETURNS_SQL),
    (analysis.portfolio_curve, analysis.PORTFOLIO_CURVE_SQL),
    (analysis.benchmark_curve, analysis.BENCHMARK_CURVE_SQL),
    (analysis.portfolio_benchmark_curves, analysis.CURVES_SIDE_BY_SIDE_SQL),
    (analysis.attach_benchmark, analysis.ATTACHED_BENCHMARK_SQL),
    (analysis.geometric_mean_return, analysis.GEOMETRIC_MEAN_SQL),
    (analysis.basket_returns, analysis.BASKET_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_equivalent_sql(spark, data_root, folder, job, sql):
    small_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, small_dir), duckdb_result(small_dir, sql), rel=1e-7, abs_tol=1e-9)


def _worked_closes(spark):
    """Three symbols over four dates; BBB misses a day, CCC misses the first."""
    d = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 6)]
    rows = [(1, "AAA", d[0], 100.0), (1, "AAA", d[1], 110.0), (1, "AAA", d[2], 99.0),
            (1, "AAA", d[3], 118.8), (1, "BBB", d[0], 50.0), (1, "BBB", d[2], 55.0),
            (1, "BBB", d[3], 44.0), (1, "CCC", d[1], 20.0), (1, "CCC", d[2], 22.0),
            (1, "CCC", d[3], 11.0)]
    rows = [(r, "member", s, d, c) for r, s, d, c in rows]
    return spark.createDataFrame(rows, "request_id long, role string, symbol string, date date, "
                                 "close double")


def test_worked_panel(spark):
    p = panel.returns_panel(_worked_closes(spark))
    kept = {(r["symbol"], r["date"].day): r["ret"] for r in panel.kept_returns(p).collect()}
    assert set(s for s, _ in kept) == {"AAA", "BBB"}
    assert [round(kept[("AAA", day)], 9) for day in (2, 3, 6)] == [0.1, -0.1, 0.2]
    assert [round(kept[("BBB", day)], 9) for day in (2, 3, 6)] == [0.0, 0.1, -0.2]
    assert [tuple(r) for r in panel.dropped_symbols(p).collect()] == [(1, "CCC", "late_start")]
    cum = returns.cumulative_returns(panel.kept_returns(p))
    aaa = sorted((r["date"], r["cum"]) for r in cum.collect() if r["symbol"] == "AAA")
    assert [round(v, 7) for _, v in aaa] == [0.1, -0.0001, 0.1998998]
    curve = sorted(returns.portfolio_curve(p).collect(), key=lambda r: r["date"])
    assert [round(r["portfolio"], 7) for r in curve] == [0.05, 0.04995, 0.0498499]
    geo = returns.geometric_mean_return(returns.portfolio_curve(p)).first()
    assert math.isclose(geo["value"], 0.049933261, rel_tol=1e-8)
    assert geo["label"] == "Mean returns for portfolio: 0.05%"
    hundred = returns.cumulative_returns(panel.kept_returns(p), scale=100)
    aaa = sorted((r["date"], r["cum"]) for r in hundred.collect() if r["symbol"] == "AAA")
    assert [round(v, 6) for _, v in aaa] == [10.0, -1.0, 18.8]


@pytest.mark.parametrize("levels,value,label", [
    ([4.0, -1.0, 9.0], 6.0, "Mean returns for portfolio: 6.0%"),
    ([4.0, 0.0, 9.0], 0.0, "Mean returns for portfolio: 0.0%"),
    ([-1.0, -2.0], None, None),
])
def test_geometric_mean_edges(spark, levels, value, label):
    rows = [(7, dt.date(2020, 1, i + 1), v) for i, v in enumerate(levels)]
    curve = spark.createDataFrame(rows, "request_id long, date date, portfolio double")
    got = returns.geometric_mean_return(curve).first()
    assert (got["value"] is None and value is None) or math.isclose(got["value"], value)
    assert got["label"] == label


def test_attach_and_side_by_side_row_counts(spark):
    """Basket priced in months 1-3 (curve in months 2-3), benchmark in 2-4 (curve in 3-4)."""
    m = [dt.date(2020, i, 1) for i in (1, 2, 3, 4)]
    rows = [(1, "member", "AAA", m[0], 1.0), (1, "member", "AAA", m[1], 2.0),
            (1, "member", "AAA", m[2], 3.0), (1, "benchmark", "VQX", m[1], 1.0),
            (1, "benchmark", "VQX", m[2], 2.0), (1, "benchmark", "VQX", m[3], 3.0)]
    closes = spark.createDataFrame(rows, "request_id long, role string, symbol string, "
                                   "date date, close double")
    p = panel.returns_panel(closes)
    assert returns.curves_side_by_side(p).count() == 3
    assert returns.attach_benchmark(p).count() == 2


def test_zero_price_and_empty_requests(spark):
    """A zero close before the last date drops the symbol; one on the last date does not."""
    from lodestone.operators import prices
    d = [dt.date(2020, 1, i) for i in (2, 3, 6, 7)]
    rows = [(1, "member", "AAA", d[0], 1.0), (1, "member", "AAA", d[1], 0.0),
            (1, "member", "AAA", d[3], 2.0), (1, "member", "BBB", d[0], 1.0),
            (1, "member", "BBB", d[1], 1.1), (1, "member", "BBB", d[2], 1.2),
            (1, "member", "BBB", d[3], 0.0)]
    closes = spark.createDataFrame(rows, "request_id long, role string, symbol string, "
                                   "date date, close double")
    p = panel.returns_panel(closes)
    assert [tuple(r) for r in panel.dropped_symbols(p).collect()] == [(1, "AAA", "zero_price")]
    kept = {(r["symbol"], r["date"]): r["ret"] for r in panel.kept_returns(p).collect()}
    assert round(kept[("BBB", d[3])], 9) == -1.0
    # Made-up requests: an empty list, unknown and padded lower-case symbols.
    reqs = spark.createDataFrame(
        [(7, "portfolio_analysis", [], None, "1d"), (8, "portfolio_analysis", [" bbb", "NOPE"], None, "1d")],
        "request_id long, page string, symbols array<string>, benchmark string, interval string")
    bars = prices.stored_bars(spark.createDataFrame(
        [(d[0], 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "BBB", dt.datetime(2020, 2, 1)),
         (d[1], 1.0, 1.0, 1.0, 2.0, 2.0, 1.0, "BBB", dt.datetime(2020, 2, 1))],
        "date date, open double, high double, low double, close double, adjclose double, "
        "volume double, ticker string, loaded_at timestamp"))
    got = panel.kept_returns(panel.request_panel(bars, reqs, start="2020-01-01")).collect()
    assert [(r["request_id"], r["symbol"], r["ret"]) for r in got] == [(8, "BBB", 1.0)]
