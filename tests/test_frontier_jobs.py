"""Frontier jobs against brute-force equivalent SQL, worked cases and properties."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestone.functions import unit_uniform
from lodestone.functions.draws import uniform_rows, unit_uniforms
from lodestone.operators import allocation
from lodestone.operators import panel as panels
from lodestone.plans import frontier
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (frontier.mean_returns, frontier.MEAN_RETURNS_SQL),
    (frontier.covariance_matrix, frontier.COVARIANCE_SQL),
    (frontier.candidate_weights, frontier.CANDIDATE_WEIGHTS_SQL),
    (frontier.portfolio_performance, frontier.PORTFOLIO_PERFORMANCE_SQL),
    (frontier.efficient_frontier, frontier.SCORED_SQL),
    (frontier.max_sharpe_portfolio, frontier.BEST_SHARPE_SQL),
    (frontier.frontier_extremes, frontier.EXTREMES_SQL),
    (frontier.optimal_allocation, frontier.OPTIMAL_ALLOCATION_SQL),
    (frontier.optimal_metrics, frontier.OPTIMAL_METRICS_SQL),
    (frontier.efficient_frontier_report, frontier.FRONTIER_REPORT_SQL),
    (frontier.historical_scenario_values, frontier.HISTORICAL_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_equivalent_sql(spark, data_root, folder, job, sql):
    small_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, small_dir), duckdb_result(small_dir, sql), rel=1e-7, abs_tol=1e-10)


def test_unit_uniform_known_value(spark):
    got = spark.range(1).select(unit_uniform(F.lit("42|0|AAA")).alias("u")).first()["u"]
    assert got == 0.7916042033266973


def _worked_kept(spark):
    rows = [(1, "AAA", dt.date(2020, 1, 2), 0.1), (1, "AAA", dt.date(2020, 1, 3), -0.1),
            (1, "AAA", dt.date(2020, 1, 6), 0.2), (1, "BBB", dt.date(2020, 1, 2), 0.0),
            (1, "BBB", dt.date(2020, 1, 3), 0.1), (1, "BBB", dt.date(2020, 1, 6), -0.2)]
    return spark.createDataFrame(rows, "request_id long, symbol string, date date, ret double")


def _requests(spark, n=3):
    return spark.createDataFrame([(1, 42, n, 0.018)],
                                 "request_id long, seed long, num_portfolios long, "
                                 "risk_free_rate double")


def test_worked_moments(spark):
    kept = _worked_kept(spark)
    mu = {r["symbol"]: r["mean_return"] for r in allocation.mean_returns(kept).collect()}
    assert math.isclose(mu["AAA"], 0.0666667, rel_tol=1e-5)
    assert math.isclose(mu["BBB"], -0.0333333, rel_tol=1e-5)
    cov = {(r["symbol_a"], r["symbol_b"]): r["covariance"]
           for r in allocation.covariance_matrix(kept).collect()}
    assert math.isclose(cov[("AAA", "AAA")], 0.0233333, rel_tol=1e-5)
    assert math.isclose(cov[("AAA", "BBB")], -0.0216667, rel_tol=1e-5)
    assert cov[("AAA", "BBB")] == cov[("BBB", "AAA")]


def test_worked_equal_weight_score(spark):
    m = allocation.moments(_worked_kept(spark), _requests(spark))
    fixed = m.withColumn("weights", F.array(F.lit(0.5), F.lit(0.5)))
    ret = F.lit(252.0) * F.aggregate(F.zip_with("weights", "mu", lambda a, b: a * b),
                                     F.lit(0.0), lambda acc, v: acc + v)
    got = fixed.select(ret.alias("r")).first()["r"]
    assert math.isclose(got, 4.2, rel_tol=1e-6)


def test_weights_sum_to_one_and_ignore_partitioning(spark):
    m = allocation.moments(_worked_kept(spark), _requests(spark, n=50))
    one = allocation.scored_candidates(m, chunk=7)
    other = allocation.scored_candidates(m.repartition(3), chunk=50)
    sums = one.select(F.aggregate("weights", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0) for r in sums)
    cols = ["portfolio_id", "portfolio_return", "portfolio_std_dev"]
    assert one.select(*cols).exceptAll(other.select(*cols)).count() == 0
    assert one.count() == 50


def test_best_sharpe_tie_goes_to_lowest_id(spark):
    rows = [(1, 5, 1.0, 1.0, 2.0), (1, 3, 1.0, 1.0, 2.0), (1, 9, 1.0, 1.0, None)]
    scored = spark.createDataFrame(rows, "request_id long, portfolio_id long, portfolio_return "
                                   "double, portfolio_std_dev double, sharpe_ratio double")
    assert allocation.best_sharpe(scored).first()["portfolio_id"] == 3


def test_allocation_rounds_in_doubles(spark):
    w = spark.createDataFrame([(1, 0, ["A", "B"], [0.125, 0.575])],
                              "request_id long, portfolio_id long, symbols array<string>, "
                              "weights array<double>")
    got = {r["asset"]: r["allocation"] for r in allocation.allocation_table(w).collect()}
    assert got == {"A": 12.0, "B": 57.0}


def test_single_observation_covariance_is_null(spark):
    kept = spark.createDataFrame([(1, "A", dt.date(2020, 1, 2), 0.1), (1, "B", dt.date(2020, 1, 2), 0.2)],
                                 "request_id long, symbol string, date date, ret double")
    got = allocation.covariance_matrix(kept).collect()
    assert len(got) == 4 and all(r["covariance"] is None for r in got)


@pytest.mark.parametrize("before,after", [("42|", "|AAA"), ("7|", "|ÅB.LN|1"), ("1|", "|" + "LONG" * 14), ("", "")])
def test_array_draws_equal_column_draws(spark, before, after):
    middle = np.arange(0, 1200, 97).astype("S")
    texts = [(before + m.decode() + after,) for m in middle]
    expected = [r["u"] for r in spark.createDataFrame(texts, "t string").select(unit_uniform("t").alias("u")).collect()]
    assert unit_uniforms(before, middle, after).tolist() == expected


def test_rows_of_draws_equal_single_draws():
    middle = np.array([b"0|1", b"7|12", b"399|100", b"", b"12|3"])
    afters = ["|AAA|1", "|ÅB.LN|2", "", "|" + "LONG" * 14]
    for before in ("313355763|", "", "B" * 80):
        expected = [[(int(hashlib.md5(before.encode() + m + a.encode()).hexdigest()[:13], 16) + 0.5) / 2**52 for m in middle]
                    for a in afters]
        assert uniform_rows(before, middle, afters).tolist() == expected


def test_all_weights_are_drawn_in_arrays(spark):
    m = allocation.moments(_worked_kept(spark), _requests(spark, n=20_000)).cache()
    drawn = allocation.weighted_candidates(m)
    expected = allocation.with_candidate_weights(allocation.candidates(m)).select(*drawn.columns)
    assert drawn.count() == 20_000 and drawn.exceptAll(expected).isEmpty()


def test_leading_candidates_hold_the_best_of_the_whole_cloud(spark):
    m = allocation.moments(_worked_kept(spark), _requests(spark, n=40_000)).cache()
    leading = allocation.leading_candidates(m)
    assert leading.count() == 3  # one per chunk
    assert allocation.best_sharpe(leading).collect() == allocation.best_sharpe(allocation.scored_candidates(m)).collect()


def test_panel_tasks_grow_with_the_series(spark):
    wanted = spark.range(3000).select(F.col("id").alias("request_id"), F.lit(panels.MEMBER).alias("role"),
                                      F.lit("A").alias("symbol"), F.lit("1d").alias("interval"))
    bars = spark.createDataFrame([("A", dt.date(2020, 1, d), 10.0 + d) for d in (2, 3)],
                                 "symbol string, date date, price_close double")
    panel = panels.wanted_panel(bars, wanted)
    assert panel.rdd.getNumPartitions() >= 3000 / panels.SERIES_PER_TASK
    assert panels.kept_returns(panel).count() == 3000


def test_panel_shuffle_has_one_row_for_each_series(spark):
    days = [dt.date(2020, 1, 30), dt.date(2020, 1, 31), dt.date(2020, 2, 3), dt.date(2020, 2, 28)]
    bars = spark.createDataFrame([(s, d, 10.0 + n) for s in ("A", "B") for n, d in enumerate(days)] + [("A", dt.date(2017, 1, 2), 1.0)],
                                 "symbol string, date date, price_close double")
    wanted = spark.createDataFrame([(1, "A", "1d", dt.date(2020, 2, 3)), (2, "A", "1mo", dt.date(2020, 2, 28)), (None, "A", "1d", days[1]),
                                    (3, "B", "1wk", dt.date(2021, 1, 1)), (4, None, "1d", dt.date(2021, 1, 1))],
                                   "request_id long, symbol string, interval string, before date").withColumn("role", F.lit(panels.MEMBER))
    series = panels.request_series(bars, wanted, partitions=3)
    plan = series._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("RepartitionByExpression")  # dates become rows after the shuffle
    assert sorted((r.request_id or 0, r.date, r.close) for r in series.collect()) == [
        (0, days[0], 10.0), (1, days[0], 10.0), (1, days[1], 11.0), (2, dt.date(2020, 1, 1), 11.0), (2, dt.date(2020, 2, 1), 12.0)]


def test_daily_panel_does_not_pick_a_bar_for_each_month(spark):
    bars = spark.createDataFrame([("A", dt.date(2020, 1, d), 10.0 + d) for d in (2, 3)], "symbol string, date date, price_close double")

    def plan(*intervals):
        wanted = spark.createDataFrame([(n, panels.MEMBER, "A", i) for n, i in enumerate(intervals)],
                                       "request_id long, role string, symbol string, interval string")
        panel = panels.wanted_panel(bars, wanted)
        return panel.count(), panel._jdf.queryExecution().optimizedPlan().toString().count("WindowGroupLimit")

    assert plan("1d", None) == (2, 0)
    assert plan("1d", "1mo") == (3, 1)


def test_panel_judges_symbols_with_missing_and_zero_closes(spark):
    days = [dt.date(2020, 1, d) for d in (2, 3, 6, 7)]
    series = {"whole": [1.0, 2.0, 3.0, 4.0], "gap": [1.0, "-", "-", 2.0], "late": ["-", 1.0, 2.0, 3.0], "later": ["-", "-", "-", 0.0],
              "null first": [None, 1.0, 2.0, 3.0], "null after": [1.0, None, 2.0, 3.0], "null last": [1.0, 2.0, 3.0, None],
              "zero": [1.0, 0.0, 2.0, 3.0], "zero last": [1.0, 2.0, 3.0, 0.0], "zero held": [1.0, 2.0, 0.0, "-"], "nan": [1.0, float("nan"), 2.0, 3.0]}
    closes = spark.createDataFrame([(None, panels.MEMBER, s, d, c) for s, cs in series.items() for d, c in zip(days, cs) if c != "-"],
                                   "request_id long, role string, symbol string, date date, close double")
    panel = panels.returns_panel(closes)
    assert panel.count() == len(series) * len(days)
    assert {(r.symbol, r.reason) for r in panels.dropped_symbols(panel).collect()} == {
        ("late", "late_start"), ("later", "late_start"), ("null first", "late_start"),
        ("null after", "zero_price"), ("null last", "zero_price"), ("zero", "zero_price"), ("zero held", "zero_price")}


def test_moments_add_up_over_blocks_without_a_window_over_the_returns(spark, monkeypatch):
    monkeypatch.setattr(allocation, "DAYS_PER_BLOCK", 4)
    kept = spark.createDataFrame([(None, s, dt.date(2020, 1, 1 + k), ret) for k in range(11)
                                  for s, ret in (("A", k * k / 100), ("B", (k % 3) / 10), ("still", 0.0))],
                                 "request_id long, symbol string, date date, ret double")
    found = allocation.co_moments(kept)
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    rows = {r.symbol: r for r in found.collect()}
    frame = kept.toPandas().pivot(index="date", columns="symbol", values="ret")
    for s in frame:
        assert rows[s].mean == pytest.approx(frame[s].mean())
        assert rows[s].covariances == pytest.approx(list(frame.cov()[s]))
    assert rows["still"].covariances == [0.0, 0.0, 0.0]
    single = allocation.co_moments(kept.where("date = '2020-01-02'")).collect()
    assert all(r.covariances == [None] * 3 for r in single)


def test_candidate_tasks_grow_with_the_candidates(spark):
    m = allocation.moments(_worked_kept(spark), _requests(spark, n=30 * allocation.CANDIDATES_PER_TASK))
    assert allocation.candidates(m).rdd.getNumPartitions() >= 30


@pytest.mark.parametrize("dates", [1, 3])
def test_cloud_has_the_figures_of_scored_candidates(spark, dates):
    kept = _worked_kept(spark).where(F.dayofmonth("date") < (3 if dates == 1 else 9))
    still = kept.select(F.lit(2).cast("long").alias("request_id"), "symbol", "date", F.lit(0.0).alias("ret"))  # no volatility
    requests = _requests(spark, n=20_000)
    requests = requests.union(requests.select(F.lit(2).cast("long"), "seed", F.lit(5).cast("long"), "risk_free_rate"))
    m = allocation.moments(kept.union(still), requests).cache()
    cloud = allocation.candidate_cloud(m)
    assert cloud.count() == 20_005
    assert cloud.exceptAll(allocation.scored_candidates(m).select(cloud.columns)).isEmpty()
