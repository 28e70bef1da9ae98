"""Jobs on holdings, the index and the symbol universe, against plain SQL and worked cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lodestone.operators import instruments, prices
from lodestone.operators import panel as panels
from lodestone.operators import allocation
from lodestone.plans import frontier, market
from lodestone.plans import instruments as instrument_jobs
from lodestone.sources.store import TableStore
from tests.oracle import assert_same_rows, duckdb_result

D = dt.date


@pytest.mark.parametrize("job, statement", [
    (market.request_price_history, market.REQUEST_HISTORY_SQL),
    (market.revised_bars, market.REVISED_BARS_SQL),
    (market.symbol_screen, market.SYMBOL_SCREEN_SQL),
    (instrument_jobs.index_performance, instrument_jobs.INDEX_PERFORMANCE_SQL),
])
def test_job_equals_sql(spark, small_dir, job, statement):
    if job is instrument_jobs.index_performance:  # member rows come from HTML, which SQL cannot read
        members = instrument_jobs.stored_index_members(spark, small_dir).select("symbol", F.to_date("_ts")).collect()
        values = ", ".join(f"('{symbol.strip().upper()}', DATE '{day}')" for symbol, day in members)
        statement = statement.format(members=f"(VALUES {values}) m(symbol, day)")
    assert_same_rows(job(spark, small_dir), duckdb_result(small_dir, statement), rel=1e-7)


def _bars(spark, series):
    rows = [(symbol, D(2020, 1, 1) + dt.timedelta(days=k), float(close))
            for symbol, closes in series.items() for k, close in enumerate(closes) if close is not None]
    return spark.createDataFrame(rows, "symbol string, date date, price_close double")


def test_screen_of_worked_series(spark):
    found = {r.symbol: r for r in prices.screen_symbols(
        _bars(spark, {"AAA": [10, 4, 12, 9], "FLAT": [5, 5, 5], "ONE": [1, 2], "NEW": [3], "F": [1, 2, 1, 2]}), "F").collect()}
    assert set(found) == {"AAA", "FLAT", "ONE", "F"}
    assert found["AAA"].max_drawdown == pytest.approx(-0.6) and found["AAA"].days == 3
    assert found["F"].beta == pytest.approx(1) and found["F"].correlation == pytest.approx(1)
    assert (found["FLAT"].annual_std_dev, found["FLAT"].sharpe_ratio, found["FLAT"].correlation) == (0, None, None)
    assert (found["ONE"].annual_std_dev, found["ONE"].beta) == (None, None)


def _positions(spark, rows):
    return spark.createDataFrame(rows, "acctId string, ticker string, baseMktValue double")


def test_backtest_weights_ignore_later_bars(spark, tiny_dir, monkeypatch):
    """Doubling every price from the day of the latest request on changes no value before it."""
    requests = market.read_landed(spark, tiny_dir, "analysis_requests").where("page = 'efficient_frontier'")
    cut = requests.agg(F.max(F.to_date("requested_at"))).first()[0]
    before = {tuple(r)[:2]: r.value for r in frontier.allocation_backtest(spark, tiny_dir).collect()}
    bars = market.stored_bars(spark, tiny_dir)
    monkeypatch.setattr(frontier, "stored_bars", lambda *_: bars.withColumn(
        "price_close", F.when(F.col("date") >= F.lit(cut), F.col("price_close") * 2).otherwise(F.col("price_close"))))
    after = {tuple(r)[:2]: r.value for r in frontier.allocation_backtest(spark, tiny_dir).collect()}
    assert before and before.keys() == after.keys()
    assert all(math.isclose(before[k], after[k], rel_tol=1e-9) for k in before if k[1] < cut)


def test_security_master_of_worked_tables(spark):
    at = dt.datetime(2020, 1, 5)
    contracts = spark.createDataFrame([("aaa", 7, "Late"), ("AAA", 3, "First"), ("CCC", 9, None)],
                                      "symbol string, conid long, name string")
    listed = spark.createDataFrame([("AAA", "dow"), ("AAA", "dow"), ("BBB", "other")], "symbol string, source string")
    members = spark.createDataFrame([("1", "AAA ", "Energy", dt.datetime(2020, 1, 1)), ("2", "BBB", None, at)],
                                    "id string, symbol string, gics_sector string, _ts timestamp")
    bars = _bars(spark, {"AAA": [1, None, 1, None, 1], "DDD": [1, 1, 1, 1]})
    found = {r.symbol: tuple(r)[1:] for r in instruments.security_master(contracts, listed, members, bars).collect()}
    assert found == {
        "AAA": ("First", [3, 7], ["dow"], "Energy", False, D(2020, 1, 1), D(2020, 1, 5), 3, 2),
        "BBB": (None, [], ["other"], None, True, None, None, 0, None),
        "CCC": (None, [9], [], None, False, None, None, 0, None),
        "DDD": (None, [], [], None, False, D(2020, 1, 1), D(2020, 1, 4), 4, 0)}


def test_broker_bars_are_whole_rows_and_load_once(spark, small_dir):
    store = TableStore.fresh(spark)
    first = instrument_jobs.load_broker_bars(spark, small_dir, store).collect()
    assert sorted(first) == sorted(instrument_jobs.load_broker_bars(spark, small_dir, store).collect())
    flat = set(instrument_jobs.flatten_broker_bars(spark, small_dir).collect())
    assert len({r.id for r in first}) == len(first) == len({r.id for r in flat}) and set(first) <= flat


def test_sector_and_index_returns_of_worked_series(spark):
    closes = spark.createDataFrame([("A", D(2020, m, 1), c) for m, c in ((1, 10.0), (2, 11.0), (3, 0.0), (4, 5.0))]
                                   + [("B", D(2020, m, 1), c) for m, c in ((1, 10.0), (2, 13.0))],
                                   "symbol string, date date, close double")
    sectors = spark.createDataFrame([("A", "Energy"), ("B", "Energy")], "symbol string, gics_sector string")
    found = {r.month.month: (r.mean_return, r.symbols) for r in instruments.sector_returns(sectors, closes).collect()}
    assert found == {2: (pytest.approx(0.2), 2), 3: (-1.0, 1)}
    members = spark.createDataFrame([("A", dt.datetime(2020, 2, 1)), ("a ", dt.datetime(2020, 1, 9)),
                                     ("B", dt.datetime(2020, 1, 9))], "symbol string, _ts timestamp")
    index = {r.month.month: tuple(r)[1:] for r in instruments.index_performance(members, closes, "B").collect()}
    assert index == {2: (2, 2, pytest.approx(0.2), pytest.approx(0.3)), 3: (1, 1, -1.0, None)}


def test_us_contracts_and_member_history_of_worked_tables(spark):
    contracts = spark.createDataFrame([(1, "A", True), (1, "A", True), (2, "B", True), (3, "A", False), (4, "A", None)],
                                      "conid long, symbol string, is_us boolean")
    assert sorted(r.conid for r in instruments.us_contract_ids(contracts).collect()) == [1, 2]
    assert [r.conid for r in instruments.us_contract_ids(contracts, [" a"]).collect()] == [1]
    bars = spark.createDataFrame([("1", D(2020, 1, 31), "A", 1.0, 2.0), ("2", D(2020, 2, 1), "B", 3.0, 4.0)],
                                 "id string, date date, symbol string, price_open double, price_close double")
    members = spark.createDataFrame([(" a",), ("",)], "symbol string")
    assert [tuple(r) for r in instruments.member_history(bars, members).collect()] == [("2020-01", "1", "A", 1.0, 2.0)]


def test_request_for_many_symbols_is_dealt_over_tasks(spark):
    """500 symbols in one request: the same panel from slices, and covariances without a row per pair and date."""
    bars = _bars(spark, {f"S{n:03}": [10 + (n * k) % 7 if (n + k) % 11 else None for k in range(40)] for n in range(500)})
    wanted = bars.select(F.lit(1).cast("long").alias("request_id"), F.lit("member").alias("role"), "symbol",
                         F.lit("1d").alias("interval")).distinct()
    whole = panels.wanted_panel(bars, wanted, symbols_per_slice=500)
    dealt = panels.wanted_panel(bars, wanted, symbols_per_slice=60)
    assert sorted(whole.collect(), key=str) == sorted(dealt.select(whole.columns).collect(), key=str)
    kept = panels.kept_returns(dealt)
    found = {(r.symbol_a, r.symbol_b): r.covariance for r in allocation.covariance_matrix(kept).collect()}
    frame = kept.toPandas().pivot(index="date", columns="symbol", values="ret").cov()
    assert len(found) == frame.size
    assert all(math.isclose(found[a, b], frame.loc[a, b], rel_tol=1e-9, abs_tol=1e-12)
               for a in frame.index[::37] for b in frame.columns)


def test_covariance_adds_up_over_blocks_of_dates(spark, monkeypatch):
    monkeypatch.setattr(allocation, "DAYS_PER_BLOCK", 3)
    kept = spark.createDataFrame([(1, s, D(2020, 1, 1) + dt.timedelta(days=k), ((k + 1) * (n + 2) % 5) / 10)
                                  for n, s in enumerate("ABC") for k in range(10)],
                                 "request_id long, symbol string, date date, ret double")
    frame = kept.toPandas().pivot(index="date", columns="symbol", values="ret").cov()
    for r in allocation.covariance_matrix(kept).collect():
        assert r.covariance == pytest.approx(frame.loc[r.symbol_a, r.symbol_b])
