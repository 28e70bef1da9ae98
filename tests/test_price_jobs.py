"""Price-bar jobs against their equivalent SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestone.operators import prices
from lodestone.plans import market
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (market.load_price_bars, market.STORED_BARS_SQL),
    (market.scan_table, market.STORED_BARS_SQL),
    (market.price_load_restart, market.STORED_BARS_SQL),
    (market.bar_rejects, market.BAR_REJECTS_SQL),
    (market.bar_reject_summary, market.REJECT_SUMMARY_SQL),
    (market.normalize_bars, market.NORMALIZED_BARS_SQL),
    (market.dedup_keep_first, market.FIRST_DELIVERY_SQL),
    (market.close_prices, market.DAILY_CLOSES_SQL),
    (market.resample_bars, market.MONTHLY_BARS_SQL),
    (market.monthly_close_pivot, market.MONTHLY_MEAN_CLOSE_SQL),
    (market.monthly_history, market.MONTHLY_HISTORY_SQL),
    (market.cross_section_mean, market.CROSS_SECTION_MEAN_SQL),
    (market.percent_returns, market.PERCENT_RETURNS_SQL),
    (market.price_history_window, market.PRICE_WINDOW_SQL),
    (market.distinct_symbols, market.DISTINCT_SYMBOLS_SQL),
    (market.missing_symbol_report, market.MISSING_SYMBOLS_SQL),
    (market.load_symbol_lists, market.SYMBOL_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_equivalent_sql(spark, data_root, folder, job, sql):
    small_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, small_dir), duckdb_result(small_dir, sql))


@pytest.mark.parametrize("cut", ["2000-01-01 00:00:00", "2020-06-01 00:00:00", "2030-01-01 00:00:00"])
def test_restarted_load_equals_one_load(spark, tiny_dir, cut):
    restarted = market.price_load_restart(spark, tiny_dir, cut=cut)
    once = market.load_price_bars(spark, tiny_dir)
    assert restarted.count() == restarted.select("id").distinct().count()
    assert restarted.exceptAll(once).count() == 0 and once.exceptAll(restarted).count() == 0


def test_rerunning_a_load_adds_nothing(spark, tiny_dir):
    from lodestone.sources.store import TableStore
    store = TableStore.fresh(spark, "rerun")
    vendor = market.vendor_bars(spark, tiny_dir)
    market.load_price_bars_into(store, vendor)
    first = store.read(market.PRICE_TABLE).count()
    market.load_price_bars_into(store, vendor)
    assert store.read(market.PRICE_TABLE).count() == first


def _bars(spark, rows):
    schema = ("date date, open double, high double, low double, close double, adjclose double, "
              "volume double, ticker string, loaded_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_earliest_delivery_and_tie_rule(spark):
    d = dt.date(2020, 1, 1)
    t0, t1 = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3)
    rows = [
        (d, 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, " aaa", t1),
        (d, 1.0, 2.0, 0.5, 1.5, 1.3, 10.0, "AAA", t0),
        (d, 1.0, 2.0, 0.5, 1.5, 1.2, 10.0, "AAA", t0),
        (d, 1.0, 2.0, 0.5, float("nan"), 1.0, 10.0, "AAA", dt.datetime(2019, 1, 1)),
        (d, 0.0, 2.0, 0.5, 1.5, 1.2, 10.0, "BBB", t0),
        (d, 1.0, 2.0, 0.5, 1.5, 1.2, 10.0, "   ", t0),
    ]
    got = {r["symbol"]: r for r in prices.stored_bars(_bars(spark, rows)).collect()}
    assert got["AAA"]["price_adjclose"] == 1.2 and got["AAA"]["_ts"] == t0
    assert got["BBB"]["price_open"] == 0.0
    assert got["AAA"]["id"] == "46d24e597fcf8b08dfdbeed635ac9137"
    reasons = sorted(r["reason"] for r in prices.bar_rejects(_bars(spark, rows)).collect())
    assert reasons == ["blank_symbol", "missing_value"]


def test_resample_close_differs_from_mean_close(spark):
    rows = [(dt.date(2020, 1, 2), 1.0, 1.0, 1.0, 10.0, 10.0, 1.0, "AAA", dt.datetime(2020, 2, 1)),
            (dt.date(2020, 1, 3), 1.0, 1.0, 1.0, 20.0, 20.0, 1.0, "AAA", dt.datetime(2020, 2, 1))]
    bars = prices.stored_bars(_bars(spark, rows))
    assert prices.resample_monthly(bars).first()["close"] == 20.0
    assert prices.monthly_mean_close(bars).first()["mean_close"] == 15.0


def test_close_prices_rejects_unknown_interval(spark, tiny_dir):
    with pytest.raises(ValueError):
        market.close_prices(spark, tiny_dir, interval="1w")


def test_dedup_keeps_unique_keys_and_is_idempotent(spark, tiny_dir):
    once = market.dedup_keep_first(spark, tiny_dir)
    twice = prices.dedup_keep_first(once)
    assert once.count() == twice.count() == once.select("id").distinct().count()
    normalized = market.normalize_bars(spark, tiny_dir).where(F.col("id").isNotNull())
    assert once.count() == normalized.select("id").distinct().count()


def test_symbol_universe_stacks_sources_without_dedup(spark):
    lists = {"sp500": spark.createDataFrame([("AAA",), ("BBB",)], "symbol string"),
             "dow": spark.createDataFrame([("AAA",)], "symbol string")}
    got = market.symbol_universe(lists, dt.datetime(2020, 1, 1)).collect()
    assert sorted((r["symbol"], r["source"]) for r in got) == [("AAA", "dow"), ("AAA", "sp500"),
                                                               ("BBB", "sp500")]


def test_reject_summary_counts_every_reject(spark, data_root):
    base = f"{data_root}/odd"
    summary = market.bar_reject_summary(spark, base)
    total = summary.agg(F.sum("rows")).first()[0] or 0
    assert total == market.bar_rejects(spark, base).count()
