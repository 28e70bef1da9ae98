"""Store modes and listing, return formats, the nested holdings view and the wide pivot."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestone.operators import prices, returns
from lodestone.plans import market
from lodestone.sources.store import TableStore


def test_store_modes_and_listing(spark):
    store = TableStore.fresh(spark, "modes")
    assert set(store.create_tables()) == {"price_bars", "contracts", "index_members", "factors",
                                          "symbols"}
    assert store.create_tables() == []
    assert store.read("symbols").count() == 0
    rows = spark.createDataFrame([("AAA", "dow")], "symbol string, source string")
    store.append("symbols", rows, batch_ts=dt.datetime(2020, 1, 1))
    store.append("symbols", rows, batch_ts=dt.datetime(2020, 1, 2))
    assert store.read("symbols").count() == 2
    store.append("symbols", rows, batch_ts=dt.datetime(2020, 1, 3), mode="replace")
    assert [r["_ts"] for r in store.read("symbols").collect()] == [dt.datetime(2020, 1, 3)]
    with pytest.raises(Exception):
        store.append("symbols", rows, mode="fail")
    with pytest.raises(ValueError):
        store.append("symbols", rows, mode="upsert")
    assert "symbols" in store.list_tables()


@pytest.mark.parametrize("fmt", ["absolute", "percentage", "cumulative_percentage"])
def test_symbol_return_formats(spark, small_dir, fmt):
    bars = market.stored_bars(spark, small_dir)
    symbols = [r["symbol"] for r in bars.select("symbol").distinct().limit(3).collect()]
    got = returns.symbol_returns(bars, [s.lower() + " " for s in symbols], "1mo", fmt)
    assert got.count() > 0
    assert got.select("symbol").distinct().count() <= 3


def test_symbol_returns_rejects_unknown_format(spark, tiny_dir):
    with pytest.raises(ValueError):
        returns.symbol_returns(market.stored_bars(spark, tiny_dir), ["VQX"], "1d", "log")


def test_wide_mean_close_pivot(spark, tiny_dir):
    bars = market.stored_bars(spark, tiny_dir)
    wide = prices.monthly_mean_close_wide(bars, ["VQX"])
    long = prices.monthly_mean_close(bars).where(F.col("symbol") == "VQX")
    assert wide.columns == ["month", "VQX"]
    assert wide.where(F.col("VQX").isNotNull()).count() == long.count()
