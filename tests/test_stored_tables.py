"""The store as a whole: loads, rules on columns, and jobs that read stored tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lodestone.plans import analysis, frontier, instruments, market, sql, warehouse
from lodestone.sources.store import LoadedFolder, TableStore


@pytest.fixture(scope="module")
def loaded(spark, tiny_dir):
    return warehouse.load_store(spark, tiny_dir)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_rerun_adds_only_symbol_lists(spark, tiny_dir):
    store = TableStore.fresh(spark)
    first = {r.table_name: r for r in warehouse.load_all_tables(spark, tiny_dir, store).collect()}
    again = {r.table_name: r for r in warehouse.load_all_tables(spark, tiny_dir, store).collect()}
    assert set(first) == {"contracts", "price_bars", "index_members", "factors", "symbols"}
    assert first["price_bars"].rows == market.stored_bars(spark, tiny_dir).count()
    assert again["symbols"].rows == 2 * first.pop("symbols").rows
    assert all(again[name] == row for name, row in first.items())


@pytest.mark.parametrize("job", [
    market.scan_table, market.missing_symbol_report, analysis.portfolio_curve, frontier.mean_returns,
    instruments.index_member_history, instruments.us_contract_ids, sql.sql_query])
def test_jobs_give_the_same_from_stored_tables(spark, tiny_dir, loaded, job):
    stored = job(spark, loaded)
    assert "vendor_bars" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert not [f for f in stored.inputFiles() if "vendor_bars" in f]

    def rounded(df):
        return _rows(df.select(*[F.round(f.name, 9).alias(f.name) if f.dataType.typeName() == "double" else f.name
                                 for f in df.schema]))
    assert rounded(stored) == rounded(job(spark, tiny_dir))


def test_null_in_a_required_column_stops_the_write(spark):
    store = TableStore.fresh(spark)
    rows = spark.createDataFrame([("a", None, 1.0)], "id string, date date, mkt_rf double")
    with pytest.raises(PySparkException, match="factors.date must not be null"):
        store.append("factors", rows)
    with pytest.raises(PySparkException, match="factors.date must not be null"):
        store.append_new("factors", rows, "id")
    assert store.read("factors").count() == 0


def test_load_reads_stored_ids_of_its_own_years_only(spark, loaded):
    batch = spark.createDataFrame([(2021,)], "year int")
    keys = loaded.store.stored_keys("price_bars", ["id"], batch, ("year",))
    scan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in scan and "(year" in scan.split("PartitionFilters")[1].split("]")[0]
    in_year = market.read_price_table(loaded.store).where(F.year("date") == 2021)
    assert keys.count() == in_year.count()


def test_window_of_own_symbols_by_month(spark, loaded):
    symbol = market.read_price_table(loaded.store).where("date = '2024-03-04'").first().symbol
    daily = market.price_history_window(spark, loaded, "2024-03-05", 1, [symbol.lower() + " "])
    monthly = market.price_history_window(spark, loaded, "2024-03-05", 1, [" " + symbol, "none"], "1mo")
    assert {r.symbol for r in daily.select("symbol").distinct().collect()} == {symbol}
    last = daily.orderBy(F.desc("date")).first()
    march = monthly.orderBy(F.desc("date")).first()
    assert str(march.date) == "2024-03-01" and march.price_close == last.price_close
    assert monthly.agg(F.sum("volume")).first() == daily.agg(F.sum("volume")).first()
    with pytest.raises(ValueError):
        market.price_history_window(spark, loaded, interval="1wk")


def test_loaded_folder_is_still_a_folder(loaded, tiny_dir):
    assert isinstance(loaded, LoadedFolder) and loaded == tiny_dir
