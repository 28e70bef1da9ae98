"""Jobs over the price bars and ticker lists.

Each job takes a session and the folder holding the landed tables, and
returns a DataFrame; nothing is collected.  The stored price table is derived
from the landed vendor bars inside each job, so every job reads the whole
landed input and scales with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions import clean_symbol, utc_date
from lodestone.operators import prices
from lodestone.operators.joins import spread_join
from lodestone.operators.panel import DEFAULT_BENCHMARK, request_symbols
from lodestone.session import materialize
from lodestone.sources.landed import ANALYSIS_REQUESTS, TICKER_LISTS, VENDOR_BARS, read_landed
from lodestone.sources.store import LoadedFolder, TableStore

PRICE_TABLE = "price_bars"
SYMBOL_TABLE = "symbols"


def vendor_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, VENDOR_BARS)


def stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed price table: as stored, given a loaded folder, else as a load builds
    it from every landed bar."""
    if isinstance(base_dir, LoadedFolder):
        return read_price_table(base_dir.store)
    return prices.stored_bars(vendor_bars(spark, base_dir))


def symbol_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The symbols table: every landed list as it came."""
    if isinstance(base_dir, LoadedFolder):
        return base_dir.store.read(SYMBOL_TABLE)
    return read_landed(spark, base_dir, TICKER_LISTS).select("symbol", "source", F.col("listed_at").alias("_ts"))


def listed_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols of all ticker lists, cleaned, with the source listing them."""
    lists = symbol_lists(spark, base_dir)
    return (lists.select(clean_symbol("symbol").alias("symbol"), "source")
            .where(F.col("symbol") != ""))


# ---- loads -----------------------------------------------------------------

def load_price_bars_into(store: TableStore, vendor: DataFrame) -> None:
    """Validate, key and deduplicate landed bars, then append the new ids.

    The stored table is laid out by year of the bar date, so readers with a
    date filter prune whole folders.  An id stands for one symbol and date, and
    the deduplicated rows are partitioned by these, so matching on them rather
    than on the id leaves the rows where they are.
    """
    rows = prices.stored_bars(vendor).withColumn("year", F.year("date"))
    store.append_new(PRICE_TABLE, rows, ("symbol", "date"), ("year",), vendor.select(F.year("date").alias("year")))


def read_price_table(store: TableStore) -> DataFrame:
    """The stored price table in its column order (without the layout column)."""
    return store.read(PRICE_TABLE).select(*prices.STORED_COLUMNS)


def load_price_bars(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load every landed vendor bar into the price table and return the stored table.

    Rejected bars go to the store's ``bar_rejects``.
    """
    store = store or TableStore.fresh(spark, "price-load")
    load_price_bars_into(store, vendor_bars(spark, base_dir))
    store.report("bar_rejects", bar_rejects(spark, base_dir))
    return read_price_table(store)


def bar_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bars that fail validation, with the reason, so failed symbols are reported."""
    return prices.bar_rejects(vendor_bars(spark, base_dir))


def bar_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected landed bars per symbol and reason, with counts and date range."""
    return prices.reject_summary(vendor_bars(spark, base_dir))


def price_load_restart(spark: SparkSession, base_dir: str, cut: str = "2021-01-01 00:00:00",
                       store: TableStore | None = None) -> DataFrame:
    """A load stopped after the bars landed by ``cut`` (UTC), then rerun over all bars.

    The earliest delivery of a bar is never later than any other delivery of
    it, so the first run already stored the final row for every bar it saw;
    the rerun only appends ids not yet stored, and the result equals one clean
    load over everything.
    """
    store = store or TableStore.fresh(spark, "price-restart")
    vendor = vendor_bars(spark, base_dir)
    cut_ts = F.lit(dt.datetime.fromisoformat(cut).replace(tzinfo=dt.timezone.utc))
    load_price_bars_into(store, vendor.where(F.col("loaded_at") <= cut_ts))
    load_price_bars_into(store, vendor)
    return read_price_table(store)


def symbol_universe(lists: dict, listed_at) -> DataFrame:
    """Ticker lists landed one DataFrame per source (a ``symbol`` column each),
    tagged with their source and one load time and stacked with ``UNION ALL``:
    no deduplication, as the stored symbols table keeps every load."""
    frames = [df.select("symbol", F.lit(source).alias("source"),
                        F.lit(listed_at).cast("timestamp").alias("_ts"))
              for source, df in lists.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def load_symbol_lists(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append the landed ticker lists, as they are, to the symbols table and
    return the whole stored table (no deduplication, as the lists are kept)."""
    store = store or TableStore.fresh(spark, "symbols")
    store.append(SYMBOL_TABLE, symbol_lists(spark, str(base_dir)))
    return store.read(SYMBOL_TABLE)


# ---- price table views -----------------------------------------------------

def normalize_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.normalize_bars(vendor_bars(spark, base_dir))


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.dedup_keep_first(prices.normalize_bars(vendor_bars(spark, base_dir)))


def scan_table(spark: SparkSession, base_dir: str, limit: int = 0) -> DataFrame:
    """The stored price table, whole, or any ``limit`` rows of it when ``limit`` > 0."""
    bars = stored_bars(spark, base_dir)
    return bars.limit(limit) if limit else bars


def close_prices(spark: SparkSession, base_dir: str, interval: str = "1d") -> DataFrame:
    return prices.close_prices(stored_bars(spark, base_dir), interval)


def resample_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.resample_monthly(stored_bars(spark, base_dir))


def monthly_close_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean close per symbol and month, in long form (one row per symbol-month)."""
    return prices.monthly_mean_close(stored_bars(spark, base_dir))


def monthly_history(spark: SparkSession, base_dir: str, symbols=None) -> DataFrame:
    return prices.monthly_history(stored_bars(spark, base_dir), symbols)


def cross_section_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.cross_section_mean(stored_bars(spark, base_dir))


def percent_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.percent_returns(stored_bars(spark, base_dir))


def _window_symbols(spark: SparkSession, base_dir: str, symbols) -> DataFrame:
    """The caller's own symbols, cleaned, or every listed one."""
    if symbols is None:
        return distinct_symbols(spark, base_dir)
    own = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    return own.select(clean_symbol("symbol").alias("symbol")).where(F.col("symbol") != "").distinct()


def price_history_window(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01",
                         years: int = 3, symbols=None, interval: str = "1d",
                         reports: TableStore | None = None) -> DataFrame:
    """Bars of every listed symbol, or of ``symbols``, in the ``years`` before ``as_of``:
    daily ('1d') or by month ('1mo').

    Symbols with no bar in the window go to ``price_window_missing`` in ``reports``.
    """
    if interval not in ("1d", "1mo"):
        raise ValueError(f"interval must be '1d' or '1mo', not {interval!r}")
    reports = reports or TableStore.fresh(spark, "price-window")
    reports.report("price_window_missing", price_window_missing(spark, base_dir, as_of, years, symbols))
    window = prices.price_window(stored_bars(spark, base_dir), _window_symbols(spark, base_dir, symbols), as_of, years)
    return window if interval == "1d" else prices.bars_at_interval(window, F.lit(interval))


def price_window_missing(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01",
                         years: int = 3, symbols=None) -> DataFrame:
    """Wanted symbols without a bar in the window: the load's failure report."""
    symbols = _window_symbols(spark, base_dir, symbols)
    window = prices.price_window(stored_bars(spark, base_dir), symbols, as_of, years)
    return prices.symbols_without_bars(symbols, window)


def distinct_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return listed_symbols(spark, base_dir).select("symbol").distinct()


def missing_symbol_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed symbols with no stored bar, and the sorted sources that list them."""
    listed = listed_symbols(spark, base_dir)
    stored = stored_bars(spark, base_dir).select("symbol").distinct()
    missing = listed.join(stored, "symbol", "left_anti")
    return (missing.groupBy("symbol")
            .agg(F.array_sort(F.collect_set("source")).alias("sources")))


def price_csv_roundtrip(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the wide daily close panel from 2018 as a headed CSV (only when it
    has rows), read it back with dates parsed, and return it in long form."""
    from lodestone.sources.csv_panel import read_close_panel, write_close_panel
    from lodestone.session import fresh_location
    folder = folder or fresh_location(spark, "close-panel")
    closes = materialize(prices.close_prices(stored_bars(spark, base_dir), "1d"))
    if not write_close_panel(closes, folder):
        return spark.createDataFrame([], "symbol string, date date, close double")
    return read_close_panel(spark, folder)


def request_price_history(spark: SparkSession, base_dir: str, years: int = 3,
                          reports: TableStore | None = None) -> DataFrame:
    """Price bars of each analysis request's own symbols, at its own interval, over
    the ``years`` before the day it was made.

    Requested symbols without a bar in their window, and requests with an interval
    other than '1d' and '1mo', go to ``requests_without_bars`` in ``reports``.
    """
    requests = read_landed(spark, base_dir, ANALYSIS_REQUESTS)
    day = utc_date("requested_at")
    wanted = request_symbols(requests).join(
        requests.select("request_id", "interval", day.alias("until"), F.date_sub(day, 365 * years).alias("since")),
        "request_id")
    served = F.coalesce(F.col("interval").isin("1d", "1mo"), F.lit(False))
    bars = (spread_join(wanted.where(served), stored_bars(spark, base_dir), "symbol", "request_id")
            .where((F.col("date") >= F.col("since")) & (F.col("date") < F.col("until"))))
    found = materialize(prices.bars_at_interval(bars, F.col("interval"), "request_id"))
    missing = (wanted.withColumn("reason", F.when(served, "no_bars_in_window").otherwise("unknown_interval"))
               .join(found.select("request_id", "symbol").distinct(), ["request_id", "symbol"], "left_anti"))
    reports = reports or TableStore.fresh(spark, "request-history")
    reports.report("requests_without_bars", missing.select("request_id", "symbol", "interval", "reason"))
    return found


def revised_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars that the vendor has delivered again with other values."""
    return prices.revised_bars(vendor_bars(spark, base_dir))


def symbol_screen(spark: SparkSession, base_dir: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Return, risk and benchmark sensitivity of every stored symbol."""
    return prices.screen_symbols(stored_bars(spark, base_dir), benchmark)


# ---- equivalent SQL ----------------------------------------------------------
# Plain SQL statements of what the jobs above return, over the landed tables
# registered as views under their own names.  The tests run them in DuckDB and
# compare results with the Spark jobs.

STORED_BARS_SQL = """
WITH valid AS (
  SELECT upper(trim(ticker)) AS symbol, date, open, high, low, close, adjclose, volume, loaded_at
  FROM vendor_bars
  WHERE ticker IS NOT NULL AND upper(trim(ticker)) <> '' AND date IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND adjclose IS NOT NULL AND NOT isnan(adjclose) AND volume IS NOT NULL AND NOT isnan(volume)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY loaded_at, adjclose, close, open, high, low, volume) AS rn
  FROM valid
)
SELECT md5(symbol || strftime(date, '%Y-%m-%d') || 'T00:00:00') AS id, date, symbol,
       open AS price_open, low AS price_low, high AS price_high, close AS price_close,
       adjclose AS price_adjclose, volume, timezone('UTC', loaded_at) AS _ts
FROM ranked WHERE rn = 1
"""

BAR_REJECTS_SQL = """
SELECT date, ticker, timezone('UTC', loaded_at) AS loaded_at, reason FROM (
  SELECT date, ticker, loaded_at,
    CASE WHEN ticker IS NULL OR trim(ticker) = '' THEN 'blank_symbol'
         WHEN date IS NULL OR open IS NULL OR isnan(open) OR high IS NULL OR isnan(high)
           OR low IS NULL OR isnan(low) OR close IS NULL OR isnan(close)
           OR adjclose IS NULL OR isnan(adjclose) OR volume IS NULL OR isnan(volume)
         THEN 'missing_value' END AS reason
  FROM vendor_bars) WHERE reason IS NOT NULL
"""

NORMALIZED_BARS_SQL = """
SELECT md5(ticker || strftime(date, '%Y-%m-%d') || 'T00:00:00') AS id, date, ticker AS symbol,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS price_open,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS price_low,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS price_high,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS price_close,
       CASE WHEN isnan(adjclose) THEN NULL ELSE adjclose END AS price_adjclose,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       timezone('UTC', loaded_at) AS _ts
FROM vendor_bars
"""

FIRST_DELIVERY_SQL = f"""
SELECT id, date, symbol, price_open, price_low, price_high, price_close, price_adjclose, volume, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ts, price_adjclose NULLS LAST,
        price_close NULLS LAST, price_open NULLS LAST, price_high NULLS LAST,
        price_low NULLS LAST, volume NULLS LAST) AS rn
      FROM ({NORMALIZED_BARS_SQL}) WHERE id IS NOT NULL)
WHERE rn = 1
"""

DAILY_CLOSES_SQL = f"""
SELECT symbol, date, price_close AS close FROM ({STORED_BARS_SQL}) WHERE date >= DATE '2018-01-01'
"""

MONTHLY_BARS_SQL = f"""
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min(price_open, date) AS open, max(price_high) AS high, min(price_low) AS low,
       arg_max(price_close, date) AS close, arg_max(price_adjclose, date) AS adjclose,
       sum(volume) AS volume, count(*) AS bars
FROM ({STORED_BARS_SQL}) GROUP BY 1, 2
"""

MONTHLY_MEAN_CLOSE_SQL = f"""
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, avg(price_close) AS mean_close
FROM ({STORED_BARS_SQL}) GROUP BY 1, 2
"""

MONTHLY_HISTORY_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, id, symbol, price_open, price_close FROM ({STORED_BARS_SQL})
"""

CROSS_SECTION_MEAN_SQL = f"""
SELECT date, avg(price_open) AS price_open, avg(price_low) AS price_low, avg(price_high) AS price_high,
       avg(price_close) AS price_close, avg(price_adjclose) AS price_adjclose, avg(volume) AS volume,
       count(*) AS symbols
FROM ({STORED_BARS_SQL}) GROUP BY date
"""

PERCENT_RETURNS_SQL = f"""
SELECT symbol, date,
       (price_close / nullif(lag(price_close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100
         AS returns_percentage
FROM ({STORED_BARS_SQL})
"""

LISTED_SYMBOLS_SQL = """
SELECT upper(trim(symbol)) AS symbol, source FROM ticker_lists WHERE upper(trim(symbol)) <> ''
"""

PRICE_WINDOW_SQL = f"""
SELECT symbol, date, price_open, price_low, price_high, price_close, price_adjclose, volume
FROM ({STORED_BARS_SQL})
WHERE date >= DATE '2025-01-01' - INTERVAL 1095 DAY AND date < DATE '2025-01-01'
  AND symbol IN (SELECT symbol FROM ({LISTED_SYMBOLS_SQL}))
"""

DISTINCT_SYMBOLS_SQL = f"SELECT DISTINCT symbol FROM ({LISTED_SYMBOLS_SQL})"

MISSING_SYMBOLS_SQL = f"""
SELECT symbol, list_sort(list(DISTINCT source)) AS sources FROM ({LISTED_SYMBOLS_SQL})
WHERE symbol NOT IN (SELECT symbol FROM ({STORED_BARS_SQL}))
GROUP BY symbol
"""

SYMBOL_LISTS_SQL = "SELECT symbol, source, timezone('UTC', listed_at) AS _ts FROM ticker_lists"

CLOSE_ROUNDTRIP_SQL = f"""
SELECT symbol, date, price_close AS close FROM ({STORED_BARS_SQL}) WHERE date >= DATE '2018-01-01'
"""

REJECT_SUMMARY_SQL = f"""
SELECT upper(trim(ticker)) AS symbol, reason, count(*) AS rows, min(date) AS first_date,
       max(date) AS last_date
FROM ({BAR_REJECTS_SQL}) GROUP BY 1, 2
"""

REQUEST_HISTORY_SQL = f"""
WITH wanted AS (
  SELECT DISTINCT request_id, interval, upper(trim(s)) AS symbol,
         CAST(timezone('UTC', requested_at) AS DATE) AS until
  FROM (SELECT request_id, interval, requested_at, unnest(symbols) AS s FROM analysis_requests)
  WHERE upper(trim(s)) <> ''),
bars AS (
  SELECT w.request_id, w.interval, b.* FROM wanted w JOIN ({STORED_BARS_SQL}) b USING (symbol)
  WHERE b.date >= w.until - 1095 AND b.date < w.until)
SELECT request_id, symbol, date, price_open, price_low, price_high, price_close, price_adjclose, volume
FROM bars WHERE interval = '1d'
UNION ALL
SELECT request_id, symbol, CAST(date_trunc('month', date) AS DATE), arg_min(price_open, date), min(price_low),
       max(price_high), arg_max(price_close, date), arg_max(price_adjclose, date), sum(volume)
FROM bars WHERE interval = '1mo' GROUP BY 1, 2, 3
"""

REVISED_BARS_SQL = """
WITH valid AS (
  SELECT upper(trim(ticker)) AS symbol, date, open, low, high, close, adjclose, volume, loaded_at FROM vendor_bars
  WHERE upper(trim(ticker)) <> '' AND date IS NOT NULL
    AND coalesce(isnan(open + high + low + close + adjclose + volume), true) = false),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
              ORDER BY loaded_at, adjclose, close, open, high, low, volume) AS first,
         row_number() OVER (PARTITION BY symbol, date
              ORDER BY loaded_at DESC, adjclose, close, open, high, low, volume) AS latest
  FROM valid)
SELECT n.symbol, n.date, n.open AS price_open, n.low AS price_low, n.high AS price_high, n.close AS price_close,
       n.adjclose AS price_adjclose, n.volume,
       list_sort(list_filter([
         CASE WHEN n.open <> o.open THEN 'price_open' END, CASE WHEN n.low <> o.low THEN 'price_low' END,
         CASE WHEN n.high <> o.high THEN 'price_high' END, CASE WHEN n.close <> o.close THEN 'price_close' END,
         CASE WHEN n.adjclose <> o.adjclose THEN 'price_adjclose' END,
         CASE WHEN n.volume <> o.volume THEN 'volume' END], lambda x: x IS NOT NULL)) AS changed,
       timezone('UTC', o.loaded_at) AS stored_at, timezone('UTC', n.loaded_at) AS latest_at
FROM ranked n JOIN ranked o ON n.symbol = o.symbol AND n.date = o.date AND n.latest = 1 AND o.first = 1
WHERE (n.open, n.low, n.high, n.close, n.adjclose, n.volume) <> (o.open, o.low, o.high, o.close, o.adjclose, o.volume)
"""

SYMBOL_SCREEN_SQL = f"""
WITH b AS (
  SELECT symbol, date, price_close,
         price_close / nullif(lag(price_close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS ret,
         price_close / nullif(max(price_close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS fall
  FROM ({STORED_BARS_SQL}) WHERE date >= DATE '2018-01-01'),
pair AS (
  SELECT b.symbol, b.ret, f.ret AS fund FROM b JOIN b f USING (date)
  WHERE f.symbol = 'VQX' AND b.ret IS NOT NULL AND f.ret IS NOT NULL),
fund AS (
  SELECT symbol, covar_samp(ret, fund) / nullif(var_samp(fund), 0) AS beta,
         covar_samp(ret, fund) / nullif(stddev_samp(ret) * stddev_samp(fund), 0) AS correlation
  FROM pair GROUP BY 1),
own AS (
  SELECT symbol, count(ret) AS days, 252 * avg(ret) AS annual_return, sqrt(252 * var_samp(ret)) AS annual_std_dev,
         min(fall) AS max_drawdown
  FROM b GROUP BY 1 HAVING count(ret) > 0)
SELECT symbol, days, annual_return, annual_std_dev, (annual_return - 0.018) / nullif(annual_std_dev, 0) AS sharpe_ratio,
       beta, correlation, max_drawdown
FROM own LEFT JOIN fund USING (symbol)
"""
