"""Jobs behind the portfolio-analysis dashboard, for every request at once.

A request names symbols, a benchmark and an interval.  The jobs build each
request's returns panel from the stored bars, compound the kept symbols,
average them into an equal-weight portfolio curve and set it against the
benchmark's own curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import panel as panels
from lodestone.operators import returns
from lodestone.plans.market import (
    STORED_BARS_SQL,
    load_price_bars_into,
    read_price_table,
    stored_bars,
    vendor_bars,
)
from lodestone.sources.store import TableStore
from lodestone.sources.landed import ANALYSIS_REQUESTS, read_landed

PORTFOLIO = panels.PORTFOLIO_PAGE


def analysis_requests(spark: SparkSession, base_dir: str, page: str | None = None) -> DataFrame:
    reqs = read_landed(spark, base_dir, ANALYSIS_REQUESTS)
    return panels.requests_on_page(reqs, page)


def request_panel(spark: SparkSession, base_dir: str, page: str | None = None,
                  with_benchmark: bool = False) -> DataFrame:
    return panels.request_panel(stored_bars(spark, base_dir), analysis_requests(spark, base_dir),
                                page, with_benchmark)


def simple_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractional period returns of every request's kept symbols on its shared calendar."""
    return panels.kept_returns(request_panel(spark, base_dir))


def drop_incomplete_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """The symbols each request's panel drops, and why."""
    return panels.dropped_symbols(request_panel(spark, base_dir))


def cumulative_returns(spark: SparkSession, base_dir: str, scale: float = 1.0) -> DataFrame:
    kept = panels.kept_returns(request_panel(spark, base_dir, PORTFOLIO))
    return returns.cumulative_returns(kept, scale)


def portfolio_curve(spark: SparkSession, base_dir: str, scale: float = 1.0) -> DataFrame:
    return returns.portfolio_curve(request_panel(spark, base_dir, PORTFOLIO), scale)


def benchmark_curve(spark: SparkSession, base_dir: str, scale: float = 1.0) -> DataFrame:
    reqs = analysis_requests(spark, base_dir, PORTFOLIO)
    wanted = panels.benchmark_wanted(reqs)
    series = panels.request_series(stored_bars(spark, base_dir), wanted,
                                   partitions=panels.series_partitions(spark, wanted.count()))
    return returns.benchmark_curve(panels.returns_panel(series), scale)


def portfolio_benchmark_curves(spark: SparkSession, base_dir: str,
                               outputs: TableStore | None = None) -> DataFrame:
    """Dashboard job: every request's portfolio and benchmark curves on all dates
    either has, from one panel holding both.

    The landed bars are loaded first (into the price table of ``outputs``) and
    the analysis reads the stored table.  The returns panel is written once
    (``panel``) and both the curves and the symbols each panel drops
    (``dropped_symbols``, delivered beside the curves) are read from it.
    """
    outputs = outputs or TableStore.fresh(spark, "curves-report")
    load_price_bars_into(outputs, vendor_bars(spark, base_dir))
    bars = read_price_table(outputs)
    panel = outputs.deliver(
        "panel", panels.request_panel(bars, analysis_requests(spark, base_dir), PORTFOLIO, True))
    outputs.deliver("dropped_symbols", panels.dropped_symbols(panel))
    return returns.curves_side_by_side(panel)


def attach_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns.attach_benchmark(request_panel(spark, base_dir, PORTFOLIO, True))


def geometric_mean_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns.geometric_mean_return(portfolio_curve(spark, base_dir))


def basket_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = analysis_requests(spark, base_dir)
    return returns.basket_returns(stored_bars(spark, base_dir), panels.request_symbols(reqs))


# ---- equivalent SQL ----------------------------------------------------------
# Plain SQL statements of what the jobs above return, over the landed tables
# registered as views under their own names; the tests run them in DuckDB.


REQUEST_PANEL_SQL = f"""
WITH bars AS ({STORED_BARS_SQL}),
req_symbols AS (
  SELECT DISTINCT request_id, upper(trim(s)) AS symbol
  FROM (SELECT request_id, unnest(symbols) AS s FROM analysis_requests)
  WHERE upper(trim(s)) <> ''),
interval_closes AS (
  SELECT symbol, '1d' AS interval, date, price_close AS close FROM bars
  WHERE date >= DATE '2018-01-01'
  UNION ALL
  SELECT symbol, '1mo', CAST(date_trunc('month', date) AS DATE), arg_max(price_close, date)
  FROM bars WHERE date >= DATE '2018-01-01' GROUP BY 1, 2, 3),
closes AS (
  SELECT q.request_id, q.symbol, c.date, c.close
  FROM req_symbols q JOIN analysis_requests r USING (request_id)
  JOIN interval_closes c ON c.symbol = q.symbol AND c.interval = r.interval),
grid AS (
  SELECT cal.request_id, mem.symbol, cal.date, c.close
  FROM (SELECT DISTINCT request_id, date FROM closes) cal
  JOIN (SELECT DISTINCT request_id, symbol FROM closes) mem USING (request_id)
  LEFT JOIN closes c USING (request_id, symbol, date)),
filled AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY request_id, symbol ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled,
         row_number() OVER (PARTITION BY request_id, symbol ORDER BY date) AS rn
  FROM grid),
rets AS (
  SELECT *, CASE WHEN rn > 1 THEN filled / nullif(lag(filled) OVER (
              PARTITION BY request_id, symbol ORDER BY date), 0) - 1 END AS ret
  FROM filled),
flags AS (
  SELECT request_id, symbol,
         max(CASE WHEN rn = 1 AND filled IS NULL THEN 1 ELSE 0 END) AS late,
         max(CASE WHEN rn > 1 AND ret IS NULL THEN 1 ELSE 0 END) AS broken
  FROM rets GROUP BY 1, 2)
SELECT r.request_id, r.symbol, r.date, r.ret, r.rn, f.late, f.broken
FROM rets r JOIN flags f USING (request_id, symbol)
"""

SIMPLE_RETURNS_SQL = f"""
SELECT request_id, symbol, date, ret FROM ({REQUEST_PANEL_SQL})
WHERE late = 0 AND broken = 0 AND rn > 1
"""

DROPPED_SYMBOLS_SQL = f"""
SELECT DISTINCT request_id, symbol,
       CASE WHEN late = 1 THEN 'late_start' ELSE 'zero_price' END AS reason
FROM ({REQUEST_PANEL_SQL}) WHERE late = 1 OR broken = 1
"""

CUMULATIVE_RETURNS_SQL = f"""
SELECT request_id, symbol, date,
       (product(1 + ret / 100) OVER (PARTITION BY request_id, symbol ORDER BY date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) * 100 AS cum
FROM ({SIMPLE_RETURNS_SQL})
WHERE request_id IN (SELECT request_id FROM analysis_requests WHERE page = 'portfolio_analysis')
"""

PORTFOLIO_CURVE_SQL = f"""
SELECT request_id, date, avg(cum) AS portfolio FROM ({CUMULATIVE_RETURNS_SQL}) GROUP BY 1, 2
"""

BENCHMARK_CURVE_SQL = f"""
WITH bars AS ({STORED_BARS_SQL}),
interval_closes AS (
  SELECT symbol, '1d' AS interval, date, price_close AS close FROM bars
  WHERE date >= DATE '2018-01-01'
  UNION ALL
  SELECT symbol, '1mo', CAST(date_trunc('month', date) AS DATE), arg_max(price_close, date)
  FROM bars WHERE date >= DATE '2018-01-01' GROUP BY 1, 2, 3),
bench AS (
  SELECT r.request_id, c.date, c.close,
         row_number() OVER (PARTITION BY r.request_id ORDER BY c.date) AS rn,
         c.close / nullif(lag(c.close) OVER (PARTITION BY r.request_id ORDER BY c.date), 0) - 1
           AS ret
  FROM analysis_requests r
  JOIN interval_closes c ON c.symbol = coalesce(upper(trim(r.benchmark)), 'VQX')
                        AND c.interval = r.interval
  WHERE r.page = 'portfolio_analysis'),
ok AS (SELECT request_id FROM bench GROUP BY 1
       HAVING max(CASE WHEN rn > 1 AND ret IS NULL THEN 1 ELSE 0 END) = 0)
SELECT request_id, date,
       (product(1 + ret / 100) OVER (PARTITION BY request_id ORDER BY date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) * 100 AS benchmark
FROM bench WHERE rn > 1 AND request_id IN (SELECT request_id FROM ok)
"""

CURVES_SIDE_BY_SIDE_SQL = f"""
SELECT coalesce(p.request_id, b.request_id) AS request_id, coalesce(p.date, b.date) AS date,
       p.portfolio, b.benchmark
FROM ({PORTFOLIO_CURVE_SQL}) p FULL OUTER JOIN ({BENCHMARK_CURVE_SQL}) b
  ON p.request_id = b.request_id AND p.date = b.date
"""

ATTACHED_BENCHMARK_SQL = f"""
SELECT p.request_id, p.date, p.portfolio, b.benchmark
FROM ({PORTFOLIO_CURVE_SQL}) p LEFT JOIN ({BENCHMARK_CURVE_SQL}) b
  ON p.request_id = b.request_id AND p.date = b.date
"""

GEOMETRIC_MEAN_SQL = f"""
SELECT request_id, value,
       CASE WHEN value IS NOT NULL THEN 'Mean returns for portfolio: '
         || regexp_replace(printf('%.2f', round_even(value * 100, 0) / 100), '(\\.\\d)0$', '\\1')
         || '%' END AS label
FROM (SELECT request_id,
             CASE WHEN max(CASE WHEN portfolio = 0 THEN 1 ELSE 0 END) = 1 THEN 0.0
                  ELSE exp(avg(CASE WHEN portfolio > 0 THEN ln(portfolio) END)) END AS value
      FROM ({PORTFOLIO_CURVE_SQL}) GROUP BY request_id)
"""

BASKET_RETURNS_SQL = f"""
WITH bars AS ({STORED_BARS_SQL}),
req_symbols AS (
  SELECT DISTINCT request_id, upper(trim(s)) AS symbol
  FROM (SELECT request_id, unnest(symbols) AS s FROM analysis_requests)
  WHERE upper(trim(s)) <> ''),
means AS (
  SELECT q.request_id, b.date, avg(b.price_close) AS mean_close
  FROM req_symbols q JOIN bars b USING (symbol)
  WHERE b.date >= DATE '2018-01-01' GROUP BY 1, 2)
SELECT request_id, date, mean_close,
       (mean_close / nullif(lag(mean_close) OVER (PARTITION BY request_id ORDER BY date), 0) - 1)
         * 100 AS returns_percentage
FROM means
"""
