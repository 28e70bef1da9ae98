"""Compounded curves, the equal-weight portfolio, the benchmark and summary figures.

Scaling follows the analysis dashboard: period returns are fractions, but the
compounding step reads them as percents, so ``scale=1`` reproduces the
dashboard's figures (+10%, -10%, +20% compound to 0.1998998) and
``scale=100`` gives true percents (18.8).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions import round_half_even, shortest_decimal_text
from lodestone.operators.joins import spread_join
from lodestone.operators import panel as panels
from lodestone.operators.panel import BENCHMARK, MEMBER
from lodestone.operators.prices import ANALYSIS_START


def compound(ret_col: str, scale: float, window) -> F.Column:
    """``(prod(1 + r * scale / 100) - 1) * 100``, the product running over ``window``."""
    growth = F.product(F.lit(1.0) + F.col(ret_col) * F.lit(float(scale)) / F.lit(100.0))
    return (growth.over(window) - F.lit(1.0)) * F.lit(100.0)


def cumulative_returns(kept: DataFrame, scale: float = 1.0) -> DataFrame:
    """Compounded return of every kept symbol on each date: ``(request_id, symbol, date, cum)``."""
    run = (Window.partitionBy("request_id", "symbol").orderBy("date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kept.select("request_id", "symbol", "date", compound("ret", scale, run).alias("cum"))


def compounded_panel(panel: DataFrame, scale: float = 1.0) -> DataFrame:
    """Kept rows of every group compounded: ``(request_id, role, symbol, date, cum)``.

    The running product runs over one (request, role, symbol) series, on the
    partitioning the panel already has.
    """
    run = (Window.partitionBy("request_id", "role", "symbol").orderBy("date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = panel.where(F.col("kept") & ~F.col("is_first"))
    return kept.select("request_id", "role", "symbol", "date",
                       compound("ret", scale, run).alias("cum"))


def curves(panel: DataFrame, scale: float = 1.0) -> DataFrame:
    """Per request and date: ``portfolio`` (the equal-weight mean of the kept
    basket symbols' compounded returns: compound first, then average) and
    ``benchmark`` (the benchmark's compounded return on its own calendar).

    One aggregation over the compounded panel gives both sides on every date
    either has; a side without the date is NULL.
    """
    c = compounded_panel(panel, scale)
    return (c.groupBy("request_id", "date")
            .agg(F.avg(F.when(F.col("role") == MEMBER, F.col("cum"))).alias("portfolio"),
                 F.max(F.when(F.col("role") == BENCHMARK, F.col("cum"))).alias("benchmark")))


def portfolio_curve(panel: DataFrame, scale: float = 1.0) -> DataFrame:
    """``(request_id, date, portfolio)`` from a panel's basket rows."""
    c = compounded_panel(panel.where(F.col("role") == MEMBER), scale)
    return c.groupBy("request_id", "date").agg(F.avg("cum").alias("portfolio"))


def benchmark_curve(panel: DataFrame, scale: float = 1.0) -> DataFrame:
    """``(request_id, date, benchmark)`` from a panel's benchmark rows.  A
    benchmark with a zero previous close is dropped like a basket symbol."""
    c = compounded_panel(panel.where(F.col("role") == BENCHMARK), scale)
    return c.select("request_id", "date", F.col("cum").alias("benchmark"))


def curves_side_by_side(panel: DataFrame) -> DataFrame:
    """Portfolio and benchmark on every date either has."""
    return curves(panel).select("request_id", "date", "portfolio", "benchmark")


def attach_benchmark(panel: DataFrame) -> DataFrame:
    """Every portfolio date, with the benchmark value where it has that date."""
    return (curves(panel).where(F.col("portfolio").isNotNull())
            .select("request_id", "date", "portfolio", "benchmark"))


def geometric_mean_return(portfolio: DataFrame) -> DataFrame:
    """Geometric mean of the portfolio curve levels, with the dashboard label.

    A zero level makes the mean 0; negative levels are skipped; with no
    positive level and no zero it is NULL.
    """
    p = F.col("portfolio")
    stats = portfolio.groupBy("request_id").agg(
        F.max(F.when(p == 0, 1).otherwise(0)).alias("_zero"),
        F.avg(F.when(p > 0, F.ln(p))).alias("_mean_log"))
    value = (F.when(F.col("_zero") == 1, F.lit(0.0))
             .otherwise(F.exp(F.col("_mean_log"))))
    label = F.concat(F.lit("Mean returns for portfolio: "),
                     shortest_decimal_text(round_half_even(F.col("value"), 2)), F.lit("%"))
    return (stats.select("request_id", value.alias("value"))
            .withColumn("label", F.when(F.col("value").isNotNull(), label)))


def basket_returns(bars: DataFrame, request_syms: DataFrame, start: str = ANALYSIS_START) -> DataFrame:
    """Percent change of each request's price-weighted basket (the mean close of
    its symbols that have a bar that date), on the union of their daily dates."""
    daily = bars.where(F.col("date") >= F.lit(start).cast("date")).select(
        "symbol", "date", "price_close")
    means = (spread_join(request_syms, daily, "symbol", "request_id")
             .groupBy("request_id", "date").agg(F.avg("price_close").alias("mean_close")))
    series = Window.partitionBy("request_id").orderBy("date")
    change = (F.try_divide(F.col("mean_close"), F.lag("mean_close").over(series)) - F.lit(1.0)) \
        * F.lit(100.0)
    return means.select("request_id", "date", "mean_close", change.alias("returns_percentage"))


RETURN_FORMATS = ("absolute", "percentage", "cumulative_percentage")


def symbol_returns(bars: DataFrame, symbols, interval: str = "1d",
                   return_format: str = "absolute", start: str = ANALYSIS_START) -> DataFrame:
    """Closes of a symbol list from ``start`` in one of three formats, long form.

    'absolute' gives the closes, 'percentage' the fractional period returns of
    the shared-calendar panel (incomplete symbols dropped), and
    'cumulative_percentage' those returns compounded as percents.  Symbols are
    upper-cased and matched with an ``isin`` predicate.
    """
    if return_format not in RETURN_FORMATS:
        raise ValueError(f"return_format must be one of {RETURN_FORMATS}, not {return_format!r}")
    if interval not in ("1d", "1mo"):
        raise ValueError(f"interval must be '1d' or '1mo', not {interval!r}")
    wanted_symbols = sorted({s.strip().upper() for s in symbols if s and s.strip()})
    chosen = bars.where(F.col("symbol").isin(wanted_symbols))
    wanted = (chosen.select("symbol").distinct()
              .select(F.lit(0).cast("bigint").alias("request_id"), F.lit(MEMBER).alias("role"),
                      "symbol", F.lit(interval).alias("interval")))
    series = panels.request_series(chosen, wanted, start)
    if return_format == "absolute":
        return series.select("symbol", "date", "close")
    kept = panels.kept_returns(panels.returns_panel(series))
    if return_format == "percentage":
        return kept.select("symbol", "date", "ret")
    return cumulative_returns(kept).select("symbol", "date", "cum")
