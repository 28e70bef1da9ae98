"""Price-bar operators: validate, key, deduplicate and reshape daily bars.

The stored price table holds one row per (symbol, date).  A vendor delivers
the same bar many times (overlapping deliveries, exact repeats, revisions), and
a benchmark fund is re-delivered with every analysis request, so a handful of
symbols carry a large share of all rows.  Deduplication is therefore written
as a grouped ``min`` over a struct: Spark combines repeats inside each input
partition before the shuffle, so a hot symbol ships one candidate per
partition and date rather than every delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions import clean_symbol, hashed_id, iso_midnight, nan_to_null

# Raw vendor value columns and the stored names they map to.
RAW_VALUES = ("open", "high", "low", "close", "adjclose", "volume")
STORED_VALUES = {
    "open": "price_open",
    "low": "price_low",
    "high": "price_high",
    "close": "price_close",
    "adjclose": "price_adjclose",
    "volume": "volume",
}
# Order of the stored price table's columns.
STORED_COLUMNS = ("id", "date", "symbol", "price_open", "price_low", "price_high",
                  "price_close", "price_adjclose", "volume", "_ts")
# Among deliveries of one bar with the same load time, the smallest of these wins.
TIE_ORDER = ("adjclose", "close", "open", "high", "low", "volume")

ANALYSIS_START = "2018-01-01"


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def reject_reason(symbol: Column) -> Column:
    """Why a landed bar cannot be stored, or NULL when it can."""
    any_missing = F.col("date").isNull()
    for c in RAW_VALUES:
        any_missing = any_missing | _missing(c)
    return (F.when(symbol.isNull() | (symbol == ""), F.lit("blank_symbol"))
            .when(any_missing, F.lit("missing_value")))


def bar_rejects(vendor_bars: DataFrame) -> DataFrame:
    """Every landed bar that fails validation, with the reason, repeats included."""
    reason = reject_reason(clean_symbol("ticker"))
    return (vendor_bars
            .select("date", "ticker", "loaded_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def reject_summary(vendor_bars: DataFrame) -> DataFrame:
    """Rejected landed bars counted per cleaned symbol and reason, with the
    date range they cover: the load's failure report per symbol."""
    rejects = bar_rejects(vendor_bars).withColumn("symbol", clean_symbol("ticker"))
    return (rejects.groupBy("symbol", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def valid_bars(vendor_bars: DataFrame) -> DataFrame:
    """Landed bars that pass validation, with the cleaned symbol."""
    return (vendor_bars
            .withColumn("symbol", clean_symbol("ticker"))
            .where(reject_reason(F.col("symbol")).isNull()))


def stored_bars(vendor_bars: DataFrame) -> DataFrame:
    """The keyed price table: one row per (symbol, date) from valid bars.

    The earliest delivery (``loaded_at``) wins; equal load times fall to the
    smallest (adjclose, close, open, high, low, volume).  ``min`` of a struct
    compares field by field, which is exactly that rule, and it is an
    associative aggregate, so repeats are combined map-side.
    """
    best = F.min(F.struct("loaded_at", *TIE_ORDER)).alias("best")
    picked = valid_bars(vendor_bars).groupBy("symbol", "date").agg(best)
    return picked.select(
        hashed_id("symbol", iso_midnight("date")).alias("id"),
        "date",
        "symbol",
        *[F.col(f"best.{raw}").alias(stored) for raw, stored in STORED_VALUES.items()],
        F.col("best.loaded_at").alias("_ts"),
    ).select(*STORED_COLUMNS)


def normalize_bars(vendor_bars: DataFrame) -> DataFrame:
    """Landed bars renamed to the stored layout and keyed, row for row.

    No validation and no deduplication: the ticker is kept exactly as given
    (so 'aaa' and 'AAA' get different ids) and NaN values become NULL.
    """
    return vendor_bars.select(
        hashed_id("ticker", iso_midnight("date")).alias("id"),
        "date",
        F.col("ticker").alias("symbol"),
        *[nan_to_null(raw).alias(stored) for raw, stored in STORED_VALUES.items()],
        F.col("loaded_at").alias("_ts"),
    ).select(*STORED_COLUMNS)


def dedup_keep_first(rows: DataFrame, key: str = "id", order: str = "_ts",
                     tie_columns=("price_adjclose", "price_close", "price_open",
                                  "price_high", "price_low", "volume")) -> DataFrame:
    """Exactly one row per non-null key: the earliest ``order``, then the
    smallest tie columns with NULLs last.

    A key seen once is kept.  Written as a grouped ``min`` over a struct whose
    tie fields are ``(is_null, value)`` pairs, so NULLs sort after values and
    repeats are combined before the shuffle.
    """
    others = [c for c in rows.columns if c != key]
    ranking = [F.col(order)]
    for c in tie_columns:
        ranking += [F.col(c).isNull(), F.col(c)]
    fields = [r.alias(f"_k{i}") for i, r in enumerate(ranking)]
    payload = F.struct(*fields, F.struct(*others).alias("_row"))
    best = (rows.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(payload).alias("_best")))
    return best.select(key, "_best._row.*").select(*rows.columns)


def resample_monthly(bars: DataFrame) -> DataFrame:
    """Stored daily bars aggregated to one bar per (symbol, month).

    open of the earliest date, highest high, lowest low, close and adjclose of
    the latest date, summed volume and the number of dates.  Bars that come with
    their ``month`` and are partitioned by it need no further shuffle.
    """
    month = F.col("month") if "month" in bars.columns else F.trunc("date", "month").alias("month")
    first = F.min(F.struct("date", "price_open")).alias("_first")
    last = F.max(F.struct("date", "price_close", "price_adjclose")).alias("_last")
    return (bars.groupBy("symbol", month)
            .agg(first, F.max("price_high").alias("high"), F.min("price_low").alias("low"),
                 last, F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
            .select("symbol", "month", F.col("_first.price_open").alias("open"), "high", "low",
                    F.col("_last.price_close").alias("close"),
                    F.col("_last.price_adjclose").alias("adjclose"), "volume", "bars"))


def month_end_closes(bars: DataFrame, start: str | None = ANALYSIS_START) -> DataFrame:
    """Per symbol and month, the close of the month's latest bar, dated the
    first of the month: ``(symbol, date, close)``."""
    if start is not None:
        bars = bars.where(F.col("date") >= F.lit(start).cast("date"))
    return (bars.groupBy("symbol", F.trunc("date", "month").alias("date"))
            .agg(F.max_by("price_close", "date").alias("close")))


def close_prices(bars: DataFrame, interval: str = "1d", start: str = ANALYSIS_START) -> DataFrame:
    """Closing prices from ``start``: every bar for '1d', month-end closes for '1mo'."""
    if interval == "1d":
        return (bars.where(F.col("date") >= F.lit(start).cast("date"))
                .select("symbol", "date", F.col("price_close").alias("close")))
    if interval == "1mo":
        return month_end_closes(bars, start).select("symbol", "date", "close")
    raise ValueError(f"interval must be '1d' or '1mo', not {interval!r}")


def monthly_mean_close(bars: DataFrame) -> DataFrame:
    """Mean close per (symbol, month) over all stored bars, month dated its first day."""
    return (bars.groupBy("symbol", F.trunc("date", "month").alias("month"))
            .agg(F.avg("price_close").alias("mean_close")))


def monthly_mean_close_wide(bars: DataFrame, symbols=None) -> DataFrame:
    """The month x symbol table of mean closes, one column per symbol.

    Meant for display; the long form (:func:`monthly_mean_close`) is what jobs
    consume.  Passing ``symbols`` fixes the columns and spares Spark a pass to
    find them.
    """
    long = monthly_mean_close(bars)
    pivot = (long.groupBy("month").pivot("symbol", list(symbols) if symbols else None)
             .agg(F.first("mean_close")))
    return pivot.orderBy("month")


def monthly_history(bars: DataFrame, symbols=None) -> DataFrame:
    """Stored rows relabelled by month (``yyyy-MM``) for the given symbols.

    Symbols are matched exactly with an ``isin`` predicate, never pasted into
    query text; ``None`` selects every symbol.
    """
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    return bars.select(F.date_format("date", "yyyy-MM").alias("month"), "id", "symbol",
                       "price_open", "price_close")


def cross_section_mean(bars: DataFrame) -> DataFrame:
    """Per trading date, the mean of each price column across stored symbols."""
    cols = ("price_open", "price_low", "price_high", "price_close", "price_adjclose", "volume")
    return (bars.groupBy("date")
            .agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("symbols")))


def percent_returns(bars: DataFrame) -> DataFrame:
    """Percent change of each stored close against the symbol's previous stored
    close; NULL on the first bar or after a zero close.  No gap filling."""
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("price_close").over(w)
    return bars.select("symbol", "date",
                       ((F.try_divide(F.col("price_close"), prev) - 1) * 100)
                       .alias("returns_percentage"))


def price_window(bars: DataFrame, symbols: DataFrame, as_of: str, years: int) -> DataFrame:
    """Stored bars of the listed symbols with ``as_of - 365*years <= date < as_of``."""
    start = F.date_sub(F.lit(as_of).cast("date"), 365 * years)
    in_window = (F.col("date") >= start) & (F.col("date") < F.lit(as_of).cast("date"))
    return (bars.where(in_window)
            .join(symbols.select("symbol").distinct(), "symbol", "left_semi")
            .select("symbol", "date", "price_open", "price_low", "price_high", "price_close",
                    "price_adjclose", "volume"))


def symbols_without_bars(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed symbols that have no row in ``bars``."""
    return symbols.join(bars.select("symbol").distinct(), "symbol", "left_anti")


def bars_at_interval(bars: DataFrame, interval, *keys: str) -> DataFrame:
    """Bars of every key and symbol at an interval: '1d' as they are, '1mo' one per
    month, dated its first day.  Other intervals give no rows.

    ``interval`` is a column expression, so each row can have its own.  The first
    open, highest high, lowest low, last close and adjusted close, and the sum of
    the volumes make a month's bar.
    """
    bucket = F.when(interval == "1d", F.col("date")).when(interval == "1mo", F.trunc("date", "month"))
    last = F.max(F.struct("date", "price_close", "price_adjclose")).alias("_last")
    return (bars.withColumn("_bucket", bucket).where(F.col("_bucket").isNotNull())
            .groupBy(*keys, "symbol", F.col("_bucket"))
            .agg(F.min(F.struct("date", "price_open")).alias("_first"), F.min("price_low").alias("price_low"),
                 F.max("price_high").alias("price_high"), last, F.sum("volume").alias("volume"))
            .select(*keys, "symbol", F.col("_bucket").alias("date"), F.col("_first.price_open").alias("price_open"),
                    "price_low", "price_high", "_last.price_close", "_last.price_adjclose", "volume"))


def revised_bars(vendor_bars: DataFrame) -> DataFrame:
    """Bars whose latest delivery differs from the stored, first one, with the latest values.

    Both deliveries come out of one grouped pass.  ``changed`` names the columns
    that differ.  A value that was changed and set back later is not listed.
    """
    first = F.min(F.struct("loaded_at", *TIE_ORDER)).alias("first")
    latest = F.min(F.struct((-F.unix_micros("loaded_at")).alias("age"), *TIE_ORDER, "loaded_at")).alias("latest")
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(f"first.{raw}") != F.col(f"latest.{raw}"), F.lit(name)) for raw, name in STORED_VALUES.items()])))
    return (valid_bars(vendor_bars).groupBy("symbol", "date").agg(first, latest)
            .withColumn("changed", changed).where(F.size("changed") > 0)
            .select("symbol", "date", *[F.col(f"latest.{raw}").alias(name) for raw, name in STORED_VALUES.items()],
                    "changed", F.col("first.loaded_at").alias("stored_at"), F.col("latest.loaded_at").alias("latest_at")))


def screen_symbols(bars: DataFrame, benchmark: str, start: str = ANALYSIS_START, periods: int = 252,
                   risk_free: float = 0.018) -> DataFrame:
    """Annualized return, volatility and Sharpe ratio, benchmark sensitivity and largest
    drawdown of every symbol with at least one return since ``start``.

    The benchmark's returns, one row per date, are sent to every task; all else
    stays with its symbol.  A figure that would divide by zero is NULL.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = F.col("price_close")
    daily = (bars.where(F.col("date") >= F.lit(start).cast("date")).select(
        "symbol", "date", (F.try_divide(close, F.lag("price_close").over(series)) - 1).alias("ret"),
        (F.try_divide(close, F.max("price_close").over(so_far)) - 1).alias("drop")))
    fund = daily.where((F.col("symbol") == benchmark) & F.col("ret").isNotNull()).select("date", F.col("ret").alias("fund"))
    both = F.when(F.col("fund").isNotNull(), F.col("ret"))
    shared = F.when(F.col("ret").isNotNull(), F.col("fund"))
    sums = (daily.join(F.broadcast(fund), "date", "left").groupBy("symbol").agg(
        F.count("ret").alias("days"), (F.avg("ret") * periods).alias("annual_return"),
        F.sqrt(F.var_samp("ret") * periods).alias("annual_std_dev"), F.covar_samp(both, shared).alias("_cov"),
        F.var_samp(shared).alias("_fund"), F.stddev_samp(both).alias("_own_std"), F.stddev_samp(shared).alias("_fund_std"),
        F.min("drop").alias("max_drawdown")).where("days > 0"))
    return sums.select(
        "symbol", "days", "annual_return", "annual_std_dev",
        F.try_divide(F.col("annual_return") - risk_free, F.col("annual_std_dev")).alias("sharpe_ratio"),
        F.try_divide("_cov", "_fund").alias("beta"),
        F.try_divide(F.col("_cov"), F.col("_own_std") * F.col("_fund_std")).alias("correlation"), "max_drawdown")
