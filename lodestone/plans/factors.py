"""Jobs over the factor files and the factor analysis of portfolio requests.

The monthly factor table is loaded from landed ZIP downloads; the analysis
compounds it, lines it up with each monthly portfolio curve and regresses the
curve on the factors, per request (and, for the whole universe, per symbol).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.operators import factors, regression, returns
from lodestone.operators import panel as panels
from lodestone.operators.prices import month_end_closes
from lodestone.plans.analysis import analysis_requests
from lodestone.plans.market import stored_bars
from lodestone.sources.factor_files import unzip_lines
from lodestone.sources.landed import FACTOR_FILES, read_landed
from lodestone.session import materialize
from lodestone.sources.store import LoadedFolder, TableStore

FACTOR_TABLE = "factors"


def factor_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, FACTOR_FILES)


def read_factor_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every readable factor archive, numbered from 1."""
    lines = unzip_lines(factor_files(spark, base_dir))
    return lines.where(F.col("error").isNull()).select("file_id", "line_no", "line")


def unreadable_factor_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives that cannot be opened: the load's quarantine of files."""
    return _unreadable(unzip_lines(factor_files(spark, base_dir)))


def _unreadable(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("error").isNotNull()).select("file_id", "error")


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return factors.coerce_numeric(read_factor_files(spark, base_dir))


def _months(spark: SparkSession, base_dir: str) -> DataFrame:
    files = factor_files(spark, base_dir)
    lines = unzip_lines(files).where(F.col("error").isNull())
    return factors.parsed_months(lines, files)


def quarantined_factor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines that cannot be stored, with the reason."""
    return _rejected(_months(spark, base_dir))


def _rejected(months: DataFrame) -> DataFrame:
    return months.where(F.col("reason").isNotNull()).select("file_id", "line_no", "period", "reason")


def stored_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed factor table: as stored, given a loaded folder, else as a load
    builds it from every landed file."""
    if isinstance(base_dir, LoadedFolder):
        return base_dir.store.read(FACTOR_TABLE)
    return factors.factor_rows(_months(spark, base_dir))


def load_factors(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the landed factor files into the factor table (new months only) and
    return the stored table.  The store's ``unreadable_files`` and
    ``quarantined_lines`` take what cannot be loaded."""
    store = store or TableStore.fresh(spark, "factors")
    files = factor_files(spark, base_dir)
    lines = materialize(unzip_lines(files))
    months = factors.parsed_months(lines.where(F.col("error").isNull()), files)
    store.append_new(FACTOR_TABLE, factors.factor_rows(months), "id")
    store.report("unreadable_files", _unreadable(lines))
    store.report("quarantined_lines", _rejected(months))
    return store.read(FACTOR_TABLE)


def monthly_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return factors.monthly_factors(stored_factors(spark, base_dir))


def cumulative_factors(spark: SparkSession, base_dir: str,
                       scale: float = factors.DEFAULT_FACTOR_SCALE) -> DataFrame:
    return factors.cumulative_factors(monthly_factors(spark, base_dir), scale)


def _monthly_portfolio_curves(spark: SparkSession, base_dir: str,
                              bars: DataFrame | None = None) -> DataFrame:
    reqs = analysis_requests(spark, base_dir, panels.PORTFOLIO_PAGE).where(
        F.col("interval") == "1mo")
    bars = bars if bars is not None else stored_bars(spark, base_dir)
    return returns.portfolio_curve(panels.request_panel(bars, reqs))


def join_factors(spark: SparkSession, base_dir: str, bars: DataFrame | None = None) -> DataFrame:
    """Each monthly request's portfolio curve next to the cumulative factors, on
    the months both have.  The factor side is one row per month, a small table
    of fixed size, so it is broadcast.  ``bars`` is an already stored price
    table to use instead of deriving it from the landed bars."""
    curves = _monthly_portfolio_curves(spark, base_dir, bars)
    cum = cumulative_factors(spark, base_dir)
    return (curves.join(F.broadcast(cum), "date")
            .select("request_id", "date", "portfolio", *factors.ANALYSIS_FACTORS))


def performance_latest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined performance table, newest month first within each request."""
    return join_factors(spark, base_dir).orderBy(F.col("request_id").asc(), F.col("date").desc())


def factor_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monthly request: OLS of the cumulative portfolio level on the five
    cumulative factors and a constant, with full inference per term."""
    return regression.grouped_ols(join_factors(spark, base_dir), "request_id", "bigint")


def significant_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.significant_terms(factor_regression(spark, base_dir))


def factor_regression_report(spark: SparkSession, base_dir: str,
                             outputs: TableStore | None = None) -> DataFrame:
    """Dashboard job: the regression table with significance flags.

    Beside it, the job delivers to ``outputs`` each request's portfolio and
    benchmark curves (``curves``) and its mean-return label (``labels``).
    """
    from lodestone.plans.analysis import geometric_mean_return, portfolio_benchmark_curves
    outputs = outputs or TableStore.fresh(spark, "factor-report")
    curves = outputs.deliver("curves", portfolio_benchmark_curves(spark, base_dir, outputs))
    outputs.deliver("labels", returns.geometric_mean_return(
        curves.where(F.col("portfolio").isNotNull()).select("request_id", "date", "portfolio")))
    monthly = analysis_requests(spark, base_dir, panels.PORTFOLIO_PAGE).where(
        F.col("interval") == "1mo").select("request_id")
    panel = outputs.read("panel").join(monthly, "request_id", "left_semi")
    curve = returns.portfolio_curve(panel)
    joined = (curve.join(F.broadcast(cumulative_factors(spark, base_dir)), "date")
              .select("request_id", "date", "portfolio", *factors.ANALYSIS_FACTORS))
    return regression.with_significance(
        regression.grouped_ols(joined, "request_id", "bigint"))


def symbol_factor_exposures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factor exposures of every stored symbol: its compounded monthly return
    curve from 2018 regressed on the cumulative factors.  Symbols with a zero
    month-end close before another month are skipped."""
    closes = month_end_closes(stored_bars(spark, base_dir))
    series = Window.partitionBy("symbol").orderBy("date")
    whole = Window.partitionBy("symbol")
    run = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("close").over(series)
    rets = (closes.withColumn("_prev", prev)
            .withColumn("ret", F.try_divide(F.col("close"), F.col("_prev")) - F.lit(1.0))
            .withColumn("_zero", F.max(F.when(F.col("_prev") == 0, 1).otherwise(0)).over(whole))
            .where((F.col("_zero") == 0) & F.col("_prev").isNotNull()))
    curve = rets.select("symbol", "date", returns.compound("ret", 1.0, run).alias("portfolio"))
    cum = cumulative_factors(spark, base_dir)
    rows = curve.join(F.broadcast(cum), "date")
    return regression.grouped_ols(rows, "symbol", "string")
