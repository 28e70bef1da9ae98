"""Jobs behind the efficient-frontier dashboard, for every frontier request at once.

Per request: the daily returns panel of its symbols, their mean returns and
covariance, a cloud of random long-only candidates scored by annualised
return, volatility and Sharpe ratio, the best-Sharpe allocation, and value
paths of that allocation under simulated and historical returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions import utc_date
from lodestone.operators import allocation, scenarios
from lodestone.operators import panel as panels
from lodestone.plans.analysis import SIMPLE_RETURNS_SQL, analysis_requests
from lodestone.plans.market import stored_bars
from lodestone.session import materialize
from lodestone.sources.store import TableStore

FRONTIER = panels.FRONTIER_PAGE


class FrontierInputs:
    """The frontier requests, their kept returns and their moments rows.

    The moments and the best-Sharpe picks (one small row per request each) are
    checkpointed the first time they are needed, so scoring, picks, allocation
    tables and scenarios of one job read them without recomputing the returns
    panel or rescoring the candidates.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.requests = analysis_requests(spark, base_dir, FRONTIER).withColumn("interval", F.lit("1d"))
        self.panel = panels.request_panel(stored_bars(spark, base_dir), self.requests)
        self.kept = panels.kept_returns(self.panel)
        self._moments = None
        self._best = None

    @property
    def moments(self) -> DataFrame:
        if self._moments is None:
            self._moments = materialize(allocation.moments(self.kept, self.requests))
        return self._moments

    def scored(self) -> DataFrame:
        return allocation.candidate_cloud(self.moments)

    def best(self) -> DataFrame:
        """The best-Sharpe candidate of each request (one row per request),
        checkpointed because allocation, metrics and scenarios all read it."""
        if self._best is None:
            self._best = materialize(allocation.best_sharpe(allocation.leading_candidates(self.moments)))
        return self._best

    def best_weights(self) -> DataFrame:
        return allocation.best_weights(self.best(), self.moments)


def mean_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.mean_returns(FrontierInputs(spark, base_dir).kept)


def covariance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.covariance_matrix(FrontierInputs(spark, base_dir).kept)


def candidate_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.explode_weights(allocation.weighted_candidates(FrontierInputs(spark, base_dir).moments))


def portfolio_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return FrontierInputs(spark, base_dir).scored().select(
        "request_id", "portfolio_id", "portfolio_return", "portfolio_std_dev")


def efficient_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    return FrontierInputs(spark, base_dir).scored().select(*allocation.METRICS)


def max_sharpe_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return FrontierInputs(spark, base_dir).best()


def frontier_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.extremes(FrontierInputs(spark, base_dir).scored())


def optimal_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.allocation_table(FrontierInputs(spark, base_dir).best_weights())


def optimal_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.metrics_table(FrontierInputs(spark, base_dir).best())


def efficient_frontier_report(spark: SparkSession, base_dir: str,
                              outputs: TableStore | None = None) -> DataFrame:
    """Dashboard job: the best-Sharpe allocation per asset with its rounded metrics.

    Beside it, the job delivers to ``outputs`` the scored candidate cloud
    (``cloud``), the highest-return and lowest-volatility picks (``extremes``)
    and the metrics table (``metrics``).  The cloud is written once and the
    picks are read from it, so candidates are scored a single time.
    """
    inputs = FrontierInputs(spark, base_dir)
    outputs = outputs or TableStore.fresh(spark, "frontier-report")
    cloud = outputs.deliver("cloud", inputs.scored().select(*allocation.METRICS))
    outputs.deliver("extremes", allocation.extremes(cloud))
    best = materialize(allocation.best_sharpe(cloud))
    outputs.deliver("metrics", allocation.metrics_table(best))
    alloc = allocation.allocation_table(allocation.best_weights(best, inputs.moments))
    metrics = (allocation.metrics_table(best).groupBy("request_id").pivot(
        "metric", ["portfolio_return", "portfolio_std_dev", "sharpe_ratio"]).agg(F.first("value")))
    return alloc.join(metrics, "request_id").select(
        "request_id", "asset", "allocation", "portfolio_return", "portfolio_std_dev",
        "sharpe_ratio")


def scenario_returns(spark: SparkSession, base_dir: str, reports: TableStore | None = None) -> DataFrame:
    """Simulated returns of every frontier request.  Requests whose covariance is not
    positive definite go to ``scenario_failures`` in ``reports``."""
    factored = scenarios.factored(FrontierInputs(spark, base_dir).moments)
    reports = reports or TableStore.fresh(spark, "scenarios")
    reports.report("scenario_failures", scenarios.not_positive_definite(factored))
    return scenarios.scenario_returns(scenarios.scenario_grid(factored))


def scenario_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frontier requests whose covariance is not positive definite."""
    inputs = FrontierInputs(spark, base_dir)
    return scenarios.not_positive_definite(scenarios.factored(inputs.moments))


def scenario_values(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = FrontierInputs(spark, base_dir)
    rows = scenarios.with_weights(scenarios.factored(inputs.moments), inputs.best_weights())
    return scenarios.scenario_values(scenarios.scenario_grid(rows, with_returns=False))


def historical_scenario_values(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = FrontierInputs(spark, base_dir)
    return scenarios.historical_values(inputs.kept, inputs.best_weights())


def allocation_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each request's best-Sharpe allocation, chosen on the bars before the day of
    the request, has fared from that day on."""
    requests = analysis_requests(spark, base_dir, FRONTIER).withColumn("interval", F.lit("1d"))
    bars = stored_bars(spark, base_dir)
    day = requests.select("request_id", utc_date("requested_at").alias("before"))
    known = panels.wanted_panel(bars, panels.member_wanted(requests).join(day, "request_id"))
    moments = materialize(allocation.moments(panels.kept_returns(known), requests))
    best = materialize(allocation.best_sharpe(allocation.leading_candidates(moments)))
    weights = materialize(allocation.best_weights(best, moments))
    chosen = weights.select("request_id", F.lit(panels.MEMBER).alias("role"), F.explode("symbols").alias("symbol"),
                            F.lit("1d").alias("interval"))
    since = (panels.wanted_panel(bars, chosen).join(day, "request_id").where(F.col("date") >= F.col("before"))
             .select("request_id", "symbol", "date", F.coalesce("ret", F.lit(0.0)).alias("ret")))
    return scenarios.historical_values(since, weights)


def scenario_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return scenarios.final_value_quantiles(scenario_values(spark, base_dir))


# ---- equivalent SQL ----------------------------------------------------------
# Brute-force statements of the same results over the landed tables (weights
# in long form and the quadratic form as a join over symbol pairs), run in
# DuckDB by the tests.

FRONTIER_RETURNS_SQL = f"""
SELECT * FROM ({SIMPLE_RETURNS_SQL})
WHERE request_id IN (SELECT request_id FROM analysis_requests WHERE page = 'efficient_frontier')
"""

MEAN_RETURNS_SQL = f"""
SELECT request_id, symbol, avg(ret) AS mean_return FROM ({FRONTIER_RETURNS_SQL}) GROUP BY 1, 2
"""

COVARIANCE_SQL = f"""
WITH kept AS ({FRONTIER_RETURNS_SQL})
SELECT a.request_id, a.symbol AS symbol_a, b.symbol AS symbol_b,
       covar_samp(a.ret, b.ret) AS covariance
FROM kept a JOIN kept b ON a.request_id = b.request_id AND a.date = b.date
GROUP BY 1, 2, 3
"""

CANDIDATE_WEIGHTS_SQL = f"""
WITH mu AS ({MEAN_RETURNS_SQL}),
params AS (
  SELECT request_id, coalesce(seed, 0) AS seed, coalesce(num_portfolios, 10000) AS n
  FROM analysis_requests WHERE page = 'efficient_frontier'),
cand AS (
  SELECT request_id, seed, unnest(range(n)) AS portfolio_id FROM params
  WHERE request_id IN (SELECT request_id FROM mu)),
draws AS (
  SELECT c.request_id, c.portfolio_id, m.symbol,
         (('0x' || substr(md5(c.seed || '|' || c.portfolio_id || '|' || m.symbol), 1, 13))::BIGINT
           + 0.5) / 4503599627370496.0 AS u
  FROM cand c JOIN mu m USING (request_id))
SELECT request_id, portfolio_id, symbol,
       u / sum(u) OVER (PARTITION BY request_id, portfolio_id) AS weight
FROM draws
"""

SCORED_SQL = f"""
WITH w AS ({CANDIDATE_WEIGHTS_SQL}),
mu AS ({MEAN_RETURNS_SQL}),
cov AS ({COVARIANCE_SQL}),
ret AS (
  SELECT w.request_id, w.portfolio_id, 252 * sum(w.weight * mu.mean_return) AS portfolio_return
  FROM w JOIN mu USING (request_id, symbol) GROUP BY 1, 2),
var AS (
  SELECT a.request_id, a.portfolio_id, sum(a.weight * b.weight * c.covariance) AS v
  FROM w a JOIN w b ON a.request_id = b.request_id AND a.portfolio_id = b.portfolio_id
  JOIN cov c ON c.request_id = a.request_id AND c.symbol_a = a.symbol AND c.symbol_b = b.symbol
  GROUP BY 1, 2),
rf AS (SELECT request_id, coalesce(risk_free_rate, 0.018) AS rf FROM analysis_requests)
SELECT ret.request_id, ret.portfolio_id, ret.portfolio_return, sqrt(252 * var.v) AS portfolio_std_dev,
       (ret.portfolio_return - rf.rf) / nullif(sqrt(252 * var.v), 0) AS sharpe_ratio
FROM ret JOIN var USING (request_id, portfolio_id) JOIN rf USING (request_id)
"""

PORTFOLIO_PERFORMANCE_SQL = f"""
SELECT request_id, portfolio_id, portfolio_return, portfolio_std_dev FROM ({SCORED_SQL})
"""

BEST_SHARPE_SQL = f"""
SELECT request_id, portfolio_id, portfolio_return, portfolio_std_dev, sharpe_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sharpe_ratio DESC, portfolio_id)
    AS rn
  FROM ({SCORED_SQL}) WHERE sharpe_ratio IS NOT NULL)
WHERE rn = 1
"""

EXTREMES_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT request_id, portfolio_id, portfolio_return, portfolio_std_dev, sharpe_ratio, pick FROM (
  SELECT *, 'max_return' AS pick, row_number() OVER (PARTITION BY request_id
         ORDER BY portfolio_return DESC, portfolio_id) AS rn
  FROM s WHERE portfolio_return IS NOT NULL
  UNION ALL
  SELECT *, 'min_variance' AS pick, row_number() OVER (PARTITION BY request_id
         ORDER BY portfolio_std_dev, portfolio_id) AS rn
  FROM s WHERE portfolio_std_dev IS NOT NULL)
WHERE rn = 1
"""

OPTIMAL_ALLOCATION_SQL = f"""
SELECT w.request_id, w.symbol AS asset, round_even(w.weight * 100, 0) AS allocation
FROM ({CANDIDATE_WEIGHTS_SQL}) w JOIN ({BEST_SHARPE_SQL}) b USING (request_id, portfolio_id)
"""

OPTIMAL_METRICS_SQL = f"""
WITH b AS ({BEST_SHARPE_SQL})
SELECT request_id, 'portfolio_std_dev' AS metric, round_even(portfolio_std_dev * 100, 0) / 100 AS value
FROM b
UNION ALL SELECT request_id, 'portfolio_return', round_even(portfolio_return * 100, 0) / 100 FROM b
UNION ALL SELECT request_id, 'sharpe_ratio', round_even(sharpe_ratio * 100, 0) / 100 FROM b
"""

FRONTIER_REPORT_SQL = f"""
WITH b AS ({BEST_SHARPE_SQL})
SELECT a.request_id, a.asset, a.allocation,
       round_even(b.portfolio_return * 100, 0) / 100 AS portfolio_return,
       round_even(b.portfolio_std_dev * 100, 0) / 100 AS portfolio_std_dev,
       round_even(b.sharpe_ratio * 100, 0) / 100 AS sharpe_ratio
FROM ({OPTIMAL_ALLOCATION_SQL}) a JOIN b USING (request_id)
"""

HISTORICAL_VALUES_SQL = f"""
WITH w AS (
  SELECT w.request_id, w.symbol, w.weight
  FROM ({CANDIDATE_WEIGHTS_SQL}) w JOIN ({BEST_SHARPE_SQL}) b USING (request_id, portfolio_id)),
daily AS (
  SELECT k.request_id, k.date, sum(w.weight * k.ret) AS r
  FROM ({FRONTIER_RETURNS_SQL}) k JOIN w USING (request_id, symbol) GROUP BY 1, 2)
SELECT request_id, date,
       10000 * product(1 + r) OVER (PARTITION BY request_id ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM daily
"""
