"""Mean-variance scoring of random long-only allocations, for many requests at once.

Each frontier request gets one *moments row*: its kept symbols in ascending
order, their mean daily returns and the flattened sample covariance matrix
(k x k, row-major in the same order).  Candidates are generated from that row
alone, so no candidate is ever joined against the covariance table.  Jobs draw
and score whole chunks of candidates as arrays.  :func:`scored_candidates` says the same
in column expressions and keeps each candidate's weights beside its figures.

Candidate weights are a pure function of ``(seed, portfolio_id, symbol)``:
``u = (first 13 hex digits of MD5('seed|portfolio_id|symbol') + 0.5) / 2**52``
normalised to sum to 1.  They do not depend on partitioning, and the winning
candidate's weights are re-derived from its id instead of being joined back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions import round_half_even, unit_uniform
from lodestone.functions.draws import uniform_rows

TRADING_DAYS = 252
DEFAULT_CANDIDATES = 10_000
DEFAULT_RISK_FREE = 0.018
# Candidates generated by one task before the work is spread over the cluster.
CANDIDATE_CHUNK = 1024
# Candidates of one task.  Picking the best ones sorts a task's candidates, so its memory stays
# the same however many requests there are.
CANDIDATES_PER_TASK = 2**20
# Candidates drawn as one array, fewer for requests with many symbols.
CANDIDATES_PER_ARRAY = 2**14
WEIGHTS_PER_ARRAY = 2**22
# Calendar days whose returns are multiplied as one matrix: about a thousand trading days.
DAYS_PER_BLOCK = 1461


def mean_returns(kept: DataFrame) -> DataFrame:
    """Arithmetic mean return per (request, symbol)."""
    return kept.groupBy("request_id", "symbol").agg(F.avg("ret").alias("mean_return"))


def co_moments(kept: DataFrame) -> DataFrame:
    """Per request and kept symbol: its ``mean``, the request's ``symbols`` in ascending
    order and the sample covariances (n - 1) with each, in that order.

    The dates are cut into blocks.  A task takes a block's returns as one matrix
    and multiplies it with itself, and the blocks' products add up, so only
    one row per symbol and block crosses the shuffle, however many dates there
    are.  A block's returns are taken from their mean in the block first, which
    keeps the sums small; how far the blocks' means lie apart is added after.
    Kept symbols have a return on every date of their request.  A single
    observation gives NULL.
    """
    dated = kept.select("request_id", "symbol", "ret", "date", F.floor(F.unix_date("date") / DAYS_PER_BLOCK).alias("block"))

    def multiply(block: pa.Table) -> pa.Table:
        block = block.sort_by([("symbol", "ascending"), ("date", "ascending")])
        symbols = block["symbol"].unique()
        rets = block["ret"].to_numpy().reshape(len(symbols), -1)  # one row per symbol, one column per date
        means = rets.mean(axis=1)
        apart = rets - means[:, None]
        heads = block.slice(0, 1).take(pa.array(np.zeros(len(symbols), int)))
        return pa.table({
            "request_id": heads["request_id"], "symbol": symbols, "block": heads["block"],
            "n": pa.array(np.full(len(symbols), rets.shape[1])), "mean": pa.array(means),
            "symbols": pa.array([symbols.to_pylist()] * len(symbols), pa.list_(pa.string())),
            "means": pa.array([means] * len(symbols), pa.list_(pa.float64())),
            "products": pa.array(list(apart @ apart.T), pa.list_(pa.float64()))})

    parts = dated.groupBy("request_id", "block").applyInArrow(
        multiply, f"request_id {kept.schema['request_id'].dataType.simpleString()}, symbol string, block long, "
                  "n long, mean double, symbols array<string>, means array<double>, products array<double>")

    def total(values) -> Column:
        """The sum over the blocks of the arrays ``values(block)``."""
        return F.aggregate(F.slice("_b", 2, F.greatest(F.size("_b") - 1, F.lit(0))), values(F.col("_b")[0]),
                           lambda acc, b: F.zip_with(acc, values(b), lambda p, q: p + q))

    def about_mean(b: Column) -> Column:
        """A block's products about the means of all dates instead of its own."""
        shift = b["n"] * (b["mean"] - F.col("mean"))
        shifts = F.zip_with(b["means"], "_means", lambda own, overall: shift * (own - overall))
        return F.zip_with(b["products"], shifts, lambda p, q: p + q)

    blocks = F.array_sort(F.collect_list(F.struct("block", "n", "mean", "means", "products")))
    return (parts.groupBy("request_id", "symbol")
            .agg(F.first("symbols").alias("symbols"), F.sum("n").alias("_n"), blocks.alias("_b"))
            .withColumn("_means", F.transform(total(lambda b: F.transform(b["means"], lambda m: m * b["n"])), lambda s: s / F.col("_n")))
            .withColumn("mean", F.col("_means")[F.array_position("symbols", F.col("symbol")).cast("int") - 1])
            .select("request_id", "symbol", "mean", "symbols",
                    F.transform(total(about_mean), lambda x: F.try_divide(x, F.col("_n") - 1)).alias("covariances")))


def covariance_matrix(kept: DataFrame) -> DataFrame:
    """Sample covariance of every ordered pair of a request's kept symbols."""
    return co_moments(kept).select("request_id", F.col("symbol").alias("symbol_a"), F.inline(F.arrays_zip(
        F.col("symbols").alias("symbol_b"), F.col("covariances").alias("covariance"))))


def moments(kept: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request with kept symbols: parameters, ``symbols``, ``mu``, ``cov``, ``k``.

    Arrays are bounded by the request's symbol count (``k`` and ``k*k``).
    """
    rows = (co_moments(kept).groupBy("request_id")
            .agg(F.array_sort(F.collect_list(F.struct("symbol", "mean", "covariances"))).alias("_p")))
    params = requests.select(
        "request_id",
        F.coalesce(F.col("seed"), F.lit(0)).cast("bigint").alias("seed"),
        F.coalesce(F.col("num_portfolios"), F.lit(DEFAULT_CANDIDATES)).cast("bigint")
        .alias("num_portfolios"),
        F.coalesce(F.col("risk_free_rate"), F.lit(DEFAULT_RISK_FREE)).cast("double")
        .alias("risk_free_rate"))
    return (params.join(rows, "request_id")
            .select("request_id", "seed", "num_portfolios", "risk_free_rate",
                    F.col("_p.symbol").alias("symbols"), F.col("_p.mean").alias("mu"),
                    F.flatten("_p.covariances").alias("cov"), F.size("_p").alias("k")))


def with_candidate_weights(rows: DataFrame, out: str = "weights") -> DataFrame:
    """Add the normalised hash-derived weights of each row's candidate
    (``seed``, ``portfolio_id``), aligned with its ``symbols``.

    The raw draws and their total are separate columns that the weights
    reference, so each MD5 draw is computed once per symbol.
    """
    prefix = F.concat(F.col("seed").cast("string"), F.lit("|"),
                      F.col("portfolio_id").cast("string"), F.lit("|"))
    rows = rows.withColumn("_u", F.transform("symbols", lambda s: unit_uniform(F.concat(prefix, s))))
    rows = rows.withColumn("_u_total", F.aggregate("_u", F.lit(0.0), lambda acc, x: acc + x))
    return (rows.withColumn(out, F.transform("_u", lambda x: x / F.col("_u_total")))
            .drop("_u", "_u_total"))


def _dot(xs: Column, ys: Column) -> Column:
    return F.aggregate(F.zip_with(xs, ys, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _quadratic_form(w: Column, cov: Column, k: Column) -> Column:
    """``w' C w`` with ``C`` flattened row-major as ``k * k`` values."""
    return F.aggregate(
        F.zip_with(w, F.sequence(F.lit(0), k - 1), lambda x, i: x * _dot(w, F.slice(cov, i * k + 1, k))),
        F.lit(0.0), lambda acc, v: acc + v)


def spread_partitions(df: DataFrame) -> int:
    """Partition count for spreading generated work over every core.

    The rows that seed generated work (one per request or chunk) are tiny, so
    adaptive execution would coalesce a plain repartition of them into one
    partition; an explicit count keeps the expansion spread out.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, 1) * 2


def candidates(moment_rows: DataFrame, chunk: int = CANDIDATE_CHUNK) -> DataFrame:
    """Every candidate id of every request, spread evenly over the cluster.

    A request first expands to chunks of ``chunk`` ids; the chunks are
    repartitioned before they expand to ids, so a request with a huge
    candidate count is not generated by a single task.
    """
    return (_chunks(moment_rows, F.lit(chunk)).withColumn("portfolio_id", F.explode(F.sequence("_first", "_last")))
            .drop("_first", "_last"))


def _chunks(moment_rows: DataFrame, size: Column) -> DataFrame:
    """The requests once per chunk of candidates, with the chunk's ``_first`` and ``_last`` id."""
    size = size.cast("bigint")
    total = moment_rows.agg(F.sum(F.greatest("num_portfolios", F.lit(0)))).first()[0] or 0
    tasks = max(spread_partitions(moment_rows), -(-total // CANDIDATES_PER_TASK))
    return (moment_rows.where(F.col("num_portfolios") > 0)
            .withColumn("_first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("num_portfolios") - 1, size)))
            .withColumn("_last", F.least(F.col("_first") + size, F.col("num_portfolios")) - 1)
            .repartition(tasks, "request_id", "_first"))


def _drawn(moment_rows: DataFrame, columns: list[str], finish, schema: str) -> DataFrame:
    """``finish(row, request, ids, weights)`` for every chunk of candidates, whose weights (one row per
    symbol, one column per id) are drawn as one array.  The values are those of :func:`with_candidate_weights`."""
    size = F.greatest(F.lit(1), F.least(F.lit(CANDIDATES_PER_ARRAY), F.floor(F.lit(WEIGHTS_PER_ARRAY) / F.size("symbols"))))

    def draw(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                r = row.to_pylist()[0]
                ids = np.arange(r["_first"], r["_last"] + 1)
                texts = ids.astype(f"S{len(str(r['_last']))}")
                u = uniform_rows(f"{r['seed']}|", texts, [f"|{s}" for s in r["symbols"]])
                yield from finish(row, r, ids, u / sum(u))

    key = moment_rows.schema["request_id"].dataType.simpleString()
    chunks = _chunks(moment_rows.select("request_id", "seed", "num_portfolios", "symbols", *columns), size)
    return chunks.mapInArrow(draw, f"request_id {key}, portfolio_id long, {schema}")


def weighted_candidates(moment_rows: DataFrame) -> DataFrame:
    """Every candidate with its weights: ``(request_id, portfolio_id, symbols, weights)``."""
    def finish(row, r, ids, weights):
        repeated = row.select(["request_id", "symbols"]).take(pa.array(np.zeros(len(ids), int)))
        offsets = np.arange(0, weights.size + 1, len(weights), dtype="int32")
        yield pa.RecordBatch.from_arrays(
            [repeated["request_id"], pa.array(ids), repeated["symbols"], pa.ListArray.from_arrays(offsets, weights.T.ravel())],
            ["request_id", "portfolio_id", "symbols", "weights"])

    return _drawn(moment_rows, [], finish, "symbols array<string>, weights array<double>")


def _scores(r: dict, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Annualised return, volatility and Sharpe ratio of drawn candidates.  Where the volatility is 0, the ratio means nothing.

    Sums run in the order of :func:`scored_candidates`, so both give the same figures.
    """
    cov = np.array(r["cov"]).reshape(len(weights), -1)
    ret = TRADING_DAYS * sum(w * m for w, m in zip(weights, r["mu"]))
    with np.errstate(all="ignore"):
        std = np.sqrt(TRADING_DAYS * sum(w * sum(v * c for v, c in zip(weights, line)) for w, line in zip(weights, cov)))
        return ret, std, (ret - r["risk_free_rate"]) / std


_SCORES = "portfolio_return double, portfolio_std_dev double, sharpe_ratio double"


def candidate_cloud(moment_rows: DataFrame) -> DataFrame:
    """The figures of :func:`scored_candidates` for every candidate, without its weights."""
    def finish(row, r, ids, weights):
        single = None in r["cov"]  # a single date: a return, but no volatility
        ret, std, sharpe = _scores({**r, "cov": [0.0] * len(r["cov"])} if single else r, weights)
        repeated = row["request_id"].take(pa.array(np.zeros(len(ids), int)))
        yield pa.RecordBatch.from_arrays(
            [repeated, pa.array(ids), pa.array(ret), pa.array(std, mask=np.full(len(ids), single)), pa.array(sharpe, mask=std == 0)],
            list(METRICS))

    return _drawn(moment_rows, ["mu", "cov", "risk_free_rate"], finish, _SCORES)


def leading_candidates(moment_rows: DataFrame) -> DataFrame:
    """The best-Sharpe candidate of every chunk, after scoring all of them, for :func:`best_sharpe`."""
    def finish(row, r, ids, weights):
        if None in r["cov"]:  # a single date: no volatility, so no ratio
            return
        ret, std, sharpe = _scores(r, weights)
        some = np.flatnonzero(std != 0)
        if len(some):
            best = some[[np.argmax(sharpe[some])]]  # the first of equals; NaN counts as the largest, as in Spark
            yield pa.RecordBatch.from_arrays(
                [row["request_id"], *(pa.array(x[best]) for x in (ids, ret, std, sharpe))], list(METRICS))

    return _drawn(moment_rows, ["mu", "cov", "risk_free_rate"], finish, _SCORES)


def scored_candidates(moment_rows: DataFrame, chunk: int = CANDIDATE_CHUNK) -> DataFrame:
    """Every candidate with weights, annualised return, volatility and Sharpe ratio.

    return = 252 * w'mu; volatility = sqrt(252 * w'Cw); Sharpe = (return - rf) /
    volatility, NULL when the volatility is 0.
    """
    c = with_candidate_weights(candidates(moment_rows, chunk))
    ret = F.lit(float(TRADING_DAYS)) * _dot(F.col("weights"), F.col("mu"))
    std = F.sqrt(F.lit(float(TRADING_DAYS)) * _quadratic_form(F.col("weights"), F.col("cov"),
                                                              F.col("k")))
    c = (c.withColumn("portfolio_return", ret).withColumn("portfolio_std_dev", std)
         .withColumn("sharpe_ratio", F.try_divide(F.col("portfolio_return") -
                                                  F.col("risk_free_rate"),
                                                  F.col("portfolio_std_dev"))))
    return c


def explode_weights(scored: DataFrame) -> DataFrame:
    """Candidate weights in long form: ``(request_id, portfolio_id, symbol, weight)``."""
    return (scored.select("request_id", "portfolio_id",
                          F.inline(F.arrays_zip(F.col("symbols").alias("symbol"),
                                                F.col("weights").alias("weight")))))


METRICS = ("request_id", "portfolio_id", "portfolio_return", "portfolio_std_dev", "sharpe_ratio")


def best_sharpe(scored: DataFrame) -> DataFrame:
    """Per request, the candidate with the largest Sharpe ratio; NULL ratios are
    ignored and ties go to the lowest id.  ``max`` over a struct is a partial
    aggregate, so each partition ships one finalist per request."""
    ranked = F.struct(F.col("sharpe_ratio").alias("_o"), (-F.col("portfolio_id")).alias("_t"),
                      *[F.col(c) for c in METRICS[1:]])
    best = F.max(F.when(F.col("sharpe_ratio").isNotNull(), ranked)).alias("_b")
    return (scored.groupBy("request_id").agg(best)
            .where(F.col("_b").isNotNull())
            .select("request_id", *[F.col(f"_b.{c}").alias(c) for c in METRICS[1:]]))


def extremes(scored: DataFrame) -> DataFrame:
    """Per request, the highest-return and the lowest-volatility candidates
    (pick 'max_return' and 'min_variance'); NULLs ignored, ties to the lowest id."""
    fields = [F.col(c) for c in METRICS[1:]]
    top = F.max(F.when(F.col("portfolio_return").isNotNull(),
                       F.struct(F.col("portfolio_return").alias("_o"),
                                (-F.col("portfolio_id")).alias("_t"), *fields)))
    low = F.min(F.when(F.col("portfolio_std_dev").isNotNull(),
                       F.struct(F.col("portfolio_std_dev").alias("_o"),
                                F.col("portfolio_id").alias("_t"), *fields)))
    picks = scored.groupBy("request_id").agg(top.alias("max_return"), low.alias("min_variance"))
    stacked = picks.select("request_id", F.explode(F.array(
        F.struct(F.lit("max_return").alias("pick"), F.col("max_return").alias("c")),
        F.struct(F.lit("min_variance").alias("pick"), F.col("min_variance").alias("c")))).alias("p"))
    return (stacked.where(F.col("p.c").isNotNull())
            .select("request_id", *[F.col(f"p.c.{c}").alias(c) for c in METRICS[1:]],
                    F.col("p.pick").alias("pick")))


def best_weights(best: DataFrame, moment_rows: DataFrame) -> DataFrame:
    """The winning candidate's weights, re-derived from its id:
    ``(request_id, portfolio_id, symbols, weights)``."""
    rows = best.select("request_id", "portfolio_id").join(
        moment_rows.select("request_id", "seed", "symbols"), "request_id")
    return with_candidate_weights(rows).select("request_id", "portfolio_id", "symbols", "weights")


def allocation_table(weights: DataFrame) -> DataFrame:
    """Whole-percent allocation per asset: ``rint(weight * 100)``, halves to even."""
    long = weights.select("request_id", F.inline(F.arrays_zip(
        F.col("symbols").alias("asset"), F.col("weights").alias("weight"))))
    return long.select("request_id", "asset",
                       round_half_even(F.col("weight") * F.lit(100.0)).alias("allocation"))


def metrics_table(best: DataFrame) -> DataFrame:
    """The winner's three metrics, two decimals, one row per metric."""
    names = ("portfolio_std_dev", "portfolio_return", "sharpe_ratio")
    return best.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), round_half_even(F.col(n), 2).alias("value"))
        for n in names])).alias("m")).select("request_id", "m.metric", "m.value")
