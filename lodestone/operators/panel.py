"""Returns panels for dashboard analysis requests.

A request names a basket of symbols (typed by hand: any case, padded,
repeated, unknown) and an interval.  Its panel is built on a shared calendar:
the union of the dates on which any of its symbols has a close.  A symbol
without a close on a calendar date carries its previous close forward, so a
gap gives a zero return rather than a hole, and a symbol that has no close on
the first calendar date (or a zero previous close) cannot produce a return
everywhere and is dropped from the panel, with the reason reported.

The closes are shuffled once, by request, with a symbol's whole history in one
row, as a row per date would repeat the request and the symbol each time.
Everything after that runs on those partitions: the calendar is a
``dense_rank`` of the dates within the request, the rows of a symbol's gaps are
generated from its last close up to its next one (``sequence`` + ``explode``),
and the dates of generated rows are filled in by a window over the calendar
index.  No self join is needed, and every window runs over one request (or one
request and symbol), whose size is bounded by its calendar and symbol count,
not by the data volume.

A request for very many symbols is dealt over several slices, each of them a
panel of its own with a copy of the request's calendar.

A panel can hold several independent groups per request (``role``): each group
has its own calendar.  The portfolio-analysis jobs use this to compute the
basket and its benchmark in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions import clean_symbol
from lodestone.operators.joins import spread_join
from lodestone.operators.prices import ANALYSIS_START

PORTFOLIO_PAGE = "portfolio_analysis"
FRONTIER_PAGE = "efficient_frontier"
DEFAULT_BENCHMARK = "VQX"
MEMBER = "member"
BENCHMARK = "benchmark"
# Symbols of one request whose panel is built by one task.
SYMBOLS_PER_SLICE = 500
# Series (a symbol of a request) per task.  Each brings its whole history, so a task's memory
# stays the same however many requests there are.
SERIES_PER_TASK = 250


def requests_on_page(requests: DataFrame, page: str | None) -> DataFrame:
    return requests if page is None else requests.where(F.col("page") == page)


def request_symbols(requests: DataFrame) -> DataFrame:
    """Distinct cleaned symbols of each request: ``(request_id, symbol)``."""
    return (requests
            .select("request_id", F.explode_outer("symbols").alias("raw"))
            .select("request_id", clean_symbol("raw").alias("symbol"))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .distinct())


def member_wanted(requests: DataFrame) -> DataFrame:
    """``(request_id, role, symbol, interval)`` for each request's basket."""
    return (request_symbols(requests)
            .join(requests.select("request_id", "interval"), "request_id")
            .select("request_id", F.lit(MEMBER).alias("role"), "symbol", "interval"))


def benchmark_wanted(requests: DataFrame) -> DataFrame:
    """``(request_id, role, symbol, interval)`` for each request's benchmark
    (cleaned, the default fund when absent)."""
    symbol = F.coalesce(clean_symbol("benchmark"), F.lit(DEFAULT_BENCHMARK))
    return requests.select("request_id", F.lit(BENCHMARK).alias("role"), symbol.alias("symbol"),
                           "interval")


def request_series(bars: DataFrame, wanted: DataFrame, start: str = ANALYSIS_START,
                   partition_by=("request_id",), partitions: int | None = None, monthly: bool = True) -> DataFrame:
    """Closes of the wanted symbols at each request's interval, partitioned by
    request: ``(request_id, role, symbol, date, close)``.

    '1d' keeps every stored close from ``start``; '1mo' keeps the month's latest
    close, dated the first of the month.  Both come from one pass: the rows are
    bucketed by day or month and the latest row of each bucket is kept.
    Where no request is ``monthly`` there is nothing to pick, as a symbol has one bar a day.
    A date column ``before`` in ``wanted`` leaves out the bars from that date on.
    Symbols wanted by many requests (the default benchmark is in every
    portfolio request) are salted so that their requests spread over many
    tasks; see :func:`lodestone.operators.joins.spread_join`.
    """
    daily = (bars.where(F.col("date") >= F.lit(start).cast("date")).groupBy("symbol")
             .agg(F.sort_array(F.collect_list(F.struct("date", F.col("price_close").alias("close")))).alias("_bars"))
             .select("symbol", F.col("_bars.date").alias("_dates"), F.col("_bars.close").alias("_closes")))
    bucket = (F.when(F.col("interval") == "1mo", F.trunc("date", "month"))
              .when(F.col("interval") == "1d", F.col("date")))
    rows = (spread_join(wanted, daily, "symbol", "request_id")
            .repartition(*[partitions] * (partitions is not None), *partition_by)
            .select(*wanted.columns, F.inline(F.arrays_zip(F.col("_dates").alias("date"), F.col("_closes").alias("close")))))
    if "before" in wanted.columns:
        rows = rows.where(F.col("date") < F.col("before"))
    rows = rows.withColumn("_bucket", bucket).where(F.col("_bucket").isNotNull())
    if not monthly:
        return rows.select("request_id", "role", "symbol", F.col("_bucket").alias("date"), "close")
    latest = Window.partitionBy("request_id", "role", "symbol", "_bucket").orderBy(F.desc("date"))
    return (rows.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .select("request_id", "role", "symbol", F.col("_bucket").alias("date"), "close"))


def series_partitions(spark: SparkSession, series: int) -> int:
    """Tasks for the panels of so many series."""
    return max(spark.sparkContext.defaultParallelism, -(-series // SERIES_PER_TASK))


def returns_panel(closes: DataFrame, group=("request_id", "role")) -> DataFrame:
    """The gap-filled panel of every group, with drop decisions.

    Input ``(*group, symbol, date, close)``, best partitioned by the first group
    column.  Output, one row per group, symbol and calendar date: ``close``
    (NULL on a gap), ``filled`` (the carried-forward close), ``ret`` (the
    fractional change from the previous calendar date, NULL on the first),
    ``is_first``, ``kept`` and, for dropped symbols, ``reason``.
    """
    g = list(group)
    calendar = Window.partitionBy(*g).orderBy("date")
    own = Window.partitionBy(*g, "symbol").orderBy("date")
    series = Window.partitionBy(*g, "symbol")
    x = (closes
         .withColumn("_idx", F.dense_rank().over(calendar))
         .withColumn("_ncal", F.max("_idx").over(Window.partitionBy(*g)))
         .withColumns({"_next": F.lead("_idx").over(own), "_prev_close": F.lag("close").over(own),
                       "_own_first": F.row_number().over(own) == 1}))
    # Each close covers its own calendar index up to the one before the
    # symbol's next close; the first close also covers the indices before it.
    first_j = F.when(F.col("_own_first"), F.lit(1)).otherwise(F.col("_idx"))
    last_j = F.coalesce(F.col("_next") - 1, F.col("_ncal"))
    # The symbol is judged by its closes, before gap rows are added: it is late without a close on
    # the first date, and broken where a later date's return cannot be divided.
    late = F.col("_own_first") & ((F.col("_idx") > 1) | F.col("close").isNull())
    broken = (((F.col("_idx") > 1) & F.try_divide("close", "_prev_close").isNull())
              | ((last_j > F.col("_idx")) & F.try_divide("close", "close").isNull()))
    x = x.withColumn("_fault", F.max(F.when(late, 2).when(broken, 1).otherwise(0)).over(series))
    x = x.withColumn("_j", F.explode(F.sequence(first_j, last_j)))
    real = F.col("_j") == F.col("_idx")
    filled = F.when(F.col("_j") >= F.col("_idx"), F.col("close"))
    prev_filled = (F.when(F.col("_j") > F.col("_idx"), F.col("close"))
                   .when(real, F.col("_prev_close")))
    is_first = F.col("_j") == 1
    ret = F.when(~is_first, F.try_divide(filled, prev_filled) - F.lit(1.0))
    x = x.select(*g, "symbol", "_j", F.when(real, F.col("date")).alias("_date"),
                 F.when(real, F.col("close")).alias("close"), filled.alias("filled"),
                 ret.alias("ret"), is_first.alias("is_first"), "_fault")
    return x.select(
        *g, "symbol", F.max("_date").over(Window.partitionBy(*g, "_j")).alias("date"), "close", "filled", "ret", "is_first",
        (F.col("_fault") == 0).alias("kept"),
        F.when(F.col("_fault") == 2, F.lit("late_start"))
        .when(F.col("_fault") == 1, F.lit("zero_price")).alias("reason"))


def wide_groups(wanted: DataFrame, symbols_per_slice: int = SYMBOLS_PER_SLICE) -> DataFrame:
    """Groups that want more symbols than one slice takes, with their number of ``slices``."""
    slices = F.ceil(F.count(F.lit(1)) / symbols_per_slice).cast("int")
    return wanted.groupBy("request_id", "role").agg(slices.alias("slices")).where("slices > 1")


def sliced_panel(closes: DataFrame, wide: DataFrame, partitions: int) -> DataFrame:
    """The same panel with the symbols of ``wide`` groups dealt over their slices.

    A slice sees only its own symbols, so it also gets the group's calendar: one
    row without a symbol for each date on which any symbol of the group has a
    close.
    """
    g = ["request_id", "role"]
    dealt = (closes.join(wide, g, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
             .withColumn("slice", F.pmod(F.xxhash64("symbol"), F.col("slices")).cast("int")))
    calendar = (dealt.where("slices > 1").select(*g, "slices", "date").distinct()
                .select(*g, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "date",
                        F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("double").alias("close")))
    rows = dealt.drop("slices").unionByName(calendar).repartition(partitions, "request_id", "slice")
    return returns_panel(rows, (*g, "slice")).where(F.col("symbol").isNotNull()).drop("slice")


def single_calendar_panel(closes: DataFrame) -> DataFrame:
    """The gap-filled panel of one group of many symbols: ``(symbol, date, close,
    filled, ret, is_first)``.

    With one group (a whole holdings book) the per-request layout would put
    every symbol in one task.  Here the calendar, one row per distinct date and
    so bounded by the length of the history, is indexed once and broadcast,
    and every window runs per symbol: gap rows are generated from each close up
    to the symbol's next one and get their dates back from the calendar index.
    """
    calendar = (closes.select("date").distinct()
                .withColumn("_idx", F.row_number().over(Window.orderBy("date")))
                .withColumn("_ncal", F.count(F.lit(1)).over(Window.partitionBy())))
    own = Window.partitionBy("symbol").orderBy("date")
    x = (closes.join(F.broadcast(calendar), "date")
         .withColumn("_next", F.lead("_idx").over(own))
         .withColumn("_prev_close", F.lag("close").over(own))
         .withColumn("_own_first", F.row_number().over(own) == 1))
    first_j = F.when(F.col("_own_first"), F.lit(1)).otherwise(F.col("_idx"))
    last_j = F.coalesce(F.col("_next") - 1, F.col("_ncal"))
    x = x.withColumn("_j", F.explode(F.sequence(first_j, last_j)))
    real = F.col("_j") == F.col("_idx")
    filled = F.when(F.col("_j") >= F.col("_idx"), F.col("close"))
    prev_filled = (F.when(F.col("_j") > F.col("_idx"), F.col("close"))
                   .when(real, F.col("_prev_close")))
    is_first = F.col("_j") == 1
    ret = F.when(~is_first, F.try_divide(filled, prev_filled) - F.lit(1.0))
    rows = x.select("symbol", "_j", F.when(real, F.col("close")).alias("close"),
                    filled.alias("filled"), ret.alias("ret"), is_first.alias("is_first"))
    dates = calendar.select(F.col("_idx").alias("_j"), "date")
    return (rows.join(F.broadcast(dates), "_j")
            .select("symbol", "date", "close", "filled", "ret", "is_first"))


def kept_returns(panel: DataFrame, role: str = MEMBER) -> DataFrame:
    """Returns of the kept symbols of one role on every calendar date but the first."""
    return (panel.where((F.col("role") == role) & F.col("kept") & ~F.col("is_first"))
            .select("request_id", "symbol", "date", "ret"))


def dropped_symbols(panel: DataFrame) -> DataFrame:
    """One row per dropped (request, symbol) of the baskets, with the reason."""
    return (panel.where((F.col("role") == MEMBER) & ~F.col("kept"))
            .select("request_id", "symbol", "reason").distinct())


def request_panel(bars: DataFrame, requests: DataFrame, page: str | None = None,
                  with_benchmark: bool = False, start: str = ANALYSIS_START) -> DataFrame:
    """Stored bars to the panel of every request on ``page`` (all pages when None);
    with ``with_benchmark`` each request's benchmark is a second group."""
    reqs = requests_on_page(requests, page)
    wanted = member_wanted(reqs)
    if with_benchmark:
        wanted = wanted.unionByName(benchmark_wanted(reqs))
    return wanted_panel(bars, wanted, start)


def wanted_panel(bars: DataFrame, wanted: DataFrame, start: str = ANALYSIS_START,
                 symbols_per_slice: int = SYMBOLS_PER_SLICE) -> DataFrame:
    """Stored bars to the panel of the ``wanted`` symbols (``request_id``, ``role``, ``symbol``, ``interval``).

    As long as no request wants more than ``symbols_per_slice`` symbols, all of a
    request stays in one task and needs one shuffle.
    """
    series, largest, monthly = (
        wanted.groupBy("request_id", "role").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("interval") == "1mo").alias("monthly"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0)), F.max("monthly")).first())
    partitions = series_partitions(wanted.sparkSession, series)
    if largest <= symbols_per_slice:
        return returns_panel(request_series(bars, wanted, start, partitions=partitions, monthly=bool(monthly)))
    closes = request_series(bars, wanted, start, ("request_id", "symbol"), partitions, bool(monthly))
    return sliced_panel(closes, wide_groups(wanted, symbols_per_slice), partitions)
