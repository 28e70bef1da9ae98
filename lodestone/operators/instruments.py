"""Contracts, broker price histories and index members as keyed tables.

Broker replies arrive as JSON text or nested records; they are flattened with
``from_json`` and generators (``posexplode``/``inline``), all inside the JVM.
Keys are MD5 hashes of the natural key's text, and loads keep the earliest
delivery of every key with a grouped ``min`` over a struct, so repeated
replies are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions import clean_symbol, hashed_id, utc_date, utc_iso_seconds

CONTRACT_BODY_SCHEMA = (
    "map<string, array<struct<name: string, chineseName: string, assetClass: string, "
    "contracts: array<struct<conid: bigint, exchange: string, isUS: boolean>>>>>")
CONTRACT_COLUMNS = ("id", "conid", "symbol", "name", "chinese_name", "asset_class", "exchange",
                    "is_us", "_ts")

# Header text of the index page -> stored member column.
MEMBER_HEADERS = {
    "Symbol": "symbol",
    "Security": "security",
    "SEC filings": "sec_filings",
    "GICS Sector": "gics_sector",
    "GICS Sub-Industry": "gics_sub_industry",
    "Headquarters Location": "headquarters_location",
    "Date added": "date_added",
    "Date first added": "date_first_added",
    "CIK": "cik",
    "Founded": "founded",
}
MEMBER_COLUMNS = ("id",) + tuple(MEMBER_HEADERS.values()) + ("_ts",)


# ---- contracts ---------------------------------------------------------------

def parse_replies(replies: DataFrame) -> DataFrame:
    """Replies with the parsed body ``payload`` (NULL when the body is not one valid JSON object).

    The body is read as the only element of an array, so text after the object is noticed.
    """
    found = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{CONTRACT_BODY_SCHEMA}>",
                        {"allowSingleQuotes": "false"})
    return replies.withColumn("payload", F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def unparsable_replies(parsed: DataFrame) -> DataFrame:
    """Replies whose body is not a valid JSON object: the load's quarantine."""
    return (parsed.where(F.col("payload").isNull())
            .select("reply_id", "requested_at", F.lit("invalid_json_object").alias("reason")))


def flatten_contracts(parsed: DataFrame) -> DataFrame:
    """One row per listed contract of every reply, with its position in the body
    (``key_pos``, ``entry_pos``, ``contract_pos``) and the reply's time."""
    keys = parsed.select("reply_id", "requested_at",
                         F.posexplode("payload").alias("key_pos", "symbol", "entries"))
    entries = keys.select("reply_id", "requested_at", "key_pos", "symbol",
                          F.posexplode("entries").alias("entry_pos", "entry"))
    contracts = entries.select("reply_id", "requested_at", "key_pos", "symbol", "entry_pos",
                               "entry", F.posexplode("entry.contracts").alias("contract_pos", "c"))
    return contracts.select(
        "reply_id", "requested_at", "key_pos", "entry_pos", "contract_pos", "symbol",
        F.col("entry.name").alias("name"), F.col("entry.chineseName").alias("chinese_name"),
        F.col("entry.assetClass").alias("asset_class"), F.col("c.conid").alias("conid"),
        F.col("c.exchange").alias("exchange"), F.col("c.isUS").alias("is_us"))


def unreadable_contracts(flat: DataFrame) -> DataFrame:
    """Listed contracts without a readable ``conid``, which cannot be keyed."""
    return (flat.where(F.col("conid").isNull())
            .select("reply_id", "key_pos", "entry_pos", "contract_pos", "symbol", F.lit("unreadable_conid").alias("reason")))


def contract_candidates(flat: DataFrame) -> DataFrame:
    """Listed contracts keyed by the MD5 of the conid's decimal text, symbol cleaned."""
    return (flat.where(F.col("conid").isNotNull())
            .withColumn("symbol", clean_symbol("symbol"))
            .withColumn("id", hashed_id(F.col("conid").cast("string"))))


def earliest_listing() -> F.Column:
    """``min`` over (reply time, reply id, position in body, fields): the earliest listing."""
    return F.min(F.struct("requested_at", "reply_id", "key_pos", "entry_pos", "contract_pos",
                          "conid", "symbol", "name", "chinese_name", "asset_class", "exchange",
                          "is_us")).alias("b")


def listing_columns(best: DataFrame) -> DataFrame:
    return best.select("id", "b.conid", "b.symbol", "b.name", "b.chinese_name", "b.asset_class",
                       "b.exchange", "b.is_us", F.col("b.requested_at").alias("_ts"))


def contract_rows(flat: DataFrame) -> DataFrame:
    """One keyed row per contract: the earliest reply wins, ties to the lowest
    reply id and then the first position in the body."""
    return listing_columns(contract_candidates(flat).groupBy("id").agg(earliest_listing()))


def us_contract_ids(contracts: DataFrame, symbols=None) -> DataFrame:
    """Distinct ids of US-listed contracts, optionally for some symbols only;
    ``None`` or an empty list selects every symbol."""
    rows = contracts.where(F.col("is_us") == F.lit(True))
    if symbols:
        wanted = sorted({s.strip().upper() for s in symbols})
        rows = rows.where(F.col("symbol").isin(wanted))
    return rows.select("conid").distinct()


# ---- broker price histories ---------------------------------------------------

def flatten_broker_bars(replies: DataFrame) -> DataFrame:
    """One keyed row per bar of every reply; price and volume factors are carried,
    never applied."""
    bars = replies.select("conid", "symbol", "text", "priceFactor", "volumeFactor", "serverId",
                          "timePeriod", "barLength", "points", F.explode("data").alias("b"))
    when = F.timestamp_millis(F.col("b.t"))
    return bars.select(
        hashed_id(F.col("conid").cast("string"), utc_iso_seconds(when)).alias("id"),
        "conid", "symbol", "text", when.alias("datetime"),
        F.col("b.o").alias("price_open"), F.col("b.c").alias("price_close"),
        F.col("b.h").alias("price_high"), F.col("b.l").alias("price_low"),
        F.col("b.v").alias("volume"), "priceFactor", "volumeFactor", "serverId", "timePeriod",
        "barLength", "points")


def valid_broker_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: a bar needs an id, a time, four prices and a volume."""
    ok = F.col("id").isNotNull() & F.col("datetime").isNotNull()
    for c in ("price_open", "price_close", "price_high", "price_low", "volume"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    ok = F.coalesce(ok, F.lit(False))
    return bars.where(ok), bars.where(~ok)


def one_bar_each(bars: DataFrame) -> DataFrame:
    """One row per id, whole as some reply gave it.

    Replies that overlap repeat a bar under other headers and nothing tells which
    came first, so the least row is taken: the same one on every run.
    """
    rest = [c for c in bars.columns if c != "id"]
    return bars.groupBy("id").agg(F.min(F.struct(*rest)).alias("b")).select("id", "b.*").select(*bars.columns)


# ---- index members -------------------------------------------------------------

def member_candidates(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per member row of every page whose first table is complete, with
    the mapped columns (empty cells as NULL), the fetch time and the row position."""
    complete = cells.where(F.col("table_closed") & (F.col("row_no") > 0))
    value = F.when(F.col("cell") != "", F.col("cell"))
    cols = [F.max(F.when(F.col("header") == header, value)).alias(name)
            for header, name in MEMBER_HEADERS.items()]
    rows = complete.groupBy("page_id", "row_no").agg(*cols)
    return rows.join(pages.select("page_id", "fetched_at"), "page_id")


def member_rows(candidates: DataFrame) -> DataFrame:
    """Keyed member rows: id = MD5 of security and the fetch day (UTC), so each
    fetch day is its own snapshot; the earliest fetch wins, then the lowest page
    id, then the first row in the page.  Rows lacking symbol or security are
    left to :func:`rejected_members`."""
    valid = candidates.where(F.col("symbol").isNotNull() & F.col("security").isNotNull())
    keyed = valid.withColumn("id", hashed_id("security", F.date_format(utc_date("fetched_at"),
                                                                      "yyyy-MM-dd")))
    fields = list(MEMBER_HEADERS.values())
    best = F.min(F.struct("fetched_at", "page_id", "row_no", *fields)).alias("b")
    return (keyed.groupBy("id").agg(best)
            .select("id", *[F.col(f"b.{c}").alias(c) for c in fields],
                    F.col("b.fetched_at").alias("_ts")))


def rejected_members(candidates: DataFrame) -> DataFrame:
    return (candidates.where(F.col("symbol").isNull() | F.col("security").isNull())
            .select("page_id", "row_no", F.lit("missing_symbol_or_security").alias("reason")))


def broken_pages(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages without a complete first table: quarantined by the member load."""
    complete = cells.where(F.col("table_closed")).select("page_id").distinct()
    return (pages.select("page_id").join(complete, "page_id", "left_anti")
            .withColumn("reason", F.lit("no_complete_first_table")))


def member_symbols(members: DataFrame) -> DataFrame:
    return members.select(clean_symbol("symbol").alias("symbol")).where(
        F.col("symbol") != "").distinct()


def snapshot_changes(members: DataFrame) -> DataFrame:
    """Symbols added and removed between consecutive snapshot days.

    Each day's member set is compared with the previous day's by relabelling
    the previous day's members with the day that follows it and doing one
    full outer join on (day, symbol).  Only the list of distinct fetch days
    (one row per day) is ordered as a whole.
    """
    daily = (members.select(utc_date("_ts").alias("day"), clean_symbol("symbol").alias("symbol"))
             .where(F.col("symbol") != "").distinct())
    days = (daily.select("day").distinct()
            .withColumn("prev_day", F.lag("day").over(Window.orderBy("day")))
            .where(F.col("prev_day").isNotNull()))
    today = (daily.join(days, "day")
             .select(F.col("day").alias("snapshot_date"), "symbol", F.lit(True).alias("now")))
    before = (daily.join(days.select(F.col("prev_day").alias("day"),
                                     F.col("day").alias("snapshot_date")), "day")
              .select("snapshot_date", "symbol", F.lit(True).alias("then")))
    both = today.join(before, ["snapshot_date", "symbol"], "full_outer")
    change = (F.when(F.col("now") & F.col("then").isNull(), F.lit("added"))
              .when(F.col("then") & F.col("now").isNull(), F.lit("removed")))
    return (both.select("snapshot_date", "symbol", change.alias("change"))
            .where(F.col("change").isNotNull()))


def latest_sectors(members: DataFrame) -> DataFrame:
    """Each member symbol's sector from its latest stored row that has one
    (ties to the smallest id): a ``min`` over (-time, id, sector)."""
    rows = (members.where(F.col("gics_sector").isNotNull())
            .select(clean_symbol("symbol").alias("symbol"),
                    (-F.unix_micros("_ts")).alias("_neg_ts"), "id", "gics_sector"))
    return (rows.groupBy("symbol").agg(F.min(F.struct("_neg_ts", "id", "gics_sector")).alias("b"))
            .select("symbol", "b.gics_sector"))


def sector_returns(sectors: DataFrame, month_closes: DataFrame) -> DataFrame:
    """Equal-weight monthly return of each sector's members."""
    series = Window.partitionBy("symbol").orderBy("date")
    rets = month_closes.withColumn(
        "ret", F.try_divide(F.col("close"), F.lag("close").over(series)) - F.lit(1.0))
    return (rets.where(F.col("ret").isNotNull()).join(sectors, "symbol")
            .groupBy("gics_sector", F.col("date").alias("month"))
            .agg(F.avg("ret").alias("mean_return"), F.count(F.lit(1)).alias("symbols")))


def member_history(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Stored bars, labelled by month, of every symbol that was ever a member."""
    return (bars.join(member_symbols(members), "symbol", "left_semi")
            .select(F.date_format("date", "yyyy-MM").alias("month"), "id", "symbol",
                    "price_open", "price_close"))


def members_by_month(members: DataFrame, months: DataFrame) -> DataFrame:
    """The index as known when each ``month`` began: its members on the latest snapshot
    day before the month's first day.

    Months and snapshot days, one row each, are ordered together, so every month
    finds the day before it; later snapshots have no say.
    """
    daily = (members.select(utc_date("_ts").alias("day"), clean_symbol("symbol").alias("symbol"))
             .where(F.col("symbol") != "").distinct())
    line = (months.select(F.col("month").alias("at"), F.lit(0).alias("kind"))
            .unionByName(daily.select(F.col("day").alias("at"), F.lit(1).alias("kind"))).distinct())
    seen = F.last(F.when(F.col("kind") == 1, F.col("at")), ignorenulls=True).over(Window.orderBy("at", "kind"))
    known = line.withColumn("day", seen).where("kind = 0 and day is not null").select(F.col("at").alias("month"), "day")
    return known.join(daily, "day").select("month", "symbol")


def index_performance(members: DataFrame, month_closes: DataFrame, benchmark: str) -> DataFrame:
    """Equal-weight monthly return of the members known at the time, beside the benchmark's."""
    series = Window.partitionBy("symbol").orderBy("date")
    rets = (month_closes.select("symbol", F.col("date").alias("month"),
                                (F.try_divide("close", F.lag("close").over(series)) - F.lit(1.0)).alias("ret"))
            .where(F.col("ret").isNotNull()))
    index = (members_by_month(members, rets.select("month").distinct()).join(rets, ["month", "symbol"], "left")
             .groupBy("month").agg(F.count(F.lit(1)).alias("members"), F.count("ret").alias("priced"),
                                   F.avg("ret").alias("mean_return")).where("priced > 0"))
    fund = rets.where(F.col("symbol") == benchmark).select("month", F.col("ret").alias("benchmark_return"))
    return index.join(fund, "month", "left")


def security_master(contracts: DataFrame, listed: DataFrame, members: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per symbol known from any stored table.

    Each table is reduced to a row per symbol before they are joined.  Missing
    days come from the numbers that first and last bar have in the calendar of
    all dates with bars, so no symbol is laid out day by day.
    """
    named = contracts.withColumn("symbol", clean_symbol("symbol")).groupBy("symbol").agg(
        F.array_sort(F.collect_set("conid")).alias("conids"), F.min(F.struct("conid", "name")).alias("first"))
    sources = listed.groupBy("symbol").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    days = members.select(utc_date("_ts").alias("day"), clean_symbol("symbol").alias("symbol"))
    current = (days.join(days.agg(F.max("day").alias("day")), "day", "left_semi").select("symbol").distinct()
               .withColumn("in_index", F.lit(True)))
    calendar = bars.select("date").distinct().withColumn("no", F.row_number().over(Window.orderBy("date")))
    priced = bars.groupBy("symbol").agg(F.min("date").alias("first_bar"), F.max("date").alias("last_bar"),
                                        F.count(F.lit(1)).alias("bars"))
    for end in ("first", "last"):
        priced = priced.join(calendar.select(F.col("date").alias(f"{end}_bar"), F.col("no").alias(f"{end}_no")), f"{end}_bar")
    known = named
    for other in (sources, latest_sectors(members), member_symbols(members), current, priced):
        known = known.join(other, "symbol", "full_outer")
    return known.where(F.col("symbol") != "").select(
        "symbol", "first.name", F.coalesce("conids", F.array().cast("array<bigint>")).alias("conids"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"), "gics_sector",
        F.coalesce("in_index", F.lit(False)).alias("in_index"), "first_bar", "last_bar",
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        (F.col("last_no") - F.col("first_no") + 1 - F.col("bars")).cast("long").alias("missing_days"))
