"""Jobs over broker contract replies, broker price histories and index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import instruments as ref
from lodestone.operators.prices import month_end_closes
from lodestone.operators.panel import DEFAULT_BENCHMARK
from lodestone.plans.market import STORED_BARS_SQL, listed_symbols, stored_bars
from lodestone.sources.html_tables import table_cells
from lodestone.sources.landed import BROKER_BARS, CONTRACT_REPLIES, INDEX_PAGES, read_landed
from lodestone.session import materialize
from lodestone.sources.store import LoadedFolder, TableStore

CONTRACT_TABLE = "contracts"
MEMBER_TABLE = "index_members"
BROKER_BAR_TABLE = "broker_bars"


def contract_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return ref.parse_replies(read_landed(spark, base_dir, CONTRACT_REPLIES))


def flatten_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed contract of every reply, unkeyed and not deduplicated."""
    flat = ref.flatten_contracts(contract_replies(spark, base_dir))
    return flat.select("reply_id", "symbol", "name", "chinese_name", "asset_class", "conid",
                       "exchange", "is_us")


def stored_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed contracts table: as stored, given a loaded folder, else as a load
    builds it from every landed reply."""
    if isinstance(base_dir, LoadedFolder):
        return base_dir.store.read(CONTRACT_TABLE)
    return ref.contract_rows(ref.flatten_contracts(contract_replies(spark, base_dir)))


def unparsable_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return ref.unparsable_replies(contract_replies(spark, base_dir))


def load_contracts(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the landed replies into the contracts table (new ids only) and return it.

    The store's ``unparsable_replies`` and ``unreadable_contracts`` take what cannot be loaded.
    """
    store = store or TableStore.fresh(spark, "contracts")
    replies = materialize(contract_replies(spark, base_dir).drop("body"))
    flat = ref.flatten_contracts(replies)
    store.append_new(CONTRACT_TABLE, ref.contract_rows(flat), "id")
    store.report("unparsable_replies", ref.unparsable_replies(replies))
    store.report("unreadable_contracts", ref.unreadable_contracts(flat))
    return store.read(CONTRACT_TABLE)


def us_contract_ids(spark: SparkSession, base_dir: str, symbols=None) -> DataFrame:
    return ref.us_contract_ids(stored_contracts(spark, base_dir), symbols)


def flatten_broker_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return ref.flatten_broker_bars(read_landed(spark, base_dir, BROKER_BARS))


def load_broker_bars(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the landed price-history replies into a table with one row per contract and
    bar time, and return it.  Bars without a time, a price or a volume go to the
    store's ``quarantined_broker_bars``."""
    store = store or TableStore.fresh(spark, "broker-bars")
    valid, rejected = ref.valid_broker_bars(flatten_broker_bars(spark, base_dir))
    store.append_new(BROKER_BAR_TABLE, ref.one_bar_each(valid), "id")
    store.report("quarantined_broker_bars", rejected)
    return store.read(BROKER_BAR_TABLE)


def index_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, INDEX_PAGES)


def extract_index_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-labelled cells of every page's first table, one row per cell."""
    return table_cells(index_pages(spark, base_dir)).where("row_no > 0").select(
        "page_id", "row_no", "column_no", "header", "cell")


def stored_index_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed index-member table: as stored, given a loaded folder, else as a load
    builds it from every landed page."""
    if isinstance(base_dir, LoadedFolder):
        return base_dir.store.read(MEMBER_TABLE)
    pages = index_pages(spark, base_dir)
    return ref.member_rows(ref.member_candidates(table_cells(pages), pages))


def load_index_members(spark: SparkSession, base_dir: str,
                       store: TableStore | None = None) -> DataFrame:
    """Load member rows of the landed pages (new ids only) and return the table.

    The store's ``quarantined_pages`` and ``quarantined_members`` take what cannot be loaded.
    """
    store = store or TableStore.fresh(spark, "index-members")
    pages = index_pages(spark, base_dir)
    cells = materialize(table_cells(pages))
    rows = ref.member_candidates(cells, pages)
    store.append_new(MEMBER_TABLE, ref.member_rows(rows), "id")
    store.report("quarantined_pages", ref.broken_pages(cells, pages))
    store.report("quarantined_members", ref.rejected_members(rows))
    return store.read(MEMBER_TABLE).select(*ref.MEMBER_COLUMNS)


def quarantined_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member rows of complete pages that lack a symbol or a security."""
    pages = index_pages(spark, base_dir)
    return ref.rejected_members(ref.member_candidates(table_cells(pages), pages))


def quarantined_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = index_pages(spark, base_dir)
    return ref.broken_pages(table_cells(pages), pages)


def index_member_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ref.member_history(stored_bars(spark, base_dir), stored_index_members(spark, base_dir))


def index_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ref.snapshot_changes(stored_index_members(spark, base_dir))


def sector_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    sectors = ref.latest_sectors(stored_index_members(spark, base_dir))
    return ref.sector_returns(sectors, month_end_closes(stored_bars(spark, base_dir)))


def index_performance(spark: SparkSession, base_dir: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Monthly return of the index with the members known at the time, beside the benchmark fund's."""
    return ref.index_performance(stored_index_members(spark, base_dir),
                                 month_end_closes(stored_bars(spark, base_dir)), benchmark)


def security_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reference row per symbol known from contracts, ticker lists, the index or prices."""
    return ref.security_master(stored_contracts(spark, base_dir), listed_symbols(spark, base_dir),
                               stored_index_members(spark, base_dir), stored_bars(spark, base_dir))


# ---- equivalent SQL ----------------------------------------------------------
# Plain SQL statements of what the jobs above return, run in DuckDB by the tests.

BROKER_BARS_SQL = """
SELECT md5(CAST(conid AS VARCHAR) || strftime(epoch_ms(b.t), '%Y-%m-%dT%H:%M:%S')) AS id,
       conid, symbol, text, epoch_ms(b.t) AS datetime, b.o AS price_open, b.c AS price_close,
       b.h AS price_high, b.l AS price_low, b.v AS volume, priceFactor, volumeFactor, serverId,
       timePeriod, barLength, points
FROM (SELECT *, unnest(data) AS b FROM broker_bars)
"""

# ``members`` stands for the parsed member rows (symbol, day).
INDEX_PERFORMANCE_SQL = f"""
WITH closes AS (
  SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(price_close, date) AS c
  FROM ({STORED_BARS_SQL}) WHERE date >= DATE '2018-01-01' GROUP BY 1, 2),
rets AS (
  SELECT symbol, month, c / nullif(lag(c) OVER (PARTITION BY symbol ORDER BY month), 0) - 1 AS ret FROM closes
  QUALIFY ret IS NOT NULL),
days AS (
  SELECT month, max(day) AS day FROM (SELECT DISTINCT month FROM rets) JOIN {{members}} ON day < month GROUP BY 1),
known AS (SELECT DISTINCT month, m.symbol FROM days JOIN {{members}} ON m.day = days.day)
SELECT month, count(*) AS members, count(ret) AS priced, avg(ret) AS mean_return,
       (SELECT ret FROM rets f WHERE f.symbol = 'VQX' AND f.month = k.month) AS benchmark_return
FROM known k LEFT JOIN rets USING (month, symbol) GROUP BY month HAVING count(ret) > 0
"""
