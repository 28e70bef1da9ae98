"""Caller-supplied SQL over the stored tables.

The stored tables (price bars, contracts, index members, factors, symbols)
are read from a loaded folder's store, or derived from the landed inputs, and
registered as temporary views of the session under their table names; the text runs with ``spark.sql`` and any
values go in as bound parameters, never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.plans import factors, market, instruments

DEFAULT_QUERY = """
SELECT b.symbol, b.bars, b.first_date, b.last_date, c.conid, m.gics_sector
FROM (SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
      FROM price_bars GROUP BY symbol) b
LEFT JOIN (SELECT symbol, max(conid) AS conid FROM contracts GROUP BY symbol) c ON c.symbol = b.symbol
LEFT JOIN (SELECT upper(trim(symbol)) AS symbol, max(gics_sector) AS gics_sector
           FROM index_members GROUP BY upper(trim(symbol))) m ON m.symbol = b.symbol
"""


def register_stored_tables(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the stored tables of ``base_dir`` as temporary views."""
    views = {
        market.PRICE_TABLE: market.stored_bars(spark, base_dir),
        instruments.CONTRACT_TABLE: instruments.stored_contracts(spark, base_dir),
        instruments.MEMBER_TABLE: instruments.stored_index_members(spark, base_dir),
        factors.FACTOR_TABLE: factors.stored_factors(spark, base_dir),
        market.SYMBOL_TABLE: market.symbol_lists(spark, base_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_query(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY,
              args: dict | None = None) -> DataFrame:
    """Run ``query`` over the stored tables; ``args`` are bound as named parameters."""
    register_stored_tables(spark, base_dir)
    return spark.sql(query, args=args) if args else spark.sql(query)
