"""Filling the whole store in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.plans import factors, instruments, market
from lodestone.sources.store import LoadedFolder, TableStore

LOADS = {
    instruments.CONTRACT_TABLE: instruments.load_contracts,
    market.PRICE_TABLE: market.load_price_bars,
    instruments.MEMBER_TABLE: instruments.load_index_members,
    factors.FACTOR_TABLE: factors.load_factors,
    market.SYMBOL_TABLE: market.load_symbol_lists,
}


def load_store(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> LoadedFolder:
    """Create the stored tables that are missing and load all landed rows into them.

    What cannot be loaded goes to the store's report tables.  The result stands
    for the folder in every other job, which then reads the stored tables.  A
    second run adds nothing to the keyed tables and the symbol lists once more.
    """
    store = store or TableStore.fresh(spark, "store")
    store.create_tables()
    for load in LOADS.values():
        load(spark, base_dir, store)
    return LoadedFolder(base_dir, store)


def load_all_tables(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load everything and list what each stored table holds: rows, first and last load time."""
    loaded = load_store(spark, base_dir, store)
    held = [loaded.store.read(name).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.min("_ts").alias("first_ts"),
        F.max("_ts").alias("last_ts")) for name in LOADS]
    return reduce(DataFrame.unionByName, held)
