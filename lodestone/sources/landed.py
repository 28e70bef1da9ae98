"""Reading landed input tables.

Each landed table is a Parquet dataset named ``<name>.parquet`` inside one
input folder.  Readers select only the columns a job needs, so Spark prunes
the scan, and filters written on the result are pushed into the Parquet
reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VENDOR_BARS = "vendor_bars"
CONTRACT_REPLIES = "contract_replies"
BROKER_BARS = "broker_bars"
ACCOUNTS = "accounts"
POSITIONS = "positions"
INDEX_PAGES = "index_pages"
FACTOR_FILES = "factor_files"
TICKER_LISTS = "ticker_lists"
ANALYSIS_REQUESTS = "analysis_requests"

LANDED_TABLES = (VENDOR_BARS, CONTRACT_REPLIES, BROKER_BARS, ACCOUNTS, POSITIONS,
                 INDEX_PAGES, FACTOR_FILES, TICKER_LISTS, ANALYSIS_REQUESTS)


def landed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """A landed table, optionally narrowed to ``columns``."""
    df = spark.read.parquet(landed_path(base_dir, name))
    return df.select(*columns) if columns else df
