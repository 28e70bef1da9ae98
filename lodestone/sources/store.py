"""Stored tables: Parquet folders under one root, loaded by keyed appends.

A load never rewrites stored rows.  It deduplicates the incoming batch first,
removes the keys already stored with a left anti join, and appends the rest,
so rerunning a load (or resuming one that stopped part-way) adds nothing
twice.  Each append goes through Spark's file commit protocol, so a failed
task or a lost executor leaves no partial files behind.

One writer per table at a time: two concurrent loads could both find a key
missing and both append it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestone.session import fresh_location


# Layouts of the stored tables, as Spark DDL.  Writes check the NOT NULL columns.
STORED_TABLE_DDL = {
    "price_bars": "id STRING NOT NULL, date DATE NOT NULL, symbol STRING NOT NULL, price_open DOUBLE NOT NULL, "
                  "price_low DOUBLE NOT NULL, price_high DOUBLE NOT NULL, price_close DOUBLE NOT NULL, "
                  "price_adjclose DOUBLE NOT NULL, volume DOUBLE NOT NULL, _ts TIMESTAMP NOT NULL",
    "contracts": "id STRING NOT NULL, conid BIGINT NOT NULL, symbol STRING, name STRING, chinese_name STRING, "
                 "asset_class STRING, exchange STRING, is_us BOOLEAN, _ts TIMESTAMP NOT NULL",
    "index_members": "id STRING NOT NULL, symbol STRING NOT NULL, security STRING NOT NULL, sec_filings STRING, "
                     "gics_sector STRING, gics_sub_industry STRING, headquarters_location STRING, "
                     "date_added STRING, date_first_added STRING, cik STRING, founded STRING, "
                     "_ts TIMESTAMP NOT NULL",
    "factors": "id STRING NOT NULL, date DATE NOT NULL, mkt_rf DOUBLE, smb DOUBLE, hml DOUBLE, rmw DOUBLE, "
               "cma DOUBLE, rf DOUBLE, _ts TIMESTAMP NOT NULL",
    "symbols": "symbol STRING, source STRING, _ts TIMESTAMP",
}


def with_required(name: str, rows: DataFrame) -> DataFrame:
    """``rows`` for the stored table ``name``; a null in one of its NOT NULL columns
    stops the write with an error that names table and column."""
    if name not in STORED_TABLE_DDL:
        return rows
    layout = StructType.fromDDL(STORED_TABLE_DDL[name])
    checks = {f.name: F.when(F.col(f.name).isNotNull(), F.col(f.name)).otherwise(
        F.raise_error(F.lit(f"{name}.{f.name} must not be null")).cast(f.dataType))
        for f in layout if not f.nullable and f.name in rows.columns}
    return rows.withColumns(checks) if checks else rows


class TableStore:
    """A folder of stored tables, one Parquet folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "store") -> "TableStore":
        """An empty store in a new folder under the session's checkpoint root; the log names it."""
        store = cls(spark, fresh_location(spark, label))
        logging.getLogger(__name__).info("%s tables are in %s", label, store.root)
        return store

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table holds data: any Parquet file under its folder."""
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(jsc.hadoopConfiguration())
        if not fs.exists(p):
            return False
        files = fs.listFiles(p, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    def read(self, name: str, schema=None) -> DataFrame:
        """The whole stored table; an absent or empty table reads as empty with
        ``schema`` (by default the table's declared layout)."""
        if schema is None and not self.exists(name) and name in STORED_TABLE_DDL:
            schema = STORED_TABLE_DDL[name]
        if self.exists(name):
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(self.path(name))
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    def scan(self, name: str, limit: int | None = None) -> DataFrame:
        """The stored table, or any ``limit`` of its rows; ``limit`` 0 or None means all."""
        df = self.read(name)
        return df.limit(limit) if limit else df

    def append(self, name: str, rows: DataFrame, batch_ts=None, mode: str = "append") -> None:
        """Write rows to a table: ``mode`` is 'append' (default), 'replace' (the table
        becomes exactly these rows) or 'fail' (error if the table exists).
        ``batch_ts`` stamps every row's ``_ts`` with one load time."""
        modes = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
        if mode not in modes:
            raise ValueError(f"mode must be one of {sorted(modes)}, not {mode!r}")
        if batch_ts is not None:
            rows = rows.withColumn("_ts", F.lit(batch_ts).cast("timestamp"))
        with_required(name, rows).write.mode(modes[mode]).parquet(self.path(name))

    def create_tables(self, schemas: dict | None = None) -> list[str]:
        """Create each named table (by default every stored table), empty with its
        schema, unless it exists; returns the names created."""
        schemas = schemas or STORED_TABLE_DDL
        created = []
        for name, schema in schemas.items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))
                created.append(name)
        return created

    def list_tables(self) -> list[str]:
        """Names of the stored tables under the root."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(root)
                      if st.isDirectory() and self.exists(st.getPath().getName()))

    def deliver(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a job's side table (replacing an earlier one of the same name)
        and return it as read back from storage."""
        self.append(name, rows, mode="replace")
        return self.spark.read.parquet(self.path(name))

    def report(self, name: str, rows: DataFrame) -> None:
        """Add to a report table the rows that it does not hold yet, so a rerun repeats none."""
        if self.exists(name):
            rows = rows.exceptAll(self.spark.read.parquet(self.path(name)))
        rows.write.mode("append").parquet(self.path(name))

    def stored_keys(self, name: str, keys, batch: DataFrame, partition_by=()) -> DataFrame:
        """Keys of the stored rows that lie in the same folders as the rows of ``batch``.

        A table has few distinct folder values (years, say), so those of the
        batch are collected and the rest of the table is never opened.
        """
        stored = self.spark.read.parquet(self.path(name))
        # A table that was only created has no folders yet.
        for column in [c for c in partition_by if c in stored.columns]:
            values = [r[0] for r in batch.select(column).distinct().collect() if r[0] is not None]
            stored = stored.where(F.col(column).isin(values))
        return stored.select(*keys)

    def append_new(self, name: str, rows: DataFrame, key, partition_by=(), batch: DataFrame | None = None) -> None:
        """Append only rows whose ``key`` is not stored yet.

        ``rows`` must already hold one row per key.  The anti join against the
        stored keys is a shuffle on the key; both sides are partitioned by it,
        so it scales with the table rather than with any single task.
        ``partition_by`` names columns to lay the table out by (for example a
        year, so that readers filtering on dates skip whole folders); a key must
        always lie in the same folder.  Each folder gets files of even size, not one
        from every task.  ``batch`` is something cheaper to scan than ``rows``
        that has the same folder values, such as the landed rows behind them.
        """
        keys = [key] if isinstance(key, str) else list(key)
        if self.exists(name):
            stored = self.stored_keys(name, keys, rows if batch is None else batch, partition_by)
            rows = rows.join(stored, keys, "left_anti")
        rows = with_required(name, rows)
        if partition_by:
            rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(self.path(name))
        else:
            rows.write.mode("append").parquet(self.path(name))


class LoadedFolder(str):
    """A folder of landed tables together with the store that its loads have filled.

    Jobs take it wherever they take the folder; they then read the stored
    tables and leave the landed deliveries behind them alone.
    """

    store: TableStore

    def __new__(cls, folder: str, store: TableStore) -> "LoadedFolder":
        made = super().__new__(cls, folder)
        made.store = store
        return made
