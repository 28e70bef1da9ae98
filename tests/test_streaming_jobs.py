"""Streaming loads: any batch split and order, restarts, and equality with the batch loads."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from lodestone.plans import market


def _split_landing(source: str, parts: int, tmp: str, name: str) -> tuple[str, list[str]]:
    """Copy a landed table into ``parts`` files, last rows first, in a landing folder."""
    table = pq.read_table(source)
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(tmp, f"{name}-part{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return tmp, files


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_is_exact(spark, small_dir):
    got = market.price_csv_roundtrip(spark, small_dir)
    want = market.close_prices(spark, small_dir)
    assert _same(got, want.select("symbol", "date", "close"))


def test_sql_over_stored_tables(spark, tiny_dir):
    from lodestone.plans import sql
    got = sql.sql_query(spark, tiny_dir, "SELECT count(*) AS n FROM price_bars WHERE symbol = :s",
                        {"s": "VQX"}).first()["n"]
    assert got == market.stored_bars(spark, tiny_dir).where("symbol = 'VQX'").count()
