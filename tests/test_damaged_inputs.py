"""Damaged or unusual input must not stop a job or pass for valid (all made up for these tests)."""

from __future__ import annotations

import io
import os
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lodestone.operators import instruments
from lodestone.operators.factors import coerce_numeric
from lodestone.plans import market, sql
from lodestone.sources.factor_files import _lines_of
from lodestone.sources.html_tables import table_cells


def test_damaged_archives_give_an_error_not_an_exception():
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.txt", "".join(f"{k} {k * k}\n" for k in range(2000)))
    draw = random.Random(1)
    for _ in range(100):
        body = bytearray(held.getvalue())
        for _ in range(5):
            body[draw.randrange(40, len(body) - 100)] ^= 1 + draw.randrange(255)
        lines, error = _lines_of(bytes(body), "a.txt")
        assert lines == [] and error.startswith("unreadable_archive")


def test_only_decimal_numbers_are_numbers(spark):
    lines = spark.createDataFrame([(1, 1, "202001 NaN inf 1.5d 2f -1.5 1e2", None)],
                                  "file_id long, line_no int, line string, error string")
    row = coerce_numeric(lines).first()
    assert list(row)[3:] == [None, None, None, None, -1.5, 100.0]


def test_default_query_counts_each_bar_once(spark, tiny_dir):
    counted = {r.symbol: r.bars for r in sql.sql_query(spark, tiny_dir).collect()}
    assert counted == {r.symbol: r["count"] for r in market.stored_bars(spark, tiny_dir).groupBy("symbol").count().collect()}


def test_page_with_only_a_header_is_complete(spark):
    """Such a page has no members, but nothing is wrong with it; a cut-off one is quarantined."""
    pages = spark.createDataFrame([
        (1, "<table><tr><th>Symbol</th></tr></table>"), (2, "<table><tr><th>Symbol</th></tr>"), (3, "<p>Moved</p>"),
        (4, "<table><tr><th>Symbol<th>Security</tr><tr><td>A<td>Aco</tr></table>")], "page_id long, html string")
    pages = pages.withColumn("fetched_at", F.current_timestamp())
    cells = table_cells(pages)
    assert sorted(r.page_id for r in instruments.broken_pages(cells, pages).collect()) == [2, 3]
    assert [r.page_id for r in instruments.member_candidates(cells, pages).collect()] == [4]
