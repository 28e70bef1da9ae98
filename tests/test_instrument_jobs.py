"""Contracts, broker bars and index pages: equivalent SQL, brute force and edge cases."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import duckdb
import pytest

from lodestone.operators import instruments as ref
from lodestone.plans import instruments as jobs
from lodestone.sources.html_tables import first_table, table_cells
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_broker_bars_match_equivalent_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(jobs.flatten_broker_bars(spark, base), duckdb_result(base, jobs.BROKER_BARS_SQL))


def test_broker_bar_key_worked_case(spark):
    replies = spark.createDataFrame(
        [(1001, "AAA", "t", [(1577836800000, 1.0, 2.0, 3.0, 0.5, 10.0)], None, 100, None, None,
          None, None, None, 86400, None, None, None, 1, None, None, None, None, None, None)],
        "conid long, symbol string, text string, data array<struct<t:long,o:double,c:double,"
        "h:double,l:double,v:double>>, serverId string, priceFactor long, chartAnnotations string,"
        " startTime string, high string, low string, timePeriod string, barLength long, "
        "mdAvailability string, mktDataDelay long, outsideRth boolean, volumeFactor long, "
        "priceDisplayRule long, priceDisplayValue string, negativeCapable boolean, "
        "messageVersion long, points long, travelTime long")
    row = ref.flatten_broker_bars(replies).first()
    assert row["id"] == "784a215f32936e268a480f52c244d9a1"
    assert row["price_open"] == 1.0 and row["priceFactor"] == 100


def _python_contracts(base_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT reply_id, requested_at, body FROM "
                       f"read_parquet('{base_dir}/contract_replies.parquet')").fetchall()
    flat = []
    for reply_id, requested_at, body in rows:
        try:
            payload = json.loads(body)
        except ValueError:
            continue
        if not isinstance(payload, dict):
            continue
        pos = 0
        for symbol, entries in payload.items():
            for entry in entries or []:
                for c in entry.get("contracts") or []:
                    flat.append((requested_at, reply_id, pos, symbol, entry.get("name"),
                                 entry.get("chineseName"), entry.get("assetClass"), c.get("conid"),
                                 c.get("exchange"), c.get("isUS")))
                    pos += 1
    return flat


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contracts_against_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    flat = _python_contracts(base)
    got = sorted((r["reply_id"], r["symbol"], r["conid"]) for r in
                 jobs.flatten_contracts(spark, base).collect())
    assert got == sorted((f[1], f[3], f[7]) for f in flat)
    best = {}
    for f in sorted(flat, key=lambda f: (f[0], f[1], f[2])):
        key = hashlib.md5(str(f[7]).encode()).hexdigest()
        best.setdefault(key, f)
    stored = {r["id"]: r for r in jobs.load_contracts(spark, base).collect()}
    assert set(stored) == set(best)
    for key, f in best.items():
        r = stored[key]
        assert (r["conid"], r["symbol"], r["name"], r["chinese_name"], r["is_us"]) == \
            (f[7], f[3].strip().upper(), f[4], f[5], f[9])


def test_contract_quarantine_and_key(spark):
    ts = dt.datetime(2020, 1, 1)
    # Made-up broker replies for the test, including a truncated body.
    replies = spark.createDataFrame(
        [(1, ts, '{"aaa ": [{"name": "A", "assetClass": "STK", "contracts": '
                 '[{"conid": 1001, "exchange": null, "isUS": true}]}]}'),
         (2, ts - dt.timedelta(days=1), '{"AAA": [{"name": "A2", "assetClass": "STK", '
                                        '"contracts": [{"conid": 1001, "isUS": false}]}]}'),
         (3, ts, '{"BBB": [{"name": "B", "contracts": [{"conid": 7'),
         (4, ts, '{}')],
        "reply_id long, requested_at timestamp, body string")
    parsed = ref.parse_replies(replies)
    assert [r["reply_id"] for r in ref.unparsable_replies(parsed).collect()] == [3]
    rows = ref.contract_rows(ref.flatten_contracts(parsed)).collect()
    assert len(rows) == 1
    assert rows[0]["id"] == "b8c37e33defde51cf91e1e03e51657da"
    assert rows[0]["name"] == "A2" and rows[0]["is_us"] is False
    ids = ref.us_contract_ids(ref.contract_rows(ref.flatten_contracts(parsed)), []).collect()
    assert ids == []


def test_first_table_text_rules():
    html = ("<html><body><table><tr><th>Symbol</th><th>Security</th></tr>"
            "<tr><td><a href='x'>AAA</a></td><td>Caf&eacute; &amp;\n  Co<sup>[3]</sup></td></tr>"
            "<tr><td>BBB</td><td></td></tr></table>"
            "<table><tr><th>Other</th></tr></table></body></html>")
    rows, closed = first_table(html)
    assert closed
    assert rows == [["Symbol", "Security"], ["AAA", "Café & Co[3]"], ["BBB", ""]]
    cut = html[: html.index("<tr><td>BBB") + 12]
    rows, closed = first_table(cut)
    assert not closed and rows == [["Symbol", "Security"], ["AAA", "Café & Co[3]"]]
    assert first_table("<p>no table</p>") == ([], False)


def test_member_load_rules(spark):
    head = ("<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th>"
            "<th>Date first added</th></tr>")
    # Made-up constituent pages for the test; page 3 is cut off mid-table.
    pages = spark.createDataFrame(
        [(1, "u", dt.datetime(2020, 6, 30, 9), head + "<tr><td>AAA</td><td>Alpha Corp</td><td>"
          "Energy</td><td>2001-01-01 (1999)</td></tr><tr><td></td><td>No Symbol</td><td></td>"
          "<td></td></tr></table>"),
         (2, "u", dt.datetime(2020, 6, 30, 18), head + "<tr><td>AAA</td><td>Alpha Corp</td>"
          "<td>Utilities</td><td></td></tr></table>"),
         (3, "u", dt.datetime(2020, 7, 1), head + "<tr><td>ZZZ</td><td>Zeta</td>")],
        "page_id long, url string, fetched_at timestamp, html string")
    cells = table_cells(pages)
    candidates = ref.member_candidates(cells, pages)
    rows = ref.member_rows(candidates).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["id"] == "151d274ce7dc99657c5015e16d34d5fb"
    assert r["gics_sector"] == "Energy" and r["date_first_added"] == "2001-01-01 (1999)"
    assert r["date_added"] is None and r["founded"] is None
    assert [x["page_id"] for x in ref.broken_pages(cells, pages).collect()] == [3]
    assert ref.rejected_members(candidates).count() == 1


def test_snapshot_changes(spark):
    members = spark.createDataFrame(
        [("a", "AAA", dt.datetime(2020, 1, 1)), ("b", "BBB", dt.datetime(2020, 1, 1)),
         ("c", "bbb ", dt.datetime(2020, 1, 2)), ("d", "CCC", dt.datetime(2020, 1, 2))],
        "id string, symbol string, _ts timestamp")
    got = sorted(tuple(r) for r in ref.snapshot_changes(members).collect())
    assert got == [(dt.date(2020, 1, 2), "AAA", "removed"), (dt.date(2020, 1, 2), "CCC", "added")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_jobs_run_whole(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cells = jobs.extract_index_tables(spark, base)
    assert cells.count() > 0
    members = jobs.load_index_members(spark, base)
    assert members.count() == members.select("id").distinct().count()
    history = jobs.index_member_history(spark, base)
    assert history.count() == history.select("id").distinct().count()
    assert jobs.sector_returns(spark, base).where("symbols < 1").count() == 0
