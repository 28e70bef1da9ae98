"""Loads report what they leave out, and the wide CSV and contract bodies hold odd input."""

from __future__ import annotations

import pytest

from lodestone.operators import instruments as ref
from lodestone.sources.csv_panel import read_close_panel, write_close_panel
from lodestone.sources.holdings import account_schema, conform


def test_wide_csv_takes_any_number_and_name_of_symbols(spark, tmp_path):
    odd = spark.createDataFrame(
        [("DATE", 0, 1.5), ("A,B", 0, 0.1), ('Q"T', 1, 1e-7), ("Date", 1, 1e22), ("ZZ", 1, 3.0)],
        "symbol string, day int, close double")
    many = spark.range(25_000).selectExpr("concat('S', id) symbol", "cast(id % 2 as int) day", "id / 7 close")
    closes = odd.union(many).selectExpr("symbol", "date_add(date'2020-01-01', day) date", "close")
    assert write_close_panel(closes, f"{tmp_path}/panel")
    assert sorted(read_close_panel(spark, f"{tmp_path}/panel").collect()) == sorted(closes.collect())
    lines = [r.value for r in spark.read.text(f"{tmp_path}/panel").collect()]
    assert len(lines) == 3 and len({x.count(",") for x in lines if not x.startswith("Date")}) == 1


def test_contract_bodies_must_be_one_json_object(spark):
    # Made-up bodies: one good, the others damaged in one way each.
    good = '{"A": [{"name": "a", "contracts": [{"conid": 1, "exchange": "X", "isUS": true}]}]}'
    bodies = [good, good + " more", good + "," + good, good.replace('"', "'"), "[" + good + "]", "", None, "null",
              "{}", good.replace("1", '"x"')]
    replies = spark.createDataFrame(list(enumerate(bodies)), "reply_id int, body string").selectExpr(
        "*", "timestamp'2024-01-01' requested_at")
    parsed = ref.parse_replies(replies)
    assert sorted(r.reply_id for r in ref.unparsable_replies(parsed).collect()) == [1, 2, 3, 4, 5, 6, 7]
    flat = ref.flatten_contracts(parsed)
    assert [r.reply_id for r in flat.where("conid = 1").collect()] == [0]
    assert [r.reply_id for r in ref.unreadable_contracts(flat).collect()] == [9]


def test_nested_account_fields_are_matched_by_name(spark):
    rows = spark.sql("select 'a' accountId, named_struct('isMChild', true, 'accountId', 'p', 'isMParent', false) parent")
    parent = conform(rows, account_schema()).first().parent
    assert (parent.accountId, parent.isMParent, parent.isMChild, parent.mmc) == ("p", False, True, None)
