"""Holdings jobs against equivalent SQL and the hand-worked edge cases."""

from __future__ import annotations

import pytest
from lodestone.sources import holdings as records


def _positions(spark, rows):
    return spark.createDataFrame(rows, "acctId string, conid long, ticker string, "
                                 "mktValue double, sector string")


def _accounts(spark, ids):
    return spark.createDataFrame([(i, f"title {i}") for i in ids],
                                 "accountId string, accountTitle string")


def test_unknown_fields_are_an_error_and_missing_ones_null(spark):
    bad = spark.createDataFrame([("U1", 1, "x")], "acctId string, conid long, surprise string")
    with pytest.raises(records.SchemaMismatch):
        records.conform(bad, records.position_schema())
    thin = spark.createDataFrame([("U1", 1), (None, 2), ("U2", None)], "acctId string, conid long")
    ok, quarantined = records.checked(thin, records.position_schema(), records.POSITION_IDS)
    assert ok.columns == [f.name for f in records.position_schema().fields]
    assert ok.count() == 1 and quarantined.count() == 2
    assert ok.first()["conExchMap"] is None
