"""The salted join returns exactly the plain join's rows, hot keys included."""

from __future__ import annotations

from lodestone.operators.joins import spread_join


def test_spread_join_equals_plain_join(spark):
    # One hot key wanted by 300 requests, two cold keys, one key without bars.
    small = spark.createDataFrame(
        [(i, "HOT") for i in range(300)] + [(1, "A"), (2, "B"), (3, "NONE")],
        "request_id long, symbol string")
    big = spark.createDataFrame(
        [("HOT", d, float(d)) for d in range(20)] + [("A", 1, 1.0), ("B", 2, 2.0), ("B", 3, 3.0)],
        "symbol string, day int, close double")
    salted = spread_join(small, big, "symbol", "request_id", rows_per_salt=10)
    plain = small.join(big, "symbol")
    assert salted.columns == plain.columns
    assert salted.count() == plain.count() == 300 * 20 + 3
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
