"""Joins that stay balanced when one key is requested far more than the others.

Every portfolio request asks for the same benchmark fund, so joining request
rows to price bars on the symbol would send every (request, benchmark date)
pair through the one task that holds the fund's key.  The input of that task
is small (a few thousand bars plus request ids), so size-based skew detection
does not see it, but its output is the panels of all those requests.

``spread_join`` counts how many rows want each key and deals every key over as
many salts as that count asks for, so a task's output stays the same size
however many requests share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 64


def spread_join(small: DataFrame, big: DataFrame, key: str, spread_col: str,
                rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Inner join of ``small`` and ``big`` on ``key``, each key dealt over one salt
    for every ``rows_per_salt`` rows of ``small`` that want it."""
    salts = small.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_salt).cast("int").alias("_salts"))
    dealt = small.join(salts, key).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_col), F.col("_salts")).cast("int")).drop("_salts")
    copied = big.join(salts, key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return dealt.join(copied, [key, "_salt"]).drop("_salt")
