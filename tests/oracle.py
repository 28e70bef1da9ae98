"""Compare a Spark job's result with a equivalent SQL statement run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from lodestone.sources.landed import LANDED_TABLES


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tolist"):
        return tuple(_normalise(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return pd.Timestamp(value).to_pydatetime() if hasattr(value, "hour") else value
    return value


def rows_of(df: pd.DataFrame, columns, date_columns=()) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        row = []
        for name, v in zip(columns, rec):
            v = _normalise(v)
            if name in date_columns and v is not None and hasattr(v, "date"):
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison of column names, row counts and values."""
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = sorted(rows_of(spark_df.toPandas(), columns, dates), key=_sort_key)
    want = sorted(rows_of(expected, columns, dates), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), (g, w)
