"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def texts_as_bytes(column: pa.Array):
    """UTF-8 bytes of each text, one after the other; None for null."""
    return (x.as_py() for x in column.cast(pa.binary()))


def slices(batches, text: str, size: int = 8_000_000):
    """The batches' rows in slices of about ``size`` bytes of text, at least one row each."""
    for rows in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(rows.column(text)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < rows.num_rows:
            before = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield rows.slice(first, end - first)
            first = end


def unused_names(df, *names: str) -> list[str]:
    """The names, with more underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of the columns, cast to the schema's types."""
    arrays = [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, f.type)
              for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(
        [a.cast(f.type) if a.type != f.type else a for a, f in zip(arrays, schema)],
        schema=schema)


def without(df, *names: str):
    """The columns of ``df`` except those called ``names``."""
    return df.select([F.col(f"`{c}`") for c in df.columns if c not in names])


def extended(schema: StructType, **types: str) -> StructType:
    """The schema with more nullable fields of the given types."""
    more = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in types.items()))
    return StructType([*schema.fields, *more.fields])


def with_columns(source: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """The batch with more columns, given as Arrow arrays."""
    for name, values in columns.items():
        source = source.append_column(name, values)
    return source


def whole_groups(batches, key: str):
    """Tables that hold only whole groups of ``key``, from batches sorted by it.

    A group that goes on in the next batch waits for it, so at most one
    batch and one group are held at a time.  ``key`` is a non-null integer.
    """
    held: list[pa.RecordBatch] = []
    for rows in batches:
        if not rows.num_rows:
            continue
        keys = rows.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and keys[0] != held[-1].column(key)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, rows.slice(0, cut)])
            held = []
        held.append(rows.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def single_groups(batches, key: str):
    """One table for each group of ``key``, from batches sorted by it."""
    for table in whole_groups(batches, key):
        keys = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for first, end in zip(cuts, cuts[1:]):
            yield table.slice(first, end - first)
