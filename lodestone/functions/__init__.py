"""Column expressions shared by the jobs; all of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from lodestone.functions.columns import (
    clean_symbol,
    hashed_id,
    iso_midnight,
    nan_to_null,
    round_half_even,
    shortest_decimal_text,
    unit_uniform,
    utc_date,
    utc_iso_seconds,
)

__all__ = [
    "clean_symbol",
    "hashed_id",
    "iso_midnight",
    "nan_to_null",
    "round_half_even",
    "shortest_decimal_text",
    "unit_uniform",
    "utc_date",
    "utc_iso_seconds",
]
