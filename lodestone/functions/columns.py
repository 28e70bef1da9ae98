"""Scalar column expressions.

Every helper returns a ``pyspark.sql.Column`` made of built-in functions, so
the expressions are evaluated in the JVM and compiled with the rest of the
stage.  Time helpers work from epoch microseconds and therefore give the same
answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# 2 ** 52: the 13 hex digits taken from an MD5 digest span [0, 2 ** 52).
UNIFORM_SCALE = 4503599627370496.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c) -> Column:
    """Ticker as the analysis matches it: surrounding spaces removed, upper case."""
    return F.upper(F.trim(_col(c)))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark's ``avg`` would propagate NaN and ordering ranks it highest."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def hashed_id(*parts) -> Column:
    """Surrogate key: lower-case hex MD5 of the parts' text joined with no separator.

    A NULL part gives a NULL key.  Callers format dates and numbers explicitly
    before passing them, so the text does not depend on Spark's casts.
    """
    return F.md5(F.concat(*[_col(p) for p in parts]))


def iso_midnight(date_col) -> Column:
    """A date as ``yyyy-MM-dd'T'00:00:00`` (the time part of a date key)."""
    return F.concat(F.date_format(_col(date_col), "yyyy-MM-dd"), F.lit("T00:00:00"))


def utc_date(ts_col) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts_col))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_iso_seconds(ts_col) -> Column:
    """An instant as ``yyyy-MM-dd'T'HH:mm:ss`` in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts_col))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    second_of_day = F.floor((micros - day * F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        F.format_string("%02d:%02d:%02d",
                        F.floor(second_of_day / 3600).cast("int"),
                        F.floor((second_of_day % 3600) / 60).cast("int"),
                        (second_of_day % 60).cast("int")),
    )


def unit_uniform(key_col) -> Column:
    """Repeatable uniform draw on (0, 1) from a text key.

    The first 13 hex digits of the key's MD5 are read as an integer ``h`` and
    mapped to ``(h + 0.5) / 2**52``.  The draw depends only on the key, never on
    partitioning or task order, so reruns and retried tasks agree.
    """
    h = F.conv(F.substring(F.md5(_col(key_col)), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(UNIFORM_SCALE)


def round_half_even(c, places: int = 0) -> Column:
    """Round a double the way NumPy does: scale, round to the nearest integer
    with halves to even (``rint``), and scale back.

    Because the scaling happens in binary floating point, 0.575 at two places
    gives 0.57, not the decimal-rounding answer 0.58.
    """
    c = _col(c)
    if places == 0:
        return F.rint(c)
    factor = F.lit(float(10 ** places))
    return F.rint(c * factor) / factor


def shortest_decimal_text(c) -> Column:
    """A value already rounded to two places, written with at most two decimals
    and at least one: 6 -> '6.0', 0.05 -> '0.05', 1.5 -> '1.5'."""
    text = F.format_string("%.2f", _col(c))
    return F.regexp_replace(text, r"(\.\d)0$", "$1")
