"""Monthly factor returns: parse the factor-file lines, key the months, compound.

Data lines start with a six-digit ``yyyyMM`` period followed by six numbers in
the header's order (Mkt-RF, SMB, HML, RMW, CMA, RF), in percent.  The annual
section (four-digit years), banners, the header and blank lines are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions import hashed_id, iso_midnight

FACTOR_COLUMNS = ("mkt_rf", "smb", "hml", "rmw", "cma", "rf")
ANALYSIS_FACTORS = ("mkt_rf", "smb", "hml", "cma", "rf")
# The analysis divides stored percents by 10,000 and compounds them as percents.
DEFAULT_FACTOR_SCALE = 0.0001
FACTOR_STORE_COLUMNS = ("id", "date") + FACTOR_COLUMNS + ("_ts",)


def _tokens(line_col: str = "line"):
    stripped = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    return F.split(stripped, r"\s+")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines whose first token is exactly six digits, with the period and the raw
    value tokens: ``(file_id, line_no, period, tok)``."""
    return (lines.where(F.col("line").isNotNull())
            .withColumn("tok", _tokens())
            .where(F.element_at("tok", 1).rlike(r"^[0-9]{6}$"))
            .select("file_id", "line_no", F.element_at("tok", 1).alias("period"), "tok"))


#: Casting alone would also take "NaN", "inf", "1.5d" and "2f" for numbers.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_numeric(lines: DataFrame) -> DataFrame:
    """Data lines with tokens two to seven read as doubles; a token that is not a
    number, or is missing, becomes NULL rather than an error."""
    rows = data_lines(lines)
    token = [F.expr(f"try_element_at(tok, {i + 2})") for i in range(len(FACTOR_COLUMNS))]
    values = [F.when(token[i].rlike(DECIMAL_NUMBER), token[i].try_cast("double")).alias(name)
              for i, name in enumerate(FACTOR_COLUMNS)]
    return rows.select("file_id", F.col("line_no").cast("int").alias("line_no"), "period", *values)


def parsed_months(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every data line as a candidate month with its delivery time and a
    ``reason`` when it must be quarantined (bad period or a non-numeric value)."""
    numeric = coerce_numeric(lines)
    date = F.expr("try_to_date(period, 'yyyyMM')")
    bad_value = F.lit(False)
    for c in FACTOR_COLUMNS:
        bad_value = bad_value | F.col(c).isNull() | F.isnan(F.col(c))
    return (numeric.join(files.select("file_id", "fetched_at"), "file_id")
            .withColumn("date", date)
            .withColumn("reason", F.when(F.col("date").isNull(), F.lit("bad_period"))
                        .when(bad_value, F.lit("non_numeric_value"))))


def factor_rows(months: DataFrame) -> DataFrame:
    """One keyed row per month from valid lines: the earliest delivery wins,
    ties to the lowest file id (then the earliest line)."""
    valid = months.where(F.col("reason").isNull())
    best = F.min(F.struct("fetched_at", "file_id", "line_no", *FACTOR_COLUMNS)).alias("b")
    return (valid.groupBy("date").agg(best)
            .select(hashed_id(iso_midnight("date")).alias("id"), "date",
                    *[F.col(f"b.{c}").alias(c) for c in FACTOR_COLUMNS],
                    F.col("b.fetched_at").alias("_ts"))
            .select(*FACTOR_STORE_COLUMNS))


def monthly_factors(stored: DataFrame) -> DataFrame:
    """The factors as the analysis reads them: five per month, RMW left out."""
    return stored.select("date", *ANALYSIS_FACTORS)


def cumulative_factors(monthly: DataFrame, scale: float = DEFAULT_FACTOR_SCALE) -> DataFrame:
    """Each factor compounded from the first stored month:
    ``(prod(1 + f * scale / 100) - 1) * 100`` up to each month.

    The factor table is one row per month (a fixed, small size), so each
    factor's running product is one short series; the curves are computed in
    long form, one window partition per factor.
    """
    long = monthly.unpivot("date", list(ANALYSIS_FACTORS), "factor", "value")
    run = (Window.partitionBy("factor").orderBy("date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    growth = F.product(F.lit(1.0) + F.col("value") * F.lit(float(scale)) / F.lit(100.0)).over(run)
    curves = long.withColumn("cum", (growth - F.lit(1.0)) * F.lit(100.0))
    return (curves.groupBy("date").pivot("factor", list(ANALYSIS_FACTORS)).agg(F.first("cum"))
            .select("date", *ANALYSIS_FACTORS))
