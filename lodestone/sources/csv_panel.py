"""The wide close panel as CSV: one line per date, one field per symbol.

Lines are built as text: each close brings the commas that lie between it and
the close before it, so a date needs no column per symbol and the number of
symbols has no limit.  The header is the first line of the first part file.
Reading matches fields to symbols by their position in the header.  A double's
shortest decimal text reads back to the same double, so values survive the
round trip exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A header field, quoted or not, and the comma before it.
HEADER_FIELD = r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def write_close_panel(closes: DataFrame, folder: str) -> bool:
    """Write ``(symbol, date, close)``, unique by symbol and date, as a headed wide CSV;
    nothing is written when there are no rows.  Returns whether a file was written."""
    if closes.isEmpty():
        return False
    # Only the distinct symbols are numbered as a whole, not their closes.
    fields = (closes.select("symbol").distinct()
              .withColumn("_at", F.row_number().over(Window.orderBy("symbol")))
              .withColumn("_fields", F.count(F.lit(1)).over(Window.partitionBy())))
    name = F.when(F.col("symbol").rlike('[,"]'), F.concat(
        F.lit('"'), F.replace("symbol", F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.col("symbol"))
    header = (fields.agg(F.array_sort(F.collect_list(F.struct("_at", name.alias("name")))).alias("_names"))
              .select(F.lit(None).cast("date").alias("date"),
                      F.concat(F.lit("Date,"), F.array_join("_names.name", ",")).alias("value")))
    dates = (closes.join(fields, "symbol").groupBy("date")
             .agg(F.array_sort(F.collect_list(F.struct("_at", F.col("close").cast("string").alias("text"))))
                  .alias("_closes"), F.max("_fields").alias("_fields")))

    def with_commas(close, place):
        before = F.coalesce(F.get("_closes", place - 1)["_at"], F.lit(0))
        return F.concat(F.repeat(F.lit(","), (close["_at"] - before).cast("int")), F.coalesce(close["text"], F.lit("")))

    rest = F.repeat(F.lit(","), (F.col("_fields") - F.element_at("_closes", -1)["_at"]).cast("int"))
    lines = dates.select("date", F.concat(F.date_format("date", "yyyy-MM-dd"), F.array_join(
        F.transform("_closes", with_commas), ""), rest).alias("value"))
    (header.unionByName(lines).orderBy(F.col("date").asc_nulls_first()).select("value")
     .write.mode("errorifexists").text(folder))
    return True


def read_close_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Read a headed wide close CSV back into long ``(symbol, date, close)`` rows."""
    lines = spark.read.text(folder)
    heading = F.col("value").startswith("Date,")
    name = F.when(F.col("name").startswith('"'), F.replace(
        F.expr("substring(name, 2, length(name) - 2)"), F.lit('""'), F.lit('"'))).otherwise(F.col("name"))
    symbols = (lines.where(heading)
               .select(F.posexplode(F.regexp_extract_all("value", F.lit(HEADER_FIELD), F.lit(1))).alias("_at", "name"))
               .select("_at", name.alias("symbol")))
    fields = lines.where(~heading).select(F.split("value", ",").alias("_fields"))
    closes = (fields.select(F.to_date(F.get("_fields", F.lit(0)), "yyyy-MM-dd").alias("date"),
                            F.posexplode("_fields").alias("_at", "text"))
              .where((F.col("_at") > 0) & (F.col("text") != "")))
    return closes.join(symbols, "_at").select("symbol", "date", F.col("text").cast("double").alias("close"))
