"""Factor-file parsing, keyed factor load, compounding and grouped regressions."""

from __future__ import annotations

import datetime as dt
import io
import math
import zipfile

import numpy as np
from pyspark.sql import functions as F

from lodestone.functions import student_t
from lodestone.operators import factors, regression
from lodestone.plans import factors as factor_jobs
from lodestone.sources.factor_files import unzip_lines

SAMPLE = (
    "Banner line one\n"
    "Banner line two\n"
    "\n"
    "          Mkt-RF     SMB     HML     RMW     CMA      RF\n"
    "202001      1.00   -0.50    0.25    0.10   -0.20    0.10\n"
    "202002     -2.00    0.75   -0.40    0.30    0.15    0.12\n"
    "\n"
    " Annual Factors: January-December\n"
    "          Mkt-RF     SMB     HML     RMW     CMA      RF\n"
    "  2020     12.00    3.00   -4.00    1.00    2.00    1.20\n"
)


def _zip(text: str, member: str = "f.txt") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        archive.writestr(member, text.encode("latin-1"))
    return buf.getvalue()


def _files(spark, rows):
    return spark.createDataFrame(
        rows, "file_id long, url string, fetched_at timestamp, member string, body binary")


def test_student_t_matches_tables():
    assert math.isclose(student_t.quantile(0.975, 3), 3.182446, rel_tol=1e-6)
    assert math.isclose(student_t.two_sided_p(2.121320, 3), 0.124027, rel_tol=1e-5)
    assert math.isclose(student_t.quantile(0.975, 1000), 1.962339, rel_tol=1e-5)


def test_ols_worked_case():
    x = np.column_stack([np.arange(1, 6, dtype=float), np.ones(5)])
    y = np.array([2, 4, 5, 4, 5], dtype=float)
    res = {r[0]: r for r in regression.fit_ols(y, x, ["x", "const"])}
    assert [round(v, 6) for v in res["x"][1:5]] == [0.6, 0.282843, 2.12132, 0.124027]
    assert [round(v, 6) for v in res["const"][1:5]] == [2.2, 0.938083, 2.345208, 0.100743]
    assert math.isclose(res["x"][5], 0.6 - 3.182446 * 0.282843, rel_tol=1e-5)


def test_ols_without_degrees_of_freedom_gives_only_coefficients():
    x = np.column_stack([np.array([1.0, 2.0]), np.ones(2)])
    res = regression.fit_ols(np.array([1.0, 3.0]), x, ["x", "const"])
    assert all(r[2] is None and r[4] is None for r in res)


def test_archive_lines_crlf_and_broken(spark):
    crlf = SAMPLE.replace("\n", "\r\n")
    ts = dt.datetime(2020, 3, 1)
    files = _files(spark, [(1, "u", ts, "f.txt", _zip(SAMPLE)), (2, "u", ts, "f.txt", _zip(crlf)),
                           (3, "u", ts, "f.txt", b"PK-not-really-a-zip")])
    lines = unzip_lines(files)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_id"], []).append(r)
    assert len(by_file[1]) == len(SAMPLE.split("\n")) - 1
    assert [r["line"] for r in by_file[1]] == [r["line"] for r in by_file[2]]
    assert by_file[3][0]["error"].startswith("unreadable_archive")


def test_fixture_sample_gives_two_months(spark):
    ts = dt.datetime(2020, 3, 1)
    files = _files(spark, [(1, "u", ts, "f.txt", _zip(SAMPLE)),
                           (2, "u", ts + dt.timedelta(days=1), "f.txt",
                            _zip(SAMPLE.replace("1.00   -0.50", "9.00   -0.50").split(" Annual")[0]))])
    lines = unzip_lines(files).where(F.col("error").isNull())
    rows = factors.factor_rows(factors.parsed_months(lines, files)).orderBy("date").collect()
    assert [r["date"] for r in rows] == [dt.date(2020, 1, 1), dt.date(2020, 2, 1)]
    assert rows[0]["mkt_rf"] == 1.0 and rows[0]["_ts"] == ts
    assert rows[1]["id"] == "9770e484188536787867d719e285bcd0"
    numeric = factors.coerce_numeric(spark.createDataFrame(
        [(1, 1, "202003  1.5  n/a  -- 1 2"), (1, 2, "  2020  1 2 3 4 5 6")],
        "file_id long, line_no int, line string")).collect()
    assert len(numeric) == 1
    assert numeric[0]["mkt_rf"] == 1.5 and numeric[0]["smb"] is None and numeric[0]["rf"] is None


def test_cumulative_factor_scaling(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0), (dt.date(2020, 2, 1), 1.0, 1.0, 1.0, 1.0, 1.0)],
        "date date, mkt_rf double, smb double, hml double, cma double, rf double")
    got = factors.cumulative_factors(monthly).orderBy("date").collect()
    assert math.isclose(got[0]["mkt_rf"], 0.0001, rel_tol=1e-9)
    true_pct = factors.cumulative_factors(monthly, scale=1).orderBy("date").collect()
    assert math.isclose(true_pct[1]["smb"], 2.01, rel_tol=1e-9)


def test_factor_load_is_keyed_and_rerunnable(spark, small_dir):
    from lodestone.sources.store import TableStore
    store = TableStore.fresh(spark, "factor-rerun")
    first = factor_jobs.load_factors(spark, small_dir, store).count()
    again = factor_jobs.load_factors(spark, small_dir, store)
    assert again.count() == first == again.select("date").distinct().count()


def test_regression_matches_mllib(spark, small_dir):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    joined = factor_jobs.join_factors(spark, small_dir).cache()
    request = joined.groupBy("request_id").count().orderBy(F.desc("count")).first()["request_id"]
    rows = joined.where(F.col("request_id") == request)
    ours = {r["var"]: r for r in regression.grouped_ols(rows, "request_id", "bigint").collect()}
    data = VectorAssembler(inputCols=list(factors.ANALYSIS_FACTORS), outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="portfolio", solver="normal",
                             regParam=0.0, standardization=False).fit(data)
    for i, name in enumerate(factors.ANALYSIS_FACTORS):
        assert math.isclose(ours[name]["coef"], model.coefficients[i], rel_tol=1e-4, abs_tol=1e-6)
    assert math.isclose(ours["const"]["coef"], model.intercept, rel_tol=1e-4, abs_tol=1e-6)
    se = model.summary.coefficientStandardErrors
    assert math.isclose(ours["const"]["std_err"], se[-1], rel_tol=1e-3)


def test_significance_is_strict(spark):
    fits = spark.createDataFrame(
        [(1, "mkt_rf", 1.0, 0.1, 10.0, 0.05, 0.0, 2.0), (1, "const", 1.0, 0.1, 10.0, 0.01, 0.0, 2.0),
         (1, "smb", 1.0, None, None, None, None, None)],
        "request_id long, var string, coef double, std_err double, t double, p_value double, "
        "ci_low double, ci_high double")
    sig = regression.significant_terms(fits).collect()
    assert [(r["var"], r["is_intercept"]) for r in sig] == [("const", True)]
    flags = {r["var"]: r["significant"] for r in regression.with_significance(fits).collect()}
    assert flags == {"mkt_rf": False, "const": True, "smb": False}


def test_latest_first_order(spark, small_dir):
    rows = factor_jobs.performance_latest_first(spark, small_dir).collect()
    keys = [(r["request_id"], -r["date"].toordinal()) for r in rows]
    assert keys == sorted(keys)
