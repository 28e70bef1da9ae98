"""Grouped ordinary least squares with full inference, one fit per group.

A group (an analysis request, or one symbol) can be of any length.  Each task
reduces the rows it holds of a group to a small triangular matrix; Spark
shuffles those by group key, and they are merged and solved with NumPy.

The solution is the minimum-norm least-squares one from the pseudo-inverse
(the cumulative factor curves are tiny and nearly collinear, so ``X'X`` is not
formed).  With ``P = pinv(X)``: ``df = n - rank``, ``s2 = RSS / df``,
``std_err = sqrt(s2 * diag(P P'))``, ``t = coef / std_err``, a two-sided
Student-t p-value and a 95% interval.  With ``df <= 0`` only the coefficients
are reported.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions import student_t

FACTOR_TERMS = ("mkt_rf", "smb", "hml", "cma", "rf")
INTERCEPT = "const"
RESULT_FIELDS = ("var string, coef double, std_err double, t double, p_value double, "
                 "ci_low double, ci_high double")


def summarize(xy: np.ndarray) -> np.ndarray:
    """Regressors and response (last column) as a triangular matrix with the same sums of products.

    It has no more rows than columns.  Those of several parts, stacked and
    summarized again, give that of the whole.  Unlike the sums themselves it
    keeps the precision of nearly collinear columns.
    """
    return np.linalg.qr(xy, mode="r")


def fit_summary(summary: np.ndarray, n: int, names) -> list[tuple]:
    """One result tuple per term: (var, coef, std_err, t, p_value, ci_low, ci_high),
    from the summary of ``n`` rows."""
    x, y = summary[:, :-1], summary[:, -1]
    pinv = np.linalg.pinv(x)
    coef = pinv @ y
    values = np.linalg.svd(x, compute_uv=False)
    rank = int((values > values.max(initial=0) * max(n, x.shape[1]) * np.finfo(float).eps).sum())
    dof = n - rank
    out = []
    if dof <= 0:
        return [(name, float(b), None, None, None, None, None) for name, b in zip(names, coef)]
    resid = y - x @ coef
    s2 = float(resid @ resid) / dof
    se = np.sqrt(s2 * np.einsum("ij,ij->i", pinv, pinv))
    crit = student_t.quantile(0.975, dof)
    for name, b, s in zip(names, coef, se):
        b, s = float(b), float(s)
        if s > 0 and math.isfinite(s):
            t = b / s
            out.append((name, b, s, t, student_t.two_sided_p(t, dof), b - crit * s, b + crit * s))
        else:
            out.append((name, b, s, None, None, b - crit * s, b + crit * s))
    return out


def fit_ols(y: np.ndarray, x: np.ndarray, names) -> list[tuple]:
    """The same from the rows themselves."""
    return fit_summary(summarize(np.column_stack([x, y])), len(y), names)


def grouped_ols(rows: DataFrame, key: str, key_type: str, y: str = "portfolio",
                xs=FACTOR_TERMS) -> DataFrame:
    """Fit ``y`` on ``xs`` plus a constant within every ``key`` group.

    Rows with a NULL in ``y`` or any regressor are dropped first.  Output: one
    row per (key, var) with var in ``xs`` order and the intercept last.  Tasks
    summarize what they hold of each group, and only the summaries meet.
    """
    names = list(xs) + [INTERCEPT]
    width = len(names) + 1
    clean = rows.select(key, *xs, y).dropna()

    def summaries(batches):
        for pdf in batches:
            for group, part in pdf.groupby(key, sort=False):
                values = part[[*xs, y]].to_numpy(dtype=float)
                xy = np.column_stack([values[:, :-1], np.ones(len(part)), values[:, -1]])
                yield pd.DataFrame({key: [group], "n": [len(part)], "summary": [summarize(xy).ravel()]})

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = np.concatenate(pdf["summary"].to_list()).reshape(-1, width)
        res = fit_summary(summarize(parts), int(pdf["n"].sum()), names)
        frame = pd.DataFrame(res, columns=["var", "coef", "std_err", "t", "p_value",
                                           "ci_low", "ci_high"])
        frame.insert(0, key, pdf[key].iloc[0])
        return frame

    parts = clean.mapInPandas(summaries, f"{key} {key_type}, n long, summary array<double>")
    return parts.groupBy(key).applyInPandas(fit, f"{key} {key_type}, {RESULT_FIELDS}")


def significant_terms(fits: DataFrame, key: str = "request_id", level: float = 0.05) -> DataFrame:
    """Terms with ``p_value < level`` (strict; NULL never qualifies), flagging the intercept."""
    return (fits.where(F.col("p_value") < F.lit(level))
            .select(key, "var", "coef", "p_value",
                    (F.col("var") == F.lit(INTERCEPT)).alias("is_intercept")))


def with_significance(fits: DataFrame, level: float = 0.05) -> DataFrame:
    """The fit table with ``significant`` = ``p_value < level`` (false when NULL)."""
    return fits.withColumn("significant",
                           F.coalesce(F.col("p_value") < F.lit(level), F.lit(False)))
