"""Student-t tail probabilities and quantiles without SciPy.

The two-sided tail probability of ``|T| > t`` with ``nu`` degrees of freedom is
the regularized incomplete beta function ``I_x(nu / 2, 1 / 2)`` at
``x = nu / (nu + t**2)``.  It is evaluated with the standard continued
fraction (modified Lentz method); the quantile inverts it by bisection, which
is monotone and needs no derivative.  These helpers run inside the grouped
regression tasks on the executors.
"""

from __future__ import annotations

import math

_TINY = 1e-300
_EPS = 1e-15


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (Lentz's method)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """``I_x(a, b)`` for ``0 <= x <= 1``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def two_sided_p(t: float, nu: float) -> float:
    """``P(|T| >= |t|)`` for Student's t with ``nu`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return regularized_beta(nu / (nu + t * t), nu / 2.0, 0.5)


def quantile(prob: float, nu: float) -> float:
    """The ``prob`` quantile (``prob`` > 0.5) of Student's t with ``nu`` degrees."""
    tail = 2.0 * (1.0 - prob)
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if regularized_beta(mid, nu / 2.0, 0.5) < tail:
            lo = mid
        else:
            hi = mid
    x = (lo + hi) / 2.0
    return math.sqrt(nu * (1.0 - x) / x)
