"""The normal and chi-squared distributions, which neither Spark SQL nor NumPy provides.

The normal tail is written as erfc(z) = t exp(P(2t - 1) - z^2) with t = 2 / (2 + z). P is smooth on
[-1, 1], so one polynomial, interpolated from `math.erfc`, is accurate to about 1e-14 for every z.
The log of the tail never underflows, which keeps log-likelihoods finite for extreme values.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial import chebyshev, polynomial
from pyspark.sql import Column
from pyspark.sql.functions import exp, expm1, expr, log1p, when

# The normal quantile of a two-sided 95% interval.
Z_95 = 1.959964

_TAIL_DEGREE = 24


def _log_scaled_erfc(z: float) -> float:
    """Compute ln(exp(z^2) erfc(z)), using Laplace's continued fraction for large z to avoid underflow."""
    if z < 3:
        return z * z + math.log(math.erfc(z))
    denominator = z
    for depth in range(100, 0, -1):
        denominator = z + depth / 2 / denominator
    return -math.log(denominator * math.sqrt(math.pi))


def _tail_exponent(u: float) -> float:
    t = (u + 1) / 2
    return _log_scaled_erfc(2 / t - 2) - math.log(t)


_TAIL_POLYNOMIAL = chebyshev.cheb2poly(
    chebyshev.chebinterpolate(np.vectorize(_tail_exponent), _TAIL_DEGREE)
)


def log_normal_pdf_array(x: np.ndarray) -> np.ndarray:
    return -(x * x + math.log(2 * math.pi)) / 2


def log_normal_cdf_array(x: np.ndarray) -> np.ndarray:
    t = 2 / (2 + np.abs(x) / math.sqrt(2))
    log_tail = (
        np.log(t / 2) + polynomial.polyval(2 * t - 1, _TAIL_POLYNOMIAL) - x * x / 2
    )
    return np.where(x < 0, log_tail, np.log1p(-np.exp(log_tail)))


def log_normal_tail(col_name: str) -> Column:
    """Compute ln P(Z > |x|) for `col_name`. `normal_cdf` and `log_normal_cdf` are cheap to derive from the result."""
    t = f"(2 / (2 + abs(`{col_name}`) / sqrt(2)))"
    horner = "0D"
    for coefficient in reversed(_TAIL_POLYNOMIAL.tolist()):
        horner = f"({horner} * (2 * {t} - 1) + {coefficient!r}D)"
    return expr(f"ln({t} / 2) + {horner} - `{col_name}` * `{col_name}` / 2")


def normal_cdf(x: Column, log_tail: Column) -> Column:
    return when(x < 0, exp(log_tail)).otherwise(-expm1(log_tail))


def log_normal_cdf(x: Column, log_tail: Column) -> Column:
    return when(x < 0, log_tail).otherwise(log1p(-exp(log_tail)))


def two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chi2_upper_tail(statistic: float, dof: int) -> float:
    """Compute P(X > statistic) for integer degrees of freedom, where the incomplete gamma is a finite sum."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    erfc_term = math.erfc(math.sqrt(half)) if dof % 2 else 0.0
    exponents = (k / 2 for k in range(dof % 2, dof, 2))
    return min(
        erfc_term
        + sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in exponents
        ),
        1.0,
    )
