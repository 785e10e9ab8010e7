"""Standard normal density and distribution function as Spark columns.

Spark SQL has no ``erf``.  The complementary error function is evaluated with
the Chebyshev-fitted form published in Numerical Recipes (``erfcc``; fractional
error below 1.2e-7 everywhere), written in log space so that log Phi stays
accurate far into the lower tail instead of underflowing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the erfc approximation, constant term first.
ERFC_COEFFICIENTS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                     0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]

LOG_HALF = math.log(0.5)
LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)


def _poly(t: Column) -> Column:
    acc = F.lit(ERFC_COEFFICIENTS[-1])
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        acc = F.lit(c) + t * acc
    return acc


def log_erfc_abs(z: Column) -> Column:
    """log erfc(|z|)."""
    a = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * a)
    return F.log(t) - a * a + _poly(t)


def norm_logcdf(x: Column) -> Column:
    """log Phi(x), accurate in both tails."""
    z = -x / F.lit(math.sqrt(2.0))
    tail = log_erfc_abs(z)
    return F.when(z >= 0, F.lit(LOG_HALF) + tail).otherwise(F.log1p(-F.lit(0.5) * F.exp(tail)))


def norm_cdf(x: Column) -> Column:
    return F.exp(norm_logcdf(x))


def norm_logpdf(x: Column) -> Column:
    return -F.lit(0.5) * x * x - F.lit(LOG_SQRT_2PI)
