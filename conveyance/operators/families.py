"""The thirteen continuous families used to model trimmed prices.

Each family is written once against a small backend (``NUMPY`` for arrays on
the driver and in pandas UDFs, ``SPARK`` for JVM-side columns), so the same
formula serves a binned driver-side search, the exact distributed likelihood
and the fitted curve.  Parameters follow the common loc/scale convention:
with ``z = (x - loc) / scale`` the density of ``x`` is ``f(z) / scale``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

import numpy as np
from pyspark.sql import functions as F

from conveyance.functions import normal, special

LOG_2PI = math.log(2 * math.pi)


class _NumpyBackend:
    @staticmethod
    def log(x):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, np.log(np.where(x > 0, x, 1.0)), -np.inf)

    exp = staticmethod(np.exp)
    log1p = staticmethod(np.log1p)
    log_ndtr = staticmethod(special.log_ndtr)

    @staticmethod
    def positive(z, value):
        return np.where(z > 0, value, -np.inf)

    @staticmethod
    def between01(z, value):
        return np.where((z >= 0) & (z <= 1), value, -np.inf)


class _SparkBackend:
    log = staticmethod(F.log)
    exp = staticmethod(F.exp)
    log1p = staticmethod(F.log1p)
    log_ndtr = staticmethod(normal.norm_logcdf)

    @staticmethod
    def positive(z, value):
        return F.when(z > 0, value)

    @staticmethod
    def between01(z, value):
        return F.when((z >= 0) & (z <= 1), value)


NUMPY = _NumpyBackend()
SPARK = _SparkBackend()


def _uniform(B, z, a, b):
    return B.between01(z, z * 0.0)


def _norm(B, z, a, b):
    return -0.5 * z * z - 0.5 * LOG_2PI


def _lognorm(B, z, s, b):
    lz = B.log(z)
    return B.positive(z, -(lz * lz) / (2 * s * s) - math.log(s) - lz - 0.5 * LOG_2PI)


def _exponnorm(B, z, k, b):
    return -math.log(k) + 1.0 / (2 * k * k) - z / k + B.log_ndtr(z - 1.0 / k)


def _powerlognorm(B, z, c, s):
    lz = B.log(z)
    u = lz / s
    return B.positive(z, math.log(c) - 0.5 * u * u - 0.5 * LOG_2PI + (c - 1) * B.log_ndtr(-u)
                      - math.log(s) - lz)


def _skewnorm(B, z, a, b):
    return math.log(2.0) - 0.5 * z * z - 0.5 * LOG_2PI + B.log_ndtr(z * a)


def _gamma(B, z, a, b):
    return B.positive(z, (a - 1) * B.log(z) - z - math.lgamma(a))


def _loggamma(B, z, c, b):
    return c * z - B.exp(z) - math.lgamma(c)


def _alpha(B, z, a, b):
    inv = 1.0 / z if B is NUMPY else F.lit(1.0) / z
    d = a - inv
    return B.positive(z, -0.5 * d * d - 0.5 * LOG_2PI - 2 * B.log(z) - float(special.log_ndtr(np.array(a))))


def _expon(B, z, a, b):
    if B is NUMPY:
        return np.where(z >= 0, -z, -np.inf)
    return F.when(z >= 0, -z)


def _t(B, z, nu, b):
    const = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(nu * math.pi)
    return const - (nu + 1) / 2 * B.log1p(z * z / nu)


def _chi(B, z, k, b):
    return B.positive(z, (k - 1) * B.log(z) - 0.5 * z * z - (k / 2 - 1) * math.log(2.0) - math.lgamma(k / 2))


def _wald(B, z, a, b):
    return B.positive(z, -((z - 1) * (z - 1)) / (2 * z) - 0.5 * LOG_2PI - 1.5 * B.log(z))


# CDFs on NumPy arrays of z.
def _cdf_uniform(z, a, b):
    return np.clip(z, 0.0, 1.0)


def _cdf_norm(z, a, b):
    return special.ndtr(z)


def _cdf_lognorm(z, s, b):
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(z > 0, special.ndtr(np.log(np.where(z > 0, z, 1.0)) / s), 0.0)


def _cdf_exponnorm(z, k, b):
    with np.errstate(over="ignore"):
        return np.clip(special.ndtr(z) - np.exp(1.0 / (2 * k * k) - z / k + special.log_ndtr(z - 1.0 / k)), 0, 1)


def _cdf_powerlognorm(z, c, s):
    with np.errstate(divide="ignore", invalid="ignore"):
        u = np.log(np.where(z > 0, z, 1.0)) / s
        return np.where(z > 0, -np.expm1(c * special.log_ndtr(-u)), 0.0)


def _cdf_skewnorm(z, a, b):
    return np.clip(special.ndtr(z) - 2.0 * special.owens_t(z, a), 0.0, 1.0)


def _cdf_gamma(z, a, b):
    return special.gammainc(a, np.where(z > 0, z, 0.0))


def _cdf_loggamma(z, c, b):
    with np.errstate(over="ignore"):
        return special.gammainc(c, np.exp(np.minimum(z, 700.0)))


def _cdf_alpha(z, a, b):
    with np.errstate(divide="ignore", invalid="ignore"):
        inv = 1.0 / np.where(z > 0, z, 1.0)
        return np.where(z > 0, np.exp(special.log_ndtr(a - inv) - special.log_ndtr(np.array(a))), 0.0)


def _cdf_expon(z, a, b):
    return np.where(z > 0, -np.expm1(-np.maximum(z, 0.0)), 0.0)


def _cdf_t(z, nu, b):
    x = nu / (nu + z * z)
    tail = 0.5 * special.betainc(nu / 2, 0.5, x)
    return np.where(z > 0, 1.0 - tail, tail)


def _cdf_chi(z, k, b):
    return special.gammainc(k / 2, np.where(z > 0, 0.5 * z * z, 0.0))


def _cdf_wald(z, a, b):
    with np.errstate(divide="ignore", invalid="ignore"):
        zz = np.where(z > 0, z, 1.0)
        r = np.sqrt(zz)
        val = special.ndtr((zz - 1) / r) + np.exp(2.0 + special.log_ndtr(-(zz + 1) / r))
        return np.where(z > 0, np.clip(val, 0.0, 1.0), 0.0)


@dataclass(frozen=True)
class Family:
    name: str
    shapes: int
    lower_bounded: bool
    logpdf_z: Callable
    cdf_z: Callable

    def logpdf(self, B, x, shape_a, shape_b, loc, scale):
        z = (x - loc) / scale
        return self.logpdf_z(B, z, shape_a, shape_b) - math.log(scale)

    def cdf(self, x, shape_a, shape_b, loc, scale):
        return self.cdf_z((np.asarray(x, dtype=float) - loc) / scale, shape_a, shape_b)


FAMILIES = {f.name: f for f in [
    Family("uniform", 0, True, _uniform, _cdf_uniform),
    Family("norm", 0, False, _norm, _cdf_norm),
    Family("lognorm", 1, True, _lognorm, _cdf_lognorm),
    Family("exponnorm", 1, False, _exponnorm, _cdf_exponnorm),
    Family("powerlognorm", 2, True, _powerlognorm, _cdf_powerlognorm),
    Family("skewnorm", 1, False, _skewnorm, _cdf_skewnorm),
    Family("gamma", 1, True, _gamma, _cdf_gamma),
    Family("loggamma", 1, False, _loggamma, _cdf_loggamma),
    Family("alpha", 1, True, _alpha, _cdf_alpha),
    Family("expon", 0, True, _expon, _cdf_expon),
    Family("t", 1, False, _t, _cdf_t),
    Family("chi", 1, True, _chi, _cdf_chi),
    Family("wald", 0, True, _wald, _cdf_wald),
]}

# The order in which the families are studied.
FAMILY_ORDER = ["uniform", "norm", "lognorm", "exponnorm", "powerlognorm", "skewnorm", "gamma",
                "loggamma", "alpha", "expon", "t", "chi", "wald"]
