"""Special functions on NumPy arrays, for use inside Arrow-batched pandas UDFs
and on small driver-side summaries.

NumPy has no error function, incomplete gamma or incomplete beta; these are
the standard series / continued-fraction evaluations, vectorised with masks
and a fixed iteration budget.
"""

from __future__ import annotations

import math

import numpy as np

from conveyance.functions.normal import ERFC_COEFFICIENTS

_LOG_HALF = math.log(0.5)


def _log_erfc_abs(z):
    a = np.abs(z)
    t = 1.0 / (1.0 + 0.5 * a)
    acc = np.full_like(t, ERFC_COEFFICIENTS[-1])
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        acc = c + t * acc
    return np.log(t) - a * a + acc


def log_ndtr(x):
    """log Phi(x) (same approximation as the Spark column version)."""
    x = np.asarray(x, dtype=float)
    z = -x / math.sqrt(2.0)
    tail = _log_erfc_abs(z)
    with np.errstate(over="ignore", invalid="ignore"):
        return np.where(z >= 0, _LOG_HALF + tail, np.log1p(-0.5 * np.exp(np.minimum(tail, 0.0))))


def ndtr(x):
    return np.exp(log_ndtr(x))


def norm_logpdf(x):
    x = np.asarray(x, dtype=float)
    return -0.5 * x * x - 0.5 * math.log(2 * math.pi)


def _gammainc_large(a: float, x):
    """P(a, x) for a large shape, where sums need ever more terms: a normal term and its first correction.

    The error falls with a^-1.5; it is under 1e-7 from a = 1000.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        off = (x - a) / a
        eta = np.sign(off) * np.sqrt(np.maximum(2.0 * (off - np.log1p(off)), 0.0))
        near = -1.0 / 3.0 + eta / 12.0 - 2.0 * eta ** 2 / 135.0 + eta ** 3 / 864.0
        first = np.where(np.abs(eta) < 0.02, near, 1.0 / off - 1.0 / eta)
        tail = np.exp(-0.5 * a * eta ** 2) / math.sqrt(2.0 * math.pi * a) * first
        return np.where(x > 0, np.clip(ndtr(eta * math.sqrt(a)) - np.where(np.isfinite(tail), tail, 0.0), 0.0, 1.0), 0.0)


def gammainc(a: float, x, iterations: int = 1000):
    """Regularised lower incomplete gamma P(a, x) for scalar a > 0 and array x >= 0."""
    x = np.asarray(x, dtype=float)
    if a >= 1000.0:
        return _gammainc_large(a, x)
    out = np.zeros_like(x)
    pos = x > 0
    if not pos.any():
        return out
    xp = x[pos]
    lg = math.lgamma(a)
    res = np.empty_like(xp)
    series = xp < a + 1.0
    if series.any():
        xs = xp[series]
        term = np.full_like(xs, 1.0 / a)
        total = term.copy()
        ap = a
        for _ in range(iterations):
            ap += 1.0
            term = term * xs / ap
            total += term
            if np.all(np.abs(term) < np.abs(total) * 1e-16):
                break
        with np.errstate(over="ignore", under="ignore"):
            res[series] = total * np.exp(-xs + a * np.log(xs) - lg)
    if (~series).any():
        xc = xp[~series]
        tiny = 1e-300
        b = xc + 1.0 - a
        c = np.full_like(xc, 1.0 / tiny)
        d = 1.0 / b
        h = d.copy()
        for i in range(1, iterations + 1):
            an = -i * (i - a)
            b = b + 2.0
            d = an * d + b
            d = np.where(np.abs(d) < tiny, tiny, d)
            c = b + an / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            d = 1.0 / d
            delta = d * c
            h = h * delta
            if np.all(np.abs(delta - 1.0) < 1e-16):
                break
        with np.errstate(over="ignore", under="ignore"):
            res[~series] = 1.0 - np.exp(-xc + a * np.log(xc) - lg) * h
    out[pos] = np.clip(res, 0.0, 1.0)
    return out


def _betacf(a: float, b: float, x, iterations: int = 400):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iterations + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a: float, b: float, x):
    """Regularised incomplete beta I_x(a, b) for scalar a, b > 0 and array x in [0, 1]."""
    x = np.clip(np.asarray(x, dtype=float), 0.0, 1.0)
    out = np.where(x >= 1.0, 1.0, 0.0)
    inner = (x > 0) & (x < 1)
    if not inner.any():
        return out
    xi = x[inner]
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = np.exp(lbeta + a * np.log(xi) + b * np.log1p(-xi))
    direct = xi < (a + 1.0) / (a + b + 2.0)
    res = np.empty_like(xi)
    if direct.any():
        res[direct] = front[direct] * _betacf(a, b, xi[direct]) / a
    if (~direct).any():
        res[~direct] = 1.0 - front[~direct] * _betacf(b, a, 1.0 - xi[~direct]) / b
    out[inner] = np.clip(res, 0.0, 1.0)
    return out


_GL_NODES, _GL_WEIGHTS = np.polynomial.legendre.leggauss(48)


def _owens_t_small(h, a):
    """T(h, a) for |a| <= 1 by Gauss-Legendre quadrature of its defining integral."""
    xs = 0.5 * a[:, None] * (_GL_NODES[None, :] + 1.0)
    f = np.exp(-0.5 * h[:, None] ** 2 * (1.0 + xs * xs)) / (1.0 + xs * xs)
    return 0.5 * a * (f @ _GL_WEIGHTS) / (2.0 * math.pi)


def owens_t(h, a):
    """Owen's T function T(h, a) = (1/2pi) int_0^a exp(-h^2 (1+x^2)/2) / (1+x^2) dx."""
    h = np.abs(np.asarray(h, dtype=float))
    a_arr = np.broadcast_to(np.asarray(a, dtype=float), h.shape).astype(float)
    sign = np.sign(a_arr)
    aa = np.abs(a_arr)
    out = np.zeros_like(h)
    small = aa <= 1.0
    if small.any():
        out[small] = _owens_t_small(h[small], aa[small])
    if (~small).any():
        hb, ab = h[~small], aa[~small]
        ph, pah = ndtr(hb), ndtr(ab * hb)
        # T(h, a) = (Phi(h) + Phi(ah)) / 2 - Phi(h) Phi(ah) - T(ah, 1/a) for h >= 0, a > 1
        out[~small] = 0.5 * ph + 0.5 * pah - ph * pah - _owens_t_small(ab * hb, 1.0 / ab)
    return sign * out


def digamma(x: float) -> float:
    result = 0.0
    while x < 6.0:
        result -= 1.0 / x
        x += 1.0
    f = 1.0 / (x * x)
    return result + math.log(x) - 0.5 / x - f * (1.0 / 12 - f * (1.0 / 120 - f * (1.0 / 252 - f * (
        1.0 / 240 - f / 132))))


def trigamma(x: float) -> float:
    result = 0.0
    while x < 6.0:
        result += 1.0 / (x * x)
        x += 1.0
    f = 1.0 / (x * x)
    return result + 1.0 / x + f / 2.0 + (1.0 / x) * f * (1.0 / 6 - f * (1.0 / 30 - f * (1.0 / 42 - f / 30)))
