"""Distribution fitting: densities and CDFs against numeric integration,
special functions against the standard library, parameter recovery on seeded
draws, and the fitted likelihood against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conveyance.functions import special
from conveyance.operators import distributions as dist
from conveyance.operators.families import FAMILIES, FAMILY_ORDER, NUMPY

SHAPES = {"uniform": (None, None), "norm": (None, None), "lognorm": (0.6, None), "exponnorm": (1.5, None),
          "powerlognorm": (2.0, 0.7), "skewnorm": (4.0, None), "gamma": (2.5, None), "loggamma": (1.7, None),
          "alpha": (1.3, None), "expon": (None, None), "t": (3.5, None), "chi": (2.7, None), "wald": (None, None)}


@pytest.mark.parametrize("name", FAMILY_ORDER)
def test_cdf_is_the_integral_of_the_density(name):
    a, b = SHAPES[name]
    fam = FAMILIES[name]
    x = np.linspace(-20, 40, 1_200_001)
    with np.errstate(all="ignore"):
        p = np.exp(fam.logpdf(NUMPY, x, a, b, 0.3, 1.7))
    p[~np.isfinite(p)] = 0
    start = float(fam.cdf(np.array([x[0]]), a, b, 0.3, 1.7)[0])
    cum = start + np.concatenate([[0.0], np.cumsum((p[1:] + p[:-1]) / 2 * np.diff(x))])
    for v in (0.5, 1.0, 2.0, 4.0, 8.0):
        i = np.searchsorted(x, v)
        assert abs(cum[i] - float(fam.cdf(np.array([x[i]]), a, b, 0.3, 1.7)[0])) < 2e-4, v


def test_log_ndtr_against_erfc():
    for v in (-30.0, -8.0, -2.0, 0.0, 1.5, 6.0):
        exact = math.log(0.5 * math.erfc(-v / math.sqrt(2)))
        assert abs(float(special.log_ndtr(np.array([v]))[0]) - exact) <= 1e-6 * max(1.0, abs(exact))


def test_incomplete_gamma_and_beta_against_series():
    # P(1, x) = 1 - exp(-x); I_x(1, b) = 1 - (1 - x)^b
    xs = np.array([0.1, 1.0, 3.0, 12.0])
    assert np.allclose(special.gammainc(1.0, xs), 1 - np.exp(-xs), atol=1e-12)
    ys = np.array([0.05, 0.3, 0.8])
    assert np.allclose(special.betainc(1.0, 2.5, ys), 1 - (1 - ys) ** 2.5, atol=1e-12)


def test_owens_t_at_zero_height():
    for a in (0.3, 1.0, 4.0, -2.0):
        assert abs(float(special.owens_t(np.array([0.0]), a)[0]) - math.atan(a) / (2 * math.pi)) < 1e-10


def _weighted(spark, values):
    vals, counts = np.unique(np.asarray(values, dtype=float), return_counts=True)
    df = spark.createDataFrame([(float(v), int(c)) for v, c in zip(vals, counts)], "x double, w bigint")
    return dist.weighted_values(df.selectExpr("explode(array_repeat(x, cast(w as int))) as v"), "v")


def _ll(name, x, fit):
    with np.errstate(all="ignore"):
        return float(np.sum(FAMILIES[name].logpdf(NUMPY, x, fit.shape_a, fit.shape_b, fit.loc, fit.scale)))


def test_closed_forms(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.gamma(2.0, 50.0, 3000) + 100)
    wv = _weighted(spark, x)
    fits = {f.distribution: f for f in dist.fit_families(wv, ["uniform", "norm", "expon"])}
    assert fits["norm"].loc == pytest.approx(x.mean()) and fits["norm"].scale == pytest.approx(x.std())
    assert fits["expon"].scale == pytest.approx(x.mean() - x.min())
    assert fits["uniform"].log_likelihood == pytest.approx(-len(x) * math.log(x.max() - x.min()))


def test_lognormal_parameters_are_recovered(spark):
    rng = np.random.default_rng(11)
    x = np.round(np.exp(rng.normal(10.0, 0.5, 20000)) + 5000.0)
    fit = dist.fit_families(_weighted(spark, x), ["lognorm"])[0]
    assert fit.shape_a == pytest.approx(0.5, rel=0.05)
    assert fit.scale == pytest.approx(math.exp(10.0), rel=0.08)
    assert _ll("lognorm", x, fit) == pytest.approx(fit.log_likelihood, rel=1e-9)


def _brute(name, x, dims, bound, seed=0, starts=25):
    """Nelder-Mead from many random starts on the exact values."""
    mean, sd = x.mean(), x.std()
    z = (x - mean) / sd
    bs = (bound - mean) / sd
    rng = np.random.default_rng(seed)

    def unpack(th):
        if name in ("lognorm", "gamma", "chi", "alpha"):
            return math.exp(th[0]), None, bs - math.exp(th[1]), math.exp(th[2])
        if name == "wald":
            return None, None, bs - math.exp(th[0]), math.exp(th[1])
        return dist._unpack(name, th, bs)

    def f(th):
        try:
            a, b, loc, scale = unpack(th)
            with np.errstate(all="ignore"):
                v = -float(np.sum(FAMILIES[name].logpdf(NUMPY, z, a, b, loc, scale)))
            return v if math.isfinite(v) else math.inf
        except (OverflowError, ValueError):
            return math.inf

    best = math.inf
    for _ in range(starts):
        th, v = dist._nelder_mead(f, rng.normal(0, 1.0, dims), iterations=4000, tol=1e-13)
        th, v = dist._nelder_mead(f, th, iterations=4000, tol=1e-13)
        best = min(best, v)
    return -best - len(x) * math.log(sd)


@pytest.mark.parametrize("name,dims", [("gamma", 3), ("wald", 2), ("alpha", 3), ("exponnorm", 3), ("t", 3),
                                       ("skewnorm", 3)])
def test_fit_reaches_the_brute_force_optimum(spark, name, dims):
    rng = np.random.default_rng(5)
    x = np.round(rng.lognormal(11.0, 0.7, 4000) + 2000.0)
    fit = dist.fit_families(_weighted(spark, x), [name])[0]
    bound = x.min() - 0.001 * (x.max() - x.min())
    brute = _brute(name, x, dims, bound)
    assert fit.log_likelihood >= brute - 1e-5 * abs(brute)
    assert _ll(name, x, fit) == pytest.approx(fit.log_likelihood, rel=1e-8)


def test_location_bound_is_respected(spark):
    rng = np.random.default_rng(8)
    x = np.round(rng.lognormal(9.0, 1.2, 3000) + 100.0)
    bound = x.min() - 0.001 * (x.max() - x.min())
    for fit in dist.fit_families(_weighted(spark, x), ["lognorm", "gamma", "chi", "wald", "alpha", "powerlognorm"]):
        assert fit.loc <= bound + 1e-9 * abs(bound), fit.distribution


def test_ks_pvalue_series():
    assert dist.ks_pvalue(100, 0.0) == 1.0
    lam = 1.0
    exact = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 100))
    assert dist.ks_pvalue(10000, lam / 100) == pytest.approx(exact)
