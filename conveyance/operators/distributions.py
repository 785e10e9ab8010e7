"""Maximum-likelihood fitting and Kolmogorov-Smirnov ranking of the families,
as Spark jobs.

The values are first collapsed to distinct ``(x, w)`` pairs (value and row
count) and materialised once; every likelihood evaluation is then one
distributed aggregate over those pairs, and a single aggregate evaluates a
whole batch of candidate parameter vectors side by side.  The Spark driver only
keeps parameters and a bounded summary:

* closed forms (uniform, norm, expon) need one pass of moments;
* lognorm, gamma, chi, wald and alpha have per-location sufficient
  statistics, so the location is searched on a zooming grid whose candidates
  are all evaluated in one pass, and the other parameters follow exactly;
* the rest start from a search on a fixed-size histogram (a few thousand bin
  counts) and are polished by Newton steps whose finite-difference stencil
  and line search are each evaluated in one pass over the exact pairs.

Families with positive support keep ``loc <= min - 0.001 (max - min)``; the
three-parameter likelihood is otherwise unbounded as ``loc`` nears the
minimum.
"""

from __future__ import annotations

import math
from collections.abc import Generator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conveyance.functions import special
from conveyance.operators.families import FAMILIES, FAMILY_ORDER, NUMPY
from conveyance.session import cut_lineage, ship_package

LOG_2PI = math.log(2 * math.pi)
BOUND_FRACTION = 0.001
HISTOGRAM_BINS = 2048

FIT_SCHEMA = T.StructType([
    T.StructField("distribution", T.StringType()),
    T.StructField("shape_a", T.DoubleType()),
    T.StructField("shape_b", T.DoubleType()),
    T.StructField("loc", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("converged", T.BooleanType()),
])


@dataclass
class Fit:
    distribution: str
    shape_a: float | None
    shape_b: float | None
    loc: float
    scale: float
    log_likelihood: float
    n: int
    converged: bool

    def row(self):
        def f(v):
            return None if v is None else float(v)
        return (self.distribution, f(self.shape_a), f(self.shape_b), f(self.loc), f(self.scale),
                f(self.log_likelihood), int(self.n), bool(self.converged))


@dataclass
class Moments:
    n: int
    mean: float
    sd: float
    m0: float
    m1: float

    @property
    def bound(self) -> float:
        span = self.m1 - self.m0
        return self.m0 - BOUND_FRACTION * (span if span > 0 else max(abs(self.m0), 1.0))


@dataclass
class Sample:
    """Values and their counts, few enough for one task; the fits take it in place of a table."""
    x: np.ndarray
    w: np.ndarray

    def moments(self) -> Moments:
        n = self.w.sum()
        mean = float(self.w @ self.x / n)
        return Moments(int(n), mean, math.sqrt(float(self.w @ (self.x - mean) ** 2 / n)), float(self.x.min()), float(self.x.max()))


VALUES_PER_TASK = 8192


def weighted_values(df: DataFrame, value: str) -> DataFrame:
    """Distinct non-null values with their row counts, ``(x, w)``, materialised once.

    Every fitting pass evaluates many densities per value, so the table is
    spread over as many tasks as the cluster runs at once (at least
    ``VALUES_PER_TASK`` values each) rather than packed into the few
    partitions its byte size alone would get.
    """
    pairs = cut_lineage(df.where(F.col(value).isNotNull())
                        .groupBy(F.col(value).cast("double").alias("x"))
                        .agg(F.count(F.lit(1)).alias("w")))
    parts = min(pairs.sparkSession.sparkContext.defaultParallelism, pairs.count() // VALUES_PER_TASK)
    if parts > pairs.rdd.getNumPartitions():
        return cut_lineage(pairs.repartition(parts))
    return pairs


def moments(wv: DataFrame) -> Moments:
    row = wv.agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("x")).alias("s1"),
                 F.min("x").alias("m0"), F.max("x").alias("m1")).first()
    n = int(row["n"] or 0)
    if n == 0:
        return Moments(0, float("nan"), float("nan"), float("nan"), float("nan"))
    mean = row["s1"] / n
    var = wv.agg(F.sum(F.col("w") * (F.col("x") - mean) * (F.col("x") - mean))).first()[0] / n
    return Moments(n, mean, math.sqrt(max(var, 0.0)), float(row["m0"]), float(row["m1"]))


# ---------------------------------------------------------------- closed forms

def _closed(name: str, m: Moments) -> Fit:
    n = m.n
    if name == "uniform":
        scale = m.m1 - m.m0
        return Fit(name, None, None, m.m0, scale, -n * math.log(scale) if scale > 0 else float("inf"), n, True)
    if name == "norm":
        return Fit(name, None, None, m.mean, m.sd,
                   -(n / 2) * (math.log(2 * math.pi * m.sd * m.sd) + 1) if m.sd > 0 else float("inf"), n, True)
    scale = m.mean - m.m0
    return Fit("expon", None, None, m.m0, scale, -n * (math.log(scale) + 1) if scale > 0 else float("inf"), n, True)


# ------------------------------------------------------- profile-in-location

_PROFILE_KINDS = {
    "lognorm": ["ln", "ln2"],
    "gamma": ["y", "ln"],
    "chi": ["y2", "ln"],
    "wald": ["y", "inv", "ln"],
    "alpha": ["inv", "inv2", "ln"],
}


def _gamma_mle(n: float, sy: float, sln: float) -> tuple[float, float, float]:
    ybar = sy / n
    r = math.log(ybar) - sln / n
    r = max(r, 1e-12)
    a = (3 - r + math.sqrt((r - 3) ** 2 + 24 * r)) / (12 * r)
    for _ in range(100):
        f = math.log(a) - special.digamma(a) - r
        fp = 1 / a - special.trigamma(a)
        step = f / (fp * a)
        a_new = a * math.exp(-max(min(step, 5.0), -5.0))
        if abs(a_new - a) <= 1e-14 * a:
            a = a_new
            break
        a = a_new
    theta = ybar / a
    ll = (a - 1) * sln - sy / theta - n * a * math.log(theta) - n * math.lgamma(a)
    return a, theta, ll


def _log_ndtr_scalar(a: float) -> float:
    if a > -20.0:
        return math.log(0.5 * math.erfc(-a / math.sqrt(2.0)))
    return float(special.log_ndtr(np.array([a]))[0])


def _alpha_inner(n: float, su: float, su2: float, sln: float) -> tuple[float, float, float]:
    """Best (a, scale) for one location from the sums of 1/y, 1/y^2 and ln y.

    For fixed a the scale solves a quadratic; a itself is found on a grid
    (vectorised) and refined by golden-section search.
    """
    def c_of(a):
        return (a * su + np.sqrt(a * a * su * su + 4 * n * su2)) / (2 * su2)

    def ll_vec(a):
        c = c_of(a)
        return (-n / 2 * LOG_2PI - 0.5 * (n * a * a - 2 * a * c * su + c * c * su2) - 2 * sln + n * np.log(c)
                - n * special.log_ndtr(a))

    def ll(a):
        c = float(c_of(a))
        return (-n / 2 * LOG_2PI - 0.5 * (n * a * a - 2 * a * c * su + c * c * su2) - 2 * sln + n * math.log(c)
                - n * _log_ndtr_scalar(a))

    grid = np.linspace(-30.0, 80.0, 221)
    vals = ll_vec(grid)
    i = int(np.nanargmax(vals))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    g = (math.sqrt(5) - 1) / 2
    x1, x2 = hi - g * (hi - lo), lo + g * (hi - lo)
    f1, f2 = ll(x1), ll(x2)
    for _ in range(60):
        if f1 > f2:
            hi, x2, f2 = x2, x1, f1
            x1 = hi - g * (hi - lo)
            f1 = ll(x1)
        else:
            lo, x1, f1 = x1, x2, f2
            x2 = lo + g * (hi - lo)
            f2 = ll(x2)
    a = (lo + hi) / 2
    return a, float(c_of(a)), ll(a)


def _profile_inner(name: str, n: float, s: dict) -> tuple[float, float | None, float]:
    """(log-likelihood, shape, scale) at the best shape and scale for one location."""
    if any(v is None or not math.isfinite(v) for v in s.values()):
        return float("-inf"), None, float("nan")
    if name == "lognorm":
        mu = s["ln"] / n
        var = max(s["ln2"] / n - mu * mu, 1e-300)
        sig = math.sqrt(var)
        return -s["ln"] - n * math.log(sig) - 0.5 * n * LOG_2PI - 0.5 * n, sig, math.exp(mu)
    if name == "gamma":
        a, theta, ll = _gamma_mle(n, s["y"], s["ln"])
        return ll, a, theta
    if name == "chi":
        a, theta, llq = _gamma_mle(n, s["y2"], 2 * s["ln"])
        return llq + n * math.log(2.0) + s["ln"], 2 * a, math.sqrt(theta / 2)
    if name == "wald":
        si, sy = s["inv"], s["y"]
        sc = (n + math.sqrt(n * n + 4 * si * sy)) / (2 * si)
        ll = 0.5 * n * math.log(sc) - 0.5 * n * LOG_2PI - 1.5 * s["ln"] - sy / (2 * sc) + n - sc * si / 2
        return ll, None, sc
    a, c, ll = _alpha_inner(n, s["inv"], s["inv2"], s["ln"])
    return ll, a, c


def batched_sums(wv: DataFrame | Sample, labels: list[str], evaluate) -> dict[str, float]:
    """Sum many per-value quantities over the ``(x, w)`` pairs in one pass.

    ``evaluate(x, w)`` maps NumPy arrays of a batch to one partial sum per
    label.  Each task folds its Arrow batches into a single row of partial
    sums and Spark adds the rows, so the work is one narrow scan plus a tiny
    aggregate, whatever the number of labels (a wide column expression per
    label would instead be compiled afresh for every batch of candidates).
    """
    if isinstance(wv, Sample):
        with np.errstate(all="ignore"):
            return dict(zip(labels, map(float, evaluate(wv.x, wv.w)), strict=True))
    schema = T.StructType([T.StructField(f"c{i}", T.DoubleType()) for i in range(len(labels))])

    def fold(batches):
        acc = np.zeros(len(labels))
        for pdf in batches:
            if pdf.empty:
                continue
            with np.errstate(all="ignore"):
                acc += np.asarray(evaluate(pdf["x"].to_numpy(dtype=float), pdf["w"].to_numpy(dtype=float)),
                                  dtype=float)
        yield pd.DataFrame([acc], columns=[f"c{i}" for i in range(len(labels))])

    ship_package(wv.sparkSession)
    row = wv.select("x", "w").mapInPandas(fold, schema) \
        .agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(labels))]).first()
    return {label: row[f"c{i}"] for i, label in enumerate(labels)}


def _profile_pass(wv: DataFrame, requests: dict[str, list[float]]) -> dict[str, list[dict]]:
    """One pass: sufficient statistics at every requested location of every family.

    Locations shared by several families are evaluated once, and each
    location's logarithm is taken once for all the statistics that need it.
    """
    kinds_at: dict[float, set] = {}
    for name, locs in requests.items():
        for loc in locs:
            kinds_at.setdefault(float(loc), set()).update(_PROFILE_KINDS[name])
    specs = [(loc, sorted(kinds)) for loc, kinds in kinds_at.items()]
    labels = [f"{i}_{k}" for i, (_, kinds) in enumerate(specs) for k in kinds]

    def evaluate(x, w):
        out = []
        for loc, kinds in specs:
            y = x - loc
            y = np.where(y > 0, y, np.nan)
            ln = np.log(y) if ("ln" in kinds or "ln2" in kinds) else None
            inv = 1.0 / y if ("inv" in kinds or "inv2" in kinds) else None
            for k in kinds:
                if k == "ln":
                    out.append(np.dot(w, ln))
                elif k == "ln2":
                    out.append(np.dot(w, ln * ln))
                elif k == "y":
                    out.append(np.dot(w, y))
                elif k == "y2":
                    out.append(np.dot(w, y * y))
                elif k == "inv":
                    out.append(np.dot(w, inv))
                else:
                    out.append(np.dot(w, inv * inv))
        return np.array(out, dtype=float)

    row = batched_sums(wv, labels, evaluate)
    index = {loc: i for i, (loc, _) in enumerate(specs)}
    out = {}
    for name, locs in requests.items():
        out[name] = [{k: row[f"{index[float(loc)]}_{k}"] for k in _PROFILE_KINDS[name]} for loc in locs]
    return out


def profile_fits(wv: DataFrame, m: Moments, names: list[str], rounds: int = 6, points: int = 17) -> list[Fit]:
    """Fit location families by a zooming grid over ``t = bound - loc`` (t >= 0)."""
    if not names:
        return []
    span = (m.m1 - m.m0) if m.m1 > m.m0 else max(abs(m.m0), 1.0)
    first = [0.0] + list(np.geomspace(span * 1e-7, span * 1e4, 34))
    grids = {name: list(first) for name in names}
    best = {name: (float("-inf"), None) for name in names}
    edge = {name: False for name in names}
    for r in range(rounds):
        stats = _profile_pass(wv, {name: [m.bound - t for t in grids[name]] for name in names})
        for name in names:
            ts = grids[name]
            vals = [_profile_inner(name, m.n, s) for s in stats[name]]
            lls = [v[0] if v[0] is not None and math.isfinite(v[0]) else float("-inf") for v in vals]
            i = int(np.argmax(lls))
            if lls[i] > best[name][0]:
                best[name] = (lls[i], (ts[i],) + tuple(vals[i][1:]))
            if r == 0:
                edge[name] = i == len(ts) - 1
            lo = ts[i - 1] if i > 0 else ts[0]
            hi = ts[i + 1] if i + 1 < len(ts) else ts[i] * 10
            grids[name] = list(np.linspace(lo, hi, points))
    fits = []
    for name in names:
        ll, params = best[name]
        t, shape, scale = params
        fits.append(Fit(name, shape, None, m.bound - t, scale, ll, m.n, not edge[name]))
    return fits


# ------------------------------------------------------------ generic families

def _unpack(name: str, th: np.ndarray, bound_s: float):
    """Transformed parameters -> (shape_a, shape_b, loc, scale) in standard units."""
    if name == "exponnorm":
        return math.exp(th[0]), None, th[1], math.exp(th[2])
    if name == "skewnorm":
        return th[0], None, th[1], math.exp(th[2])
    if name == "t":
        return math.exp(th[0]), None, th[1], math.exp(th[2])
    if name == "loggamma":
        return math.exp(th[0]), None, th[1], math.exp(th[2])
    return math.exp(th[0]), math.exp(th[1]), bound_s - math.exp(th[2]), math.exp(th[3])


def _starts(name: str, skew: float, bound_s: float, lognorm_std=None) -> list[np.ndarray]:
    starts = []
    if name == "exponnorm":
        for k in (0.3, 0.8, 1.5, 3.0, 6.0):
            sc = 1 / math.sqrt(1 + k * k)
            starts.append(np.array([math.log(k), -sc * k, math.log(sc)]))
    elif name == "skewnorm":
        for a in (1.0, 3.0, 8.0, 30.0, -3.0):
            d = a / math.sqrt(1 + a * a)
            sc = 1 / math.sqrt(1 - 2 * d * d / math.pi)
            starts.append(np.array([a, -sc * d * math.sqrt(2 / math.pi), math.log(sc)]))
    elif name == "t":
        for nu in (1.5, 4.0, 15.0, 60.0):
            starts.append(np.array([math.log(nu), -0.3, math.log(0.7)]))
            starts.append(np.array([math.log(nu), 0.0, math.log(1.0)]))
    elif name == "loggamma":
        for c in (0.3, 1.0, 5.0, 50.0, 1e3, 1e6):
            sc = 1 / math.sqrt(special.trigamma(c))
            starts.append(np.array([math.log(c), -sc * special.digamma(c), math.log(sc)]))
    else:
        s, loc, scale = lognorm_std if lognorm_std else (0.8, bound_s - 1.0, 1.0)
        gap = max(bound_s - loc, 1e-9)
        for c in (1.0, 0.5, 2.0, 5.0):
            starts.append(np.array([math.log(c), math.log(s), math.log(gap), math.log(scale)]))
        # small c with s shrinking like sqrt(c) keeps the body of the lognormal
        for c in (0.1, 0.02, 0.005, 0.001):
            starts.append(np.array([math.log(c), math.log(s * math.sqrt(c)), math.log(gap), math.log(scale / 2)]))
    return starts


def _nelder_mead(f, x0: np.ndarray, iterations: int = 4000, tol: float = 1e-11) -> tuple[np.ndarray, float]:
    dim = len(x0)
    simplex = [x0.astype(float)]
    for i in range(dim):
        p = x0.astype(float).copy()
        p[i] += 0.25 if abs(p[i]) < 1 else 0.25 * abs(p[i])
        simplex.append(p)
    vals = [f(p) for p in simplex]
    for _ in range(iterations):
        order = np.argsort(vals)
        simplex = [simplex[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + 1e-300):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        xr = centroid + (centroid - simplex[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - simplex[-1])
            fe = f(xe)
            simplex[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            simplex[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (simplex[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                simplex[-1], vals[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (p - best) for p in simplex[1:]]
                vals = [vals[0]] + [f(p) for p in simplex[1:]]
    i = int(np.argmin(vals))
    return simplex[i], vals[i]


def standard_histogram(wv: DataFrame, m: Moments, bins: int = HISTOGRAM_BINS) -> tuple[np.ndarray, np.ndarray]:
    """Fine histogram of the standardised values: ``bins`` midpoints and counts (bounded)."""
    lo = (m.m0 - m.mean) / m.sd
    hi = (m.m1 - m.mean) / m.sd
    width = (hi - lo) / bins if hi > lo else 1.0
    z = (F.col("x") - F.lit(m.mean)) / F.lit(m.sd)
    b = F.least(F.floor((z - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    rows = wv.groupBy(b.alias("b")).agg(F.sum("w").alias("c"), F.sum(F.col("w") * z).alias("sz")).collect()
    mids = np.array([r["sz"] / r["c"] for r in rows], dtype=float)
    counts = np.array([r["c"] for r in rows], dtype=float)
    return mids, counts


def _batch_loglik(wv: DataFrame, m: Moments, params: list[tuple[str, tuple]]) -> list[float]:
    """Exact standardised log-likelihood at many (family, parameters) in one pass."""
    labels = [f"l{i}" for i in range(len(params))]

    def evaluate(x, w):
        z = (x - m.mean) / m.sd
        out = np.empty(len(params))
        for i, (name, (a, b, loc, scale)) in enumerate(params):
            out[i] = np.sum(w * FAMILIES[name].logpdf(NUMPY, z, a, b, loc, scale))
        return out

    row = batched_sums(wv, labels, evaluate)
    vals = []
    for label in labels:
        v = row[label]
        vals.append(float(v) if v is not None and math.isfinite(v) else float("-inf"))
    return vals


def _newton_polish(name: str, th: np.ndarray, bound_s: float, iterations: int = 12,
                   h: float = 1e-3) -> Generator[list[tuple], list[float], tuple[np.ndarray, float, bool]]:
    """Newton steps for one family.

    Yields the parameters whose log-likelihoods it needs next, is sent those, and returns
    the optimum, its log-likelihood and whether it converged.
    """
    dim = len(th)
    current = None
    converged = False
    for _ in range(iterations):
        pts = [th.copy()]
        for i in range(dim):
            for sgn in (1, -1):
                p = th.copy()
                p[i] += sgn * h
                pts.append(p)
        pairs = []
        for i in range(dim):
            for j in range(i + 1, dim):
                for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                    p = th.copy()
                    p[i] += si * h
                    p[j] += sj * h
                    pts.append(p)
                pairs.append((i, j))
        vals = yield [_unpack(name, p, bound_s) for p in pts]
        f0 = vals[0]
        if not math.isfinite(f0):
            break
        current = f0
        g = np.zeros(dim)
        hess = np.zeros((dim, dim))
        for i in range(dim):
            fp, fm = vals[1 + 2 * i], vals[2 + 2 * i]
            g[i] = (fp - fm) / (2 * h)
            hess[i, i] = (fp - 2 * f0 + fm) / (h * h)
        k = 1 + 2 * dim
        for (i, j) in pairs:
            fpp, fpm, fmp, fmm = vals[k:k + 4]
            hess[i, j] = hess[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
            k += 4
        if not np.all(np.isfinite(hess)) or not np.all(np.isfinite(g)):
            break
        neg = -hess
        w_eig = np.linalg.eigvalsh(neg)
        shift = 0.0 if w_eig.min() > 1e-12 * max(abs(w_eig).max(), 1.0) else (-w_eig.min() + 1e-6 * max(abs(w_eig).max(), 1.0))
        step = np.linalg.solve(neg + shift * np.eye(dim), g)
        cap = 2.0
        norm = np.abs(step).max()
        if norm > cap:
            step *= cap / norm
        alphas = [1.0, 0.5, 0.25, 0.1, 0.03, 0.01]
        trial = [th + a * step for a in alphas]
        tv = yield [_unpack(name, p, bound_s) for p in trial]
        j = int(np.argmax(tv))
        if not tv[j] > f0:
            converged = True
            break
        th, current = trial[j], tv[j]
        if tv[j] - f0 < 1e-10 * abs(f0):
            converged = True
            break
    return th, current if current is not None else float("-inf"), converged


def _polish_together(wv: DataFrame, m: Moments, starts: dict[str, np.ndarray],
                     bound_s: float) -> dict[str, tuple[np.ndarray, float, bool]]:
    """Polish all families at once: each pass over the values serves every family that still moves."""
    steps = {name: _newton_polish(name, th, bound_s) for name, th in starts.items()}
    wanted = {name: next(step) for name, step in steps.items()}
    done = {}
    while wanted:
        values = iter(_batch_loglik(wv, m, [(name, params) for name, asked in wanted.items() for params in asked]))
        answers = {name: [next(values) for _ in asked] for name, asked in wanted.items()}
        for name, answer in answers.items():
            try:
                wanted[name] = steps[name].send(answer)
            except StopIteration as finished:
                done[name] = finished.value
                del wanted[name]
    return done


def _histogram_fit(m: Moments, name: str, hist: tuple[np.ndarray, np.ndarray], lognorm_fit: Fit | None) -> np.ndarray:
    """The best parameters for the fixed-size histogram, from which polishing starts."""
    mids, counts = hist
    bound_s = (m.bound - m.mean) / m.sd
    fam = FAMILIES[name]
    skew = 0.0
    lognorm_std = None
    if lognorm_fit is not None and lognorm_fit.scale:
        lognorm_std = (lognorm_fit.shape_a, (lognorm_fit.loc - m.mean) / m.sd, lognorm_fit.scale / m.sd)

    def objective(th):
        try:
            a, b, loc, scale = _unpack(name, th, bound_s)
            if not (scale > 0) or (a is not None and not math.isfinite(a)):
                return float("inf")
            with np.errstate(all="ignore"):
                lp = fam.logpdf(NUMPY, mids, a, b, loc, scale)
            v = -float(np.sum(counts * lp))
            return v if math.isfinite(v) else float("inf")
        except (OverflowError, ValueError, ZeroDivisionError):
            return float("inf")

    results = []
    for s in _starts(name, skew, bound_s, lognorm_std):
        th, v = _nelder_mead(objective, s, iterations=1500)
        th, v = _nelder_mead(objective, th, iterations=1500)
        results.append((v, th))
    results.sort(key=lambda r: r[0])
    return results[0][1]


def generic_fits(wv: DataFrame, m: Moments, names: list[str], lognorm_fit: Fit | None = None) -> list[Fit]:
    """Families without a closed form or profile: a search on a histogram, then exact polishing in shared passes."""
    hist = standard_histogram(wv, m)
    bound_s = (m.bound - m.mean) / m.sd
    starts = {name: _histogram_fit(m, name, hist, lognorm_fit) for name in names}
    fits = []
    for name, (th, ll_std, converged) in _polish_together(wv, m, starts, bound_s).items():
        a, b, loc, scale = _unpack(name, th, bound_s)
        ll = ll_std - m.n * math.log(m.sd)
        fits.append(Fit(name, a, b, m.mean + m.sd * loc, m.sd * scale, ll, m.n, converged))
    return fits


PROFILE_FAMILIES = ["lognorm", "gamma", "chi", "wald", "alpha"]
CLOSED_FAMILIES = ["uniform", "norm", "expon"]


def fit_families(wv: DataFrame, names: list[str] = FAMILY_ORDER, m: Moments | None = None) -> list[Fit]:
    """Fit every named family to the ``(x, w)`` pairs; results in the given order."""
    m = m or moments(wv)
    fits: dict[str, Fit] = {}
    for name in names:
        if name in CLOSED_FAMILIES:
            fits[name] = _closed(name, m)
    prof = [n for n in names if n in PROFILE_FAMILIES]
    if "powerlognorm" in names and "lognorm" not in prof:
        prof.append("lognorm")
    for f in profile_fits(wv, m, prof):
        fits[f.distribution] = f
    rest = [n for n in names if n not in fits]
    if rest:
        fits.update((f.distribution, f) for f in generic_fits(wv, m, rest, fits.get("lognorm")))
    return [fits[n] for n in names]


def refit(fit: Fit, sample: Sample) -> Fit:
    """Fit the family of ``fit`` to a sample drawn from it, by the same rules, with polishing started at ``fit``."""
    m, name = sample.moments(), fit.distribution
    if name in CLOSED_FAMILIES:
        return _closed(name, m)
    if name in PROFILE_FAMILIES:
        return profile_fits(sample, m, [name])[0]
    bound_s = (m.bound - m.mean) / m.sd
    loc, scale = (fit.loc - m.mean) / m.sd, fit.scale / m.sd
    if name == "powerlognorm":
        start = [math.log(fit.shape_a), math.log(fit.shape_b), math.log(max(bound_s - loc, 1e-9)), math.log(scale)]
    else:
        start = [fit.shape_a if name == "skewnorm" else math.log(fit.shape_a), loc, math.log(scale)]
    th, ll, converged = _polish_together(sample, m, {name: np.array(start)}, bound_s)[name]
    a, b, loc, scale = _unpack(name, th, bound_s)
    return Fit(name, a, b, m.mean + m.sd * loc, m.sd * scale, ll - m.n * math.log(m.sd), m.n, converged)


def fits_frame(spark, fits: list[Fit]) -> DataFrame:
    return spark.createDataFrame([f.row() for f in fits], FIT_SCHEMA)


# ----------------------------------------------------------------- KS ranking

def ks_pvalue(n: int, d: float) -> float:
    """Asymptotic two-sided p-value: 2 sum (-1)^(k-1) exp(-2 k^2 n D^2), capped to [0, 1]."""
    if n <= 0 or d is None or not math.isfinite(d):
        return float("nan")
    lam = math.sqrt(n) * d
    if lam < 0.3:
        return 1.0
    total = 0.0
    for k in range(1, 200):
        term = math.exp(-2 * k * k * lam * lam)
        total += term if k % 2 == 1 else -term
        if term < 1e-18:
            break
    return min(max(2 * total, 0.0), 1.0)


def ks_distances(cumulative: DataFrame, value: str, fits: list[Fit]) -> dict[str, float]:
    """KS distance of the values (a cumulative-count table) against each fitted CDF.

    One Arrow-batched pass: each batch evaluates every fitted CDF at its
    distinct values and emits its largest gap per family; Spark takes the
    maximum over batches.
    """
    params = [(f.distribution, f.shape_a, f.shape_b, f.loc, f.scale) for f in fits]
    schema = T.StructType([T.StructField(p[0], T.DoubleType()) for p in params])

    def gaps(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[value].to_numpy(dtype=float)
            c = pdf["count"].to_numpy(dtype=float)
            cum = pdf["cumulative"].to_numpy(dtype=float)
            n = pdf["n"].to_numpy(dtype=float)
            out = {}
            for name, a, b, loc, scale in params:
                with np.errstate(all="ignore"):
                    cdf = FAMILIES[name].cdf(x, a, b, loc, scale)
                d = np.maximum(cum / n - cdf, cdf - (cum - c) / n)
                out[name] = [float(np.nanmax(d))]
            yield pd.DataFrame(out)

    ship_package(cumulative.sparkSession)
    row = cumulative.select(value, "count", "cumulative", "n").mapInPandas(gaps, schema) \
        .agg(*[F.max(p[0]).alias(p[0]) for p in params]).first()
    return {p[0]: row[p[0]] for p in params}
