"""Mixtures of lognormals, fitted to distinct values with their counts.

Expectation-maximisation starts on a fine histogram of the logarithms, whose size is
fixed, from several starting points for each number of components.  The best of them are then
polished on all values; one pass over the values serves all numbers of components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.operators.distributions import batched_sums

BINS = 1_000
LEAST_SD = 0.05
POLISHING_PASSES = 8


@dataclass
class Mixture:
    """Weights, means and standard deviations of the logarithms, by rising mean."""

    weights: np.ndarray
    means: np.ndarray
    sds: np.ndarray

    def log_densities(self, z: np.ndarray) -> np.ndarray:
        """Log of weight times normal density of each component at each logarithm."""
        with np.errstate(divide="ignore"):
            base = np.log(self.weights) - np.log(self.sds) - 0.5 * math.log(2 * math.pi)
        return base - 0.5 * ((z[:, None] - self.means) / self.sds) ** 2


def sums_for(mixture: Mixture, z: np.ndarray, w: np.ndarray) -> np.ndarray:
    """What one step needs: per component the summed membership and its first two moments, then the log-likelihood."""
    logs = mixture.log_densities(z)
    top = logs.max(axis=1)
    parts = np.exp(logs - top[:, None])
    total = parts.sum(axis=1)
    member = parts * (w / total)[:, None]
    first = member * z[:, None]
    return np.concatenate([member.sum(axis=0), first.sum(axis=0), (first * z[:, None]).sum(axis=0), [np.sum(w * (top + np.log(total)))]])


def improved(sums: np.ndarray, before: Mixture, least_sd: float = LEAST_SD) -> Mixture:
    """The mixture after one step; a component that lost all members stays where it was."""
    n, first, second = sums[:-1].reshape(3, -1)
    safe = np.maximum(n, 1e-300)
    means = np.where(n > 0, first / safe, before.means)
    sds = np.sqrt(np.maximum(second / safe - means ** 2, least_sd ** 2))
    order = np.argsort(means, kind="stable")
    return Mixture((n / n.sum())[order], means[order], np.where(n > 0, sds, before.sds)[order])


def _start(z: np.ndarray, w: np.ndarray, k: int, attempt: int) -> Mixture:
    """Components side by side at quantiles of the data, or at random ones with random widths."""
    share, random = np.cumsum(w) / w.sum(), np.random.default_rng(attempt)
    spots = (np.arange(k) + 0.5) / k if attempt == 0 else np.sort(random.uniform(0.02, 0.98, k))
    sd = max(math.sqrt(np.average((z - np.average(z, weights=w)) ** 2, weights=w)), LEAST_SD)
    widths = np.full(k, sd / k) if attempt == 0 else sd * random.uniform(0.1, 1.2, k)
    return Mixture(np.full(k, 1 / k), z[np.minimum(np.searchsorted(share, spots), len(z) - 1)], np.maximum(widths, LEAST_SD))


def _fit_histogram(z: np.ndarray, w: np.ndarray, k: int, smaller: Mixture | None, attempts: int = 4, steps: int = 1_500) -> Mixture:
    """The best mixture that several starts lead to.  One splits a component of the best with one fewer, so fits never get worse."""
    starts = [_start(z, w, k, attempt) for attempt in range(attempts if k > 1 else 1)]
    if smaller is not None:
        for wide in range(k - 1):
            weights, means, sds = (np.append(v, v[wide]) for v in (smaller.weights, smaller.means, smaller.sds))
            weights[[wide, -1]] /= 2
            means[wide] -= sds[wide] / 2
            means[-1] += sds[wide] / 2
            starts.append(Mixture(weights, means, sds))
    best, best_fit = starts[0], -math.inf
    for mixture in starts:
        fit = -math.inf
        for _ in range(steps):
            sums = sums_for(mixture, z, w)
            if sums[-1] - fit < 1e-8 * abs(sums[-1]):
                break
            fit, mixture = sums[-1], improved(sums, mixture)
        if fit > best_fit:
            best, best_fit = mixture, fit
    return best


def fit_mixtures(wv: DataFrame, most: int = 6) -> list[tuple[Mixture, float]]:
    """Mixtures of 1 to ``most`` lognormals for pairs (x, w) with x of at least 1; each with its log-likelihood in x."""
    ends = wv.agg(F.log(F.min("x")).alias("low"), F.log(F.max("x")).alias("high")).first()
    if ends["low"] is None:
        return []
    z = F.log("x")
    width = max(ends["high"] - ends["low"], 1e-9) / BINS
    rows = wv.groupBy(F.floor((z - ends["low"]) / width).alias("bin")).agg(
        F.sum("w").alias("w"), (F.sum(F.col("w") * z) / F.sum("w")).alias("z")).orderBy("z").collect()
    at, weight = (np.array([row[name] for row in rows], float) for name in ("z", "w"))
    found: list[Mixture] = []
    for k in range(1, most + 1):
        found.append(_fit_histogram(at, weight, k, found[-1] if found else None))
    sizes = [3 * k + 1 for k in range(1, most + 1)]

    def exact(mixtures: list[Mixture]) -> list[np.ndarray]:
        labels = [f"s{n}" for n in range(sum(sizes))]
        got = batched_sums(wv, labels, lambda x, w: np.concatenate([sums_for(m, np.log(x), w) for m in mixtures]))
        return np.split(np.array([got[label] for label in labels]), np.cumsum(sizes)[:-1])

    for _ in range(POLISHING_PASSES):
        found = [improved(sums, mixture) for sums, mixture in zip(exact(found), found, strict=True)]
    logs = wv.agg(F.sum(F.col("w") * z)).first()[0]  # turns densities of the logarithm into those of the value
    return [(mixture, float(sums[-1] - logs)) for sums, mixture in zip(exact(found), found, strict=True)]
