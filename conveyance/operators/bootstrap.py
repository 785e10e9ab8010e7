"""P-values of fitted families by parametric bootstrap.

A distribution fitted to values lies closer to them than one chosen beforehand, so the
usual Kolmogorov-Smirnov p-value is too large.  Here replicas are drawn from each fitted
distribution and fitted anew; the p-value is the share of them that lie at least as far
from their own fit as the values do from theirs.

A replica of n draws is drawn as the counts of its values in a few thousand cells of known
probability.  These counts follow a multinomial distribution, so a replica of a
billion values costs no more than one of a thousand, and a task holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.operators.distributions import Fit, Sample, refit
from conveyance.operators.families import FAMILIES, FAMILY_ORDER
from conveyance.session import ship_package

#: Cells of equal probability; both tails are cut further, down to well under one expected value.
CELLS = 2048
_TAIL_RATIO = 1.05


def cell_edges(n: int, cells: int = CELLS) -> np.ndarray:
    """Probabilities at the edges of the cells, from 0 to 1."""
    steps = int(np.ceil(np.log(100.0 * max(n, 1)) / np.log(_TAIL_RATIO)))
    tail = _TAIL_RATIO ** -np.arange(1.0, steps) / cells
    return np.unique(np.concatenate([[0.0], tail, np.arange(1, cells) / cells, 1 - tail, [1.0]]))


def quantiles(fit: Fit, p: np.ndarray) -> np.ndarray:
    """Values at which the fitted distribution reaches the probabilities ``p`` (above 0, below 1), by bisection."""
    def cdf(z: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            return np.nan_to_num(FAMILIES[fit.distribution].cdf(z, fit.shape_a, fit.shape_b, 0.0, 1.0))

    low, high = -1.0, 1.0
    while cdf(np.array([low]))[0] > p.min() and low > -1e300:
        low *= 2
    while cdf(np.array([high]))[0] < p.max() and high < 1e300:
        high *= 2
    lows, highs = np.full(len(p), low), np.full(len(p), high)
    for _ in range(60):
        middle = (lows + highs) / 2
        below = cdf(middle) < p
        lows, highs = np.where(below, middle, lows), np.where(below, highs, middle)
    return fit.loc + fit.scale * (lows + highs) / 2


def replica_distance(fit: Fit, edges: np.ndarray, at_edges: np.ndarray, inside: np.ndarray, rng: np.random.Generator) -> float:
    """Largest gap between a replica of ``fit`` and the distribution fitted to it, taken at the edges of cells."""
    counts = rng.multinomial(fit.n, np.diff(edges))
    held = counts > 0
    new = refit(fit, Sample(inside[held], counts[held].astype(float)))
    with np.errstate(all="ignore"):
        cdf = FAMILIES[new.distribution].cdf(at_edges, new.shape_a, new.shape_b, new.loc, new.scale)
    return float(np.nanmax(np.abs(np.cumsum(counts)[:-1] / fit.n - cdf)))


def bootstrap_p_values(spark: SparkSession, fits: list[Fit], distances: dict[str, float], replicas: int = 99,
                       seed: int = 11) -> DataFrame:
    """distribution, ks_d, replicas and p_value for each fit and the distance of the values from it.

    p_value is (1 + replicas at least as far from their own fit) / (1 + replicas).  Families
    without a usable fit or distance have null there.  The same seed gives the same rows on any layout.
    """
    ship_package(spark)
    known = {fit.distribution: (fit, distances.get(fit.distribution)) for fit in fits}
    usable = [name for name, (fit, d) in known.items()
              if fit.n > 0 and fit.scale and np.isfinite([fit.loc, fit.scale]).all() and d is not None and np.isfinite(d)]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            far = []
            for name, replica in zip(batch["distribution"], batch["replica"], strict=True):
                fit, d = known[name]
                if name not in places:
                    edges = cell_edges(fit.n)
                    found = quantiles(fit, np.concatenate([edges[1:-1], (edges[1:] + edges[:-1]) / 2]))
                    places[name] = edges, found[:len(edges) - 2], found[len(edges) - 2:]
                rng = np.random.default_rng([seed, FAMILY_ORDER.index(name), replica])
                far.append(replica_distance(fit, *places[name], rng) >= d)
            yield pd.DataFrame({"distribution": batch["distribution"], "far": far})

    names = F.array(*[F.lit(name) for name in usable]) if usable else F.array().cast("array<string>")
    # every task serves one family, so that a family's cells are found by few tasks
    parts = max(1, len(usable)) * 4
    drawn = (spark.range(0, len(usable) * replicas, 1, parts)
             .select(F.element_at(names, (F.col("id") / replicas).cast("int") + 1).alias("distribution"),
                     (F.col("id") % replicas).alias("replica"))
             .mapInPandas(draw, "distribution string, far boolean")
             .groupBy("distribution").agg(F.sum(F.col("far").cast("int")).alias("far")))
    table = spark.createDataFrame([(name, None if d is None else float(d)) for name, (_, d) in known.items()],
                                  "distribution string, ks_d double")
    return table.join(drawn, "distribution", "left").select(
        "distribution", "ks_d", F.lit(replicas).alias("replicas"), ((1 + F.col("far")) / (1 + replicas)).alias("p_value"))
