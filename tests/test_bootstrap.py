"""P-values of fitted families against plain bootstraps that draw every single value."""

import math

import numpy as np
import pytest

from conveyance.operators import bootstrap
from conveyance.operators import distributions as dist
from conveyance.operators.families import FAMILIES, FAMILY_ORDER
from conveyance.plans import distribution

N = 3000


def _fit(name, shape_a=None, shape_b=None):
    return dist.Fit(name, shape_a, shape_b, 100.0, 2000.0, 0.0, N, True)


def _skewed(rng):
    lean = 4 / math.sqrt(17)
    return lean * np.abs(rng.standard_normal(N)) + math.sqrt(1 - lean * lean) * rng.standard_normal(N)


#: Each fit with its own way to draw standard values.
DRAWS = [
    (_fit("uniform"), lambda rng: rng.random(N)),
    (_fit("norm"), lambda rng: rng.standard_normal(N)),
    (_fit("expon"), lambda rng: rng.standard_exponential(N)),
    (_fit("lognorm", 0.5), lambda rng: rng.lognormal(0, 0.5, N)),
    (_fit("gamma", 2.5), lambda rng: rng.standard_gamma(2.5, N)),
    (_fit("t", 5.0), lambda rng: rng.standard_t(5, N)),
    (_fit("skewnorm", 4.0), _skewed),
]


def _plain_distance(fit, draw, rng):
    """Draw values one by one, fit them anew and compare them with that fit at each value."""
    x = np.sort(fit.loc + fit.scale * draw(rng))
    new = dist.refit(fit, dist.Sample(x, np.ones(N)))
    cdf = FAMILIES[fit.distribution].cdf(x, new.shape_a, new.shape_b, new.loc, new.scale)
    steps = np.arange(N + 1) / N
    return max(np.max(steps[1:] - cdf), np.max(cdf - steps[:-1]))


@pytest.mark.parametrize(("fit", "draw"), DRAWS, ids=[fit.distribution for fit, _ in DRAWS])
def test_replicas_by_cells_lie_as_far_as_plain_ones(fit, draw):
    edges = bootstrap.cell_edges(N)
    found = bootstrap.quantiles(fit, np.concatenate([edges[1:-1], (edges[1:] + edges[:-1]) / 2]))
    at, inside = found[:len(edges) - 2], found[len(edges) - 2:]
    cells = np.array([bootstrap.replica_distance(fit, edges, at, inside, np.random.default_rng([1, i])) for i in range(100)])
    plain = np.array([_plain_distance(fit, draw, np.random.default_rng([2, i])) for i in range(100)])
    error = math.sqrt((cells.var() + plain.var()) / 100)
    assert abs(cells.mean() - plain.mean()) < 4 * error + 0.03 * plain.mean()


def test_p_values_know_that_the_values_were_fitted(spark):
    # 5 % of normal samples lie further than 0.886 / sqrt(n) from the normal fitted to them
    fits = [_fit("norm"), _fit("uniform"), dist.Fit("t", None, None, math.nan, math.nan, 0.0, N, False)]
    distances = {"norm": 0.886 / math.sqrt(N), "uniform": 0.5}
    got = {row.distribution: row for row in bootstrap.bootstrap_p_values(spark, fits, distances, replicas=999).collect()}
    assert got["norm"].p_value == pytest.approx(0.05, abs=0.03)
    assert got["uniform"].p_value == 0.001 and got["t"].p_value is None and got["t"].replicas == 999


def test_every_family_has_a_p_value(spark, sf):
    rows = distribution.fit_p_values(spark, sf).collect()
    assert sorted(row.distribution for row in rows) == sorted(FAMILY_ORDER)
    assert all(0.01 <= row.p_value <= 1 and row.replicas == 99 for row in rows)
