"""The price-distribution study: sampling, trimming, histograms, the empirical
distribution, maximum-likelihood fits of thirteen families, their ranking by
Kolmogorov-Smirnov distance, and the fitted curve per histogram bin."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyance.functions.normal import norm_cdf
from conveyance.operators import distributions as dist
from conveyance.operators import bootstrap, histograms, mixtures, ranks
from conveyance.operators.families import FAMILIES, FAMILY_ORDER, SPARK
from conveyance.sources.tables import read_table

TRIM_P = 0.99
BINS = 250
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_paid").select("transaction_id", "price")


def trimmed_prices(spark: SparkSession, root: str, p: float = TRIM_P) -> DataFrame:
    """Non-null prices at or below their exact ``p`` percentile (repeats count)."""
    prices = _prices(spark, root)
    return histograms.trimmed(prices, "price", histograms.trim_cutoff(prices, "price", p))


def price_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                 seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of sales by transaction id: the same rows on any layout."""
    return histograms.key_sample(_prices(spark, root), "transaction_id", fraction, seed)


def price_trim_cutoff(spark: SparkSession, root: str, p: float = TRIM_P) -> DataFrame:
    """The exact interpolated 99th percentile of prices and how many prices it keeps."""
    prices = _prices(spark, root)
    cutoff = histograms.trim_cutoff(prices, "price", p)
    return prices.agg(F.count("price").alias("n"), cutoff.alias("cutoff"),
                      F.count_if(F.col("price") <= cutoff).alias("kept"))


PRICE_TRIM_CUTOFF_SQL = """
WITH q AS (SELECT count(price) AS n, quantile_cont(price, 0.99) AS cutoff FROM price_paid)
SELECT n, cutoff, (SELECT count(*) FROM price_paid WHERE price <= q.cutoff) AS kept FROM q
"""


def price_cutoff_approx(spark: SparkSession, root: str, p: float = TRIM_P, accuracy: int = 10000) -> DataFrame:
    """Approximate percentile from a mergeable quantile sketch (rank error about n / accuracy)."""
    prices = _prices(spark, root)
    return prices.agg(F.count("price").alias("n"),
                      F.percentile_approx("price", p, accuracy).cast("long").alias("cutoff"))


def price_histogram_left(spark: SparkSession, root: str, bins: int = BINS) -> DataFrame:
    """Equal-width histogram of trimmed prices with left-closed bins, empty bins kept."""
    return histograms.histogram_left(trimmed_prices(spark, root), "price", bins)


_TRIM_CTE = """
t AS (SELECT price::DOUBLE AS x FROM price_paid
      WHERE price IS NOT NULL AND price <= (SELECT quantile_cont(price, 0.99) FROM price_paid)),
mm AS (SELECT min(x) AS lo, max(x) AS hi FROM t)"""

PRICE_HISTOGRAM_LEFT_SQL = f"""
WITH {_TRIM_CTE},
b AS (SELECT CASE WHEN mm.hi = mm.lo THEN 1
                  ELSE least(greatest(CAST(floor((t.x - mm.lo) / ((mm.hi - mm.lo) / 250)) AS INTEGER) + 1, 1), 250)
             END AS bin FROM t, mm),
c AS (SELECT bin, count(*) AS k FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin, mm.lo + (g.i - 1) * (mm.hi - mm.lo) / 250 AS lower,
       mm.lo + g.i * (mm.hi - mm.lo) / 250 AS upper,
       (mm.lo + (g.i - 1) * (mm.hi - mm.lo) / 250 + mm.lo + g.i * (mm.hi - mm.lo) / 250) / 2 AS mid,
       coalesce(c.k, 0) AS count
FROM range(1, 251) AS g(i) CROSS JOIN mm LEFT JOIN c ON c.bin = g.i
"""


def price_histogram_right(spark: SparkSession, root: str, bins: int = BINS) -> DataFrame:
    """Right-closed histogram of trimmed prices labelled by bin midpoint, empty bins kept."""
    return histograms.histogram_right(trimmed_prices(spark, root), "price", bins)


PRICE_HISTOGRAM_RIGHT_SQL = f"""
WITH {_TRIM_CTE},
e AS (SELECT lo, hi, (hi - lo) / 250 AS w, lo - (hi - lo) * 0.001 AS e0 FROM mm),
b AS (SELECT least(greatest(CAST(ceil((t.x - e.lo) / e.w) AS INTEGER), 1), 250) AS bin FROM t, e),
c AS (SELECT bin, count(*) AS k FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin,
       CASE WHEN g.i = 1 THEN e.e0 ELSE e.lo + (g.i - 1) * e.w END AS lower,
       CASE WHEN g.i = 250 THEN e.hi ELSE e.lo + g.i * e.w END AS upper,
       ((CASE WHEN g.i = 1 THEN e.e0 ELSE e.lo + (g.i - 1) * e.w END)
        + (CASE WHEN g.i = 250 THEN e.hi ELSE e.lo + g.i * e.w END)) / 2 AS mid,
       coalesce(c.k, 0) AS count
FROM range(1, 251) AS g(i) CROSS JOIN e LEFT JOIN c ON c.bin = g.i
"""


def price_ecdf(spark: SparkSession, root: str) -> DataFrame:
    """Count and cumulative share of sales at each distinct price."""
    return histograms.ecdf(_prices(spark, root), "price")


PRICE_ECDF_SQL = """
WITH c AS (SELECT price, count(*) AS count FROM price_paid WHERE price IS NOT NULL GROUP BY price)
SELECT price, count, CAST(sum(count) OVER (ORDER BY price) AS BIGINT) AS cumulative,
       sum(count) OVER (ORDER BY price) / sum(count) OVER () AS ecdf FROM c
"""


def _ks_p_column(n: F.Column, d: F.Column) -> F.Column:
    lam2 = n * d * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(200)), F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, 1.0).otherwise(-1.0) * F.exp(-2.0 * k * k * lam2))
    return F.when(F.sqrt(lam2) < 0.2, F.lit(1.0)).otherwise(F.least(F.greatest(2.0 * series, F.lit(0.0)), F.lit(1.0)))


def ks_test_normal_moments(spark: SparkSession, root: str) -> DataFrame:
    """One-sample KS test of trimmed prices against a normal with their own mean and sd.

    The statistic is evaluated at distinct values from a bucketed running count,
    with the normal CDF as a JVM-side column expression.
    """
    values = trimmed_prices(spark, root)
    stats = values.agg(F.avg("price").alias("m"), F.stddev_pop("price").alias("s")).first()
    m, s = F.lit(stats["m"]).cast("double"), F.lit(stats["s"]).cast("double")
    cum = ranks.cumulative_counts(values, "price")
    cdf = norm_cdf((F.col("price") - m) / s)
    gap = F.greatest(F.col("cumulative") / F.col("n") - cdf, cdf - (F.col("cumulative") - F.col("count")) / F.col("n"))
    d = cum.agg(F.max("n").alias("n"), F.max(gap).alias("d"))
    return d.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), m.alias("mean"), s.alias("sd"),
                    "d", _ks_p_column(F.col("n"), F.col("d")).alias("p_value"))


def _fit_one(spark: SparkSession, root: str, name: str) -> DataFrame:
    wv = dist.weighted_values(trimmed_prices(spark, root), "price")
    return dist.fits_frame(spark, dist.fit_families(wv, [name]))


def fit_uniform(spark, root):
    """Uniform fit of trimmed prices (exact: the range)."""
    return _fit_one(spark, root, "uniform")


def fit_norm(spark, root):
    """Normal fit of trimmed prices (exact: mean and population sd)."""
    return _fit_one(spark, root, "norm")


def fit_expon(spark, root):
    """Exponential fit of trimmed prices (exact: minimum and mean excess)."""
    return _fit_one(spark, root, "expon")


def fit_lognorm(spark, root):
    """Three-parameter lognormal fit, location searched below the minimum."""
    return _fit_one(spark, root, "lognorm")


def fit_gamma(spark, root):
    """Three-parameter gamma fit, location searched below the minimum."""
    return _fit_one(spark, root, "gamma")


def fit_chi(spark, root):
    """Chi fit with free location and scale, location bounded below the minimum."""
    return _fit_one(spark, root, "chi")


def fit_wald(spark, root):
    """Wald (inverse Gaussian) fit with free location and scale."""
    return _fit_one(spark, root, "wald")


def fit_alpha(spark, root):
    """Alpha fit with free shape, location and scale."""
    return _fit_one(spark, root, "alpha")


def fit_exponnorm(spark, root):
    """Exponentially modified normal fit."""
    return _fit_one(spark, root, "exponnorm")


def fit_powerlognorm(spark, root):
    """Power lognormal fit (two shapes), location bounded below the minimum."""
    return _fit_one(spark, root, "powerlognorm")


def fit_skewnorm(spark, root):
    """Skew-normal fit."""
    return _fit_one(spark, root, "skewnorm")


def fit_loggamma(spark, root):
    """Log-gamma fit."""
    return _fit_one(spark, root, "loggamma")


def fit_t(spark, root):
    """Student t fit with free degrees of freedom, location and scale."""
    return _fit_one(spark, root, "t")


def rank_families(spark: SparkSession, values: DataFrame, value: str,
                  names: list[str] = FAMILY_ORDER) -> tuple[DataFrame, list[dist.Fit], dict[str, float]]:
    """Fit the families to ``values`` and rank them by KS distance (1 = best)."""
    wv = dist.weighted_values(values, value)
    m = dist.moments(wv)
    fits = dist.fit_families(wv, names, m)
    cum = ranks.cumulative_counts(None, "x", counts=wv.select("x", F.col("w").alias("count")))
    ds = dist.ks_distances(cum, "x", fits)
    rows = []
    for f in fits:
        d = ds.get(f.distribution)
        rows.append((f.distribution, float(d) if d is not None else None,
                     float(dist.ks_pvalue(m.n, d)) if d is not None else None, f.converged))
    order = sorted(rows, key=lambda r: (r[1] if r[1] is not None and not math.isnan(r[1]) else float("inf"), r[0]))
    ranked = [(r[0], r[1], r[2], i + 1, r[3]) for i, r in enumerate(order)]
    schema = "distribution string, ks_d double, ks_p double, rank int, converged boolean"
    return spark.createDataFrame(ranked, schema), fits, ds


def rank_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen families fitted to trimmed prices, ranked by KS distance."""
    table, _, _ = rank_families(spark, trimmed_prices(spark, root), "price")
    return table


def fit_p_values(spark: SparkSession, root: str, replicas: int = 99, seed: int = 11) -> DataFrame:
    """How often chance alone would put prices as far from each of the thirteen fitted families as they are.

    Unlike the p-values of ``rank_distributions``, these allow for fitting and testing on the same prices.
    """
    _, fits, distances = rank_families(spark, trimmed_prices(spark, root), "price")
    return bootstrap.bootstrap_p_values(spark, fits, distances, replicas, seed)


def price_mixture(spark: SparkSession, root: str, most: int = 6) -> DataFrame:
    """Trimmed prices as mixtures of 1 to ``most`` lognormal markets, with the fit of each number of markets.

    ``chosen`` marks the number with the least Bayesian information criterion.
    """
    wv = dist.weighted_values(trimmed_prices(spark, root).where("price >= 1"), "price")
    fits = mixtures.fit_mixtures(wv, most)
    columns = ("k int, component int, weight double, median_price double, log_sd double, log_likelihood double, ks_d double, "
               "chosen boolean")
    if not fits:
        return spark.createDataFrame([], columns)
    cum = ranks.cumulative_counts(None, "x", counts=wv.select("x", F.col("w").alias("count")))

    def gap(mixture: mixtures.Mixture) -> F.Column:
        parts = zip(mixture.weights.tolist(), mixture.means.tolist(), mixture.sds.tolist(), strict=True)
        cdf = sum((w * norm_cdf((F.log("x") - mean) / sd) for w, mean, sd in parts), F.lit(0.0))
        return F.max(F.greatest(F.col("cumulative") / F.col("n") - cdf, cdf - (F.col("cumulative") - F.col("count")) / F.col("n")))

    found = cum.agg(F.max("n"), *[gap(mixture) for mixture, _ in fits]).first()
    criteria = [(3 * k - 1) * math.log(found[0]) - 2 * fit for k, (_, fit) in enumerate(fits, 1)]
    rows = [(k, number, float(m.weights[number - 1]), math.exp(m.means[number - 1]), float(m.sds[number - 1]), fit, found[k],
             criteria[k - 1] == min(criteria)) for k, (m, fit) in enumerate(fits, 1) for number in range(1, k + 1)]
    return spark.createDataFrame(rows, columns)


def curve(hist: DataFrame, fit: dist.Fit, centre_span_width: bool = False) -> DataFrame:
    """Per bin: observed and expected counts, both probabilities and both running sums.

    ``expected`` is the fitted density at the bin midpoint times the bin width
    times N.  With ``centre_span_width`` every bin uses the span of the bin
    centres divided by the bin count as its width (a spreadsheet-style rule
    that runs slightly low); the normalised probabilities and running sums do
    not depend on the choice.  The bin table has one row per bin (a
    parameter), so the running sums are windows over a bounded table.
    """
    fam = FAMILIES[fit.distribution]
    dens = F.coalesce(F.exp(fam.logpdf(SPARK, F.col("mid"), fit.shape_a, fit.shape_b, fit.loc, fit.scale)),
                      F.lit(0.0))
    total = Window.partitionBy()
    running = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("count").over(total)
    if centre_span_width:
        width = (F.max("mid").over(total) - F.min("mid").over(total)) / F.count(F.lit(1)).over(total)
    else:
        width = F.col("upper") - F.col("lower")
    with_exp = hist.withColumn("expected", dens * width * n)
    probs = (with_exp.withColumn("empirical_prob", F.col("count") / n)
             .withColumn("pdf_prob", F.col("expected") / F.sum("expected").over(total)))
    return (probs.withColumn("ecdf", F.sum("empirical_prob").over(running))
            .withColumn("cdf", F.sum("pdf_prob").over(running)))


def fitted_curve(spark: SparkSession, root: str, bins: int = BINS) -> DataFrame:
    """Observed against expected counts per right-closed bin under the fitted lognormal."""
    values = trimmed_prices(spark, root)
    wv = dist.weighted_values(values, "price")
    fit = dist.fit_families(wv, ["lognorm"])[0]
    hist = histograms.histogram_right(values, "price", bins)
    return curve(hist, fit).select("mid", "count", "expected", "empirical_prob", "pdf_prob", "ecdf", "cdf")


def price_fit_sampled(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                      seed: int = SAMPLE_SEED, p: float = TRIM_P) -> DataFrame:
    """All thirteen families fitted to the repeatable sample after trimming, with
    their parameters, KS distance, p-value and rank (1 = smallest distance).

    The sample-then-trim order of the study, so its parameters can be set
    beside the full-table ``fit_<family>`` results.
    """
    sample = price_sample(spark, root, fraction, seed)
    values = histograms.trimmed(sample, "price", histograms.trim_cutoff(sample, "price", p))
    table, fits, _ = rank_families(spark, values, "price")
    return (dist.fits_frame(spark, fits)
            .join(table.select("distribution", "ks_d", "ks_p", "rank"), "distribution")
            .select("rank", "distribution", "shape_a", "shape_b", "loc", "scale", "log_likelihood", "n",
                    "ks_d", "ks_p", "converged"))


def price_distribution_report(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                              seed: int = SAMPLE_SEED, p: float = TRIM_P, bins: int = BINS) -> DataFrame:
    """The whole study on a repeatable sample: trim, bin, fit all families, rank
    them by KS distance and lay the best fit's curve over the histogram.

    One row per bin, with the winning family, its parameters and KS distance
    beside the observed and expected counts.
    """
    sample = price_sample(spark, root, fraction, seed)
    values = histograms.trimmed(sample, "price", histograms.trim_cutoff(sample, "price", p))
    table, fits, ds = rank_families(spark, values, "price")
    scored = [f for f in fits if ds.get(f.distribution) is not None and not math.isnan(ds[f.distribution])]
    best = min(scored, key=lambda f: (ds[f.distribution], f.distribution)) if scored else fits[0]
    hist = histograms.histogram_right(values, "price", bins)
    return curve(hist, best).select(
        F.lit(best.distribution).alias("distribution"), F.lit(ds.get(best.distribution)).cast("double").alias("ks_d"),
        F.lit(best.shape_a).cast("double").alias("shape_a"), F.lit(best.shape_b).cast("double").alias("shape_b"),
        F.lit(best.loc).cast("double").alias("loc"), F.lit(best.scale).cast("double").alias("scale"),
        "bin", "mid", "count", "expected", "empirical_prob", "pdf_prob", "ecdf", "cdf")
