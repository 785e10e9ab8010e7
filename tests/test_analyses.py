"""Analyses without a SQL statement, checked against brute force on the driver,
exact round trips through written tables, or the laws they promise."""

from __future__ import annotations

import math
import os
import re
import tempfile

import duckdb
import numpy as np
import pytest

from conveyance.plans import distribution, modelling, register, spatial, weekly
from conveyance.sources.tables import read_table
from tests.conftest import scale_dir
from tests.oracle import assert_matches, assert_rows_equal, duck


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def prices(root):
    return np.array(duckdb.sql(f"SELECT price FROM read_parquet('{root}/price_paid.parquet') "
                               "WHERE price IS NOT NULL").fetchnumpy()["price"], dtype=float)


@pytest.fixture(scope="module")
def trimmed(prices):
    return np.sort(prices[prices <= np.percentile(prices, 99)])


def test_sample_share_and_mean(spark, root):
    sample = distribution.price_sample(spark, root)
    ids = read_table(spark, root, "price_paid").select("transaction_id").distinct().count()
    kept = sample.select("transaction_id").distinct().count()
    assert abs(kept / ids - 0.1) <= 4 * math.sqrt(0.09 / ids)
    full = np.array([r[0] for r in read_table(spark, root, "price_paid").select("price").collect()], dtype=float)
    part = np.array([r[0] for r in sample.select("price").collect()], dtype=float)
    assert abs(part.mean() - full.mean()) <= 4 * full.std() / math.sqrt(len(part))


def test_approximate_cutoff_rank(spark, root, prices):
    row = distribution.price_cutoff_approx(spark, root).first()
    s = np.sort(prices)
    n = len(s)
    target = math.ceil(0.99 * n)
    lo, hi = np.searchsorted(s, row["cutoff"], "left") + 1, np.searchsorted(s, row["cutoff"], "right")
    assert row["n"] == n and lo - math.ceil(0.001 * n) <= target <= hi + math.ceil(0.001 * n)


def _normal_cdf(x, m, s):
    return np.array([0.5 * math.erfc(-(v - m) / (s * math.sqrt(2))) for v in x])


def _ks(values, cdf):
    v, c = np.unique(values, return_counts=True)
    cum = np.cumsum(c)
    n = len(values)
    f = cdf(v)
    return float(np.max(np.maximum(cum / n - f, f - (cum - c) / n)))


def test_ks_against_brute_force(spark, root, trimmed):
    row = distribution.ks_test_normal_moments(spark, root).first()
    m, s = trimmed.mean(), trimmed.std()
    assert row["n"] == len(trimmed) and row["mean"] == pytest.approx(m) and row["sd"] == pytest.approx(s)
    assert row["d"] == pytest.approx(_ks(trimmed, lambda v: _normal_cdf(v, m, s)), abs=1e-6)


def test_ranking_distances_against_brute_force(spark, root, trimmed):
    from conveyance.operators.families import FAMILIES

    table = {r["distribution"]: r for r in distribution.rank_distributions(spark, root).collect()}
    assert sorted(r["rank"] for r in table.values()) == list(range(1, 14))
    fits = {r["distribution"]: r for r in distribution._fit_one(spark, root, "lognorm").collect()}
    fit = fits["lognorm"]
    d = _ks(trimmed, lambda v: FAMILIES["lognorm"].cdf(v, fit["shape_a"], fit["shape_b"], fit["loc"], fit["scale"]))
    assert table["lognorm"]["ks_d"] == pytest.approx(d, rel=0.05)
    ordered = sorted(table.values(), key=lambda r: r["rank"])
    assert all(a["ks_d"] <= b["ks_d"] for a, b in zip(ordered, ordered[1:]))


def test_fitted_curve_laws(spark, root, trimmed):
    rows = distribution.fitted_curve(spark, root).collect()
    assert len(rows) == 250 and sum(r["count"] for r in rows) == len(trimmed)
    last = max(rows, key=lambda r: r["mid"])
    assert last["ecdf"] == pytest.approx(1.0) and last["cdf"] == pytest.approx(1.0)


def test_report_is_a_curve_of_the_best_family(spark, root):
    rows = distribution.price_distribution_report(spark, root).collect()
    assert len(rows) == 250 and len({r["distribution"] for r in rows}) == 1
    assert max(rows, key=lambda r: r["bin"])["cdf"] == pytest.approx(1.0)


def test_sampled_fits_follow_the_sample(spark, root):
    sample = np.array([r[0] for r in distribution.price_sample(spark, root).select("price").collect()
                       if r[0] is not None], dtype=float)
    kept = np.sort(sample[sample <= np.percentile(sample, 99)])
    rows = {r["distribution"]: r for r in distribution.price_fit_sampled(spark, root).collect()}
    assert len(rows) == 13 and all(r["n"] == len(kept) for r in rows.values())
    assert rows["uniform"]["loc"] == pytest.approx(kept[0])
    assert rows["uniform"]["scale"] == pytest.approx(kept[-1] - kept[0])
    assert rows["norm"]["loc"] == pytest.approx(kept.mean())
    assert rows["norm"]["scale"] == pytest.approx(kept.std())
    ordered = sorted(rows.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, 14))
    assert all(a["ks_d"] <= b["ks_d"] for a, b in zip(ordered, ordered[1:]))
    best = distribution.price_distribution_report(spark, root).first()
    assert best["distribution"] == ordered[0]["distribution"]


def test_regression_against_least_squares(spark, root):
    got = modelling.price_regression(spark, root).first()
    df = duckdb.sql(f"SELECT DISTINCT transaction_id, price, year(date_of_transfer) AS y, postcode, property_type "
                    f"FROM read_parquet('{root}/price_paid.parquet') WHERE price IS NOT NULL").df()

    def canon(p):
        if p is None:
            return None
        s = re.sub(r"\s+", "", p.upper())
        return s[:-3] + " " + s[-3:] if len(s) >= 3 else s

    df["c"] = df.postcode.map(canon)
    df = df[df.c.map(lambda c: c is not None and re.match(r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}$", c) is not None)]
    df["area"] = df.c.str.extract(r"^([A-Z]+)", expand=False)
    import pandas as pd

    x = pd.get_dummies(df[["area", "property_type"]], drop_first=True).astype(float)
    x.insert(0, "year", df.y.astype(float))
    x.insert(0, "one", 1.0)
    beta, *_ = np.linalg.lstsq(x.values, df.price.values.astype(float), rcond=None)
    res = df.price.values - x.values @ beta
    r2 = 1 - (res ** 2).sum() / ((df.price - df.price.mean()) ** 2).sum()
    assert got["n_rows"] == len(df) and got["n_terms"] == x.shape[1] and got["r2"] == pytest.approx(r2, rel=1e-6)


def test_weekly_context_joins_its_parts(spark, root):
    ctx = weekly.weekly_context(spark, root).collect()
    rate = {r[0]: r[1] for r in duck(root, weekly.WEEKLY_BASE_RATE_SQL)[1]}
    infl = {r[0]: r[1] for r in duck(root, weekly.WEEKLY_INFLATION_SQL)[1]}
    ev = {r[0]: r[1] for r in duck(root, weekly.WEEKLY_EVENTS_SQL)[1]}
    assert len(ctx) == len(rate)
    for r in ctx:
        assert r["base_rate"] == rate[r["week_start"]] and list(r["events"]) == list(ev[r["week_start"]])
        assert (r["inflation"] is None and infl[r["week_start"]] is None) or \
            r["inflation"] == pytest.approx(infl[r["week_start"]])


def test_ingest_round_trip_and_quarantine_law(spark, root):
    out = tempfile.mkdtemp(prefix="ingest-")
    source = read_table(spark, root, "price_paid")
    register.run_ingest_price_paid(spark, source, os.path.join(out, "sales"), os.path.join(out, "quarantine"))
    back = spark.read.parquet(os.path.join(out, "sales")).drop("transfer_year")
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    written = back.count()
    assert written + quarantined.count() == source.count()
    assert_matches(back.select(*register.ingest_price_paid(spark, root).columns), root, register.INGEST_PRICE_PAID_SQL)
    register.run_ingest_price_paid(spark, source, os.path.join(out, "sales"), os.path.join(out, "quarantine"))
    assert spark.read.parquet(os.path.join(out, "sales")).count() == written


def test_heatmap_written_once_per_run(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="heatmap-"), "heatmap")
    spatial.write_tile_heatmap(spark, root, out)
    spatial.write_tile_heatmap(spark, root, out)
    assert_matches(spark.read.parquet(out), root, spatial.TILE_HEATMAP_SQL)
