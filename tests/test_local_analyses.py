"""Neighbourhood sums, match confidence, price summaries and trend lines against plain recomputations.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from conveyance.operators import match_model, neighbourhood, quantile_summaries, segments
from conveyance.plans import certificates, maps, trends
from conveyance.sources.tables import SCHEMAS, read_table


def test_earlier_nearby_matches_all_pairs_across_squares_and_spans(spark):
    rng = random.Random(3)
    places = [(rng.randint(-30, 30) * 10, rng.randint(-30, 30) * 10) for _ in range(40)]
    events = [(*rng.choice(places[:3] if n % 3 else places), rng.choice("DF"), rng.randint(0, 400), rng.randint(1, 99))
              for n in range(700)]
    got = neighbourhood.earlier_nearby(spark.createDataFrame(events, "x long, y long, kind string, day int, value long"),
                                       radius=50, window=30, square=100, rows_per_task=20).collect()
    want = {}
    for x, y, kind, day, _ in events:
        near = [v for a, b, k, d, v in events if k == kind and 1 <= day - d <= 30 and (a - x) ** 2 + (b - y) ** 2 <= 2500]
        want[x, y, kind, day] = (len(near), sum(near))
    assert {(r.x, r.y, r.kind, r.day): (r.near_n, r.near_total) for r in got} == want
    assert len(got) == len(want)


def _brute_match(certs, sales):
    """Confidence by forming all pairs, after the definition of the model."""
    pairs = [(c, s, tuple(a == b for a, b in zip(c[2:], s[2:], strict=True))) for c in certs for s in sales if c[1] == s[1]]
    u = [sum(agree[f] for _, _, agree in pairs) / len(pairs) for f in range(3)]
    p, m, moved = 0.01, [0.9] * 3, 1.0
    while True:
        w = []
        for _, _, agree in pairs:
            yes, no = p, 1 - p
            for f in range(3):
                yes *= m[f] if agree[f] else 1 - m[f]
                no *= u[f] if agree[f] else 1 - u[f]
            w.append(yes / (yes + no) if yes else 0.0)
        if moved < 1e-9:
            break
        new_p = sum(w) / len(w)
        new_m = [sum(x for x, (_, _, agree) in zip(w, pairs, strict=True) if agree[f]) / sum(w) for f in range(3)]
        moved = max(abs(new_p - p), *(abs(a - b) for a, b in zip(new_m, m, strict=True)))
        p, m = new_p, new_m
    best = {}
    for x, (c, s, _) in zip(w, pairs, strict=True):
        if x >= 0.5 - 1e-12:
            best[c[0]] = min(best.get(c[0], (0, "~")), (-round(x, 9), s[0]))
    return {c: (s, -x) for c, (x, s) in best.items()}


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_match_confidence_equals_that_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    homes = [(f"P{rng.randint(1, 6)}", str(rng.randint(1, 9)), rng.choice(["OAK ROAD", "ELM ROAD"]), rng.choice(["", "WICK"]))
             for _ in range(30)]

    def seen(home):
        return [home[0], *(value if rng.random() < 0.9 else "?" for value in home[1:])]

    certs = [[f"c{n}", *seen(rng.choice(homes))] for n in range(40)]
    sales = [[f"s{n}", *seen(rng.choice(homes))] for n in range(50)]
    fields = ["house", "street", "locality"]
    left = spark.createDataFrame(certs, ["lmk_key", "postcode", *fields])
    right = spark.createDataFrame(sales, ["transaction_id", "postcode", *fields])
    counts = match_model.pattern_counts(left, right, fields, "postcode")
    assert sum(counts.values()) == sum(c[1] == s[1] for c in certs for s in sales)
    chances = match_model.match_chances(counts)
    got = match_model.best_partners(left, right, chances, "postcode", "lmk_key", "transaction_id").collect()
    want = _brute_match(certs, sales)
    assert {r.lmk_key: r.transaction_id for r in got} == {c: s for c, (s, _) in want.items()}
    assert all(math.isclose(r.confidence, want[r.lmk_key][1], abs_tol=1e-6) for r in got)


def test_a_field_that_speaks_against_a_match_is_followed(spark):
    left = spark.createDataFrame([("c", "P", "1", "x")], "l string, block string, a string, b string")
    right = spark.createDataFrame([("r1", "P", "1", "x"), ("r2", "P", "1", "y"), ("r3", "P", "2", "y")],
                                  "r string, block string, a string, b string")
    chances = {frozenset("ab"): 0.6, frozenset("a"): 0.9, frozenset("b"): 0.1, frozenset(): 0.1}
    got = match_model.best_partners(left, right, chances, "block", "l", "r").collect()
    assert [tuple(row) for row in got] == [("c", "r2", 0.9)]
    none = match_model.best_partners(left, right, dict.fromkeys(chances, 0.2), "block", "l", "r")
    assert none.columns == ["l", "r", "confidence"] and none.count() == 0


def test_match_patterns_are_summed_one_at_a_time(spark):
    alike = spark.createDataFrame([("p", "1", "x", 2, 3), ("p", "1", "y", 1, 0), ("q", "1", "x", 4, 0)],
                                  "block string, house string, street string, l long, r long")
    pairs = match_model._agreeing_pairs(alike, ["block", "house"])
    assert int(pairs.first().pairs) == 9
    # no row is repeated for the sake of other patterns
    assert "Generate" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_match_confidence_of_the_tables(spark, tiny):
    got = {row.lmk_key: row for row in certificates.certificate_match_confidence(spark, tiny).collect()}
    exact = certificates.epc_exact_match(spark, tiny).select("lmk_key").distinct().collect()
    assert all(0.5 <= row.confidence <= 1 for row in got.values())
    assert sum(row.lmk_key in got for row in exact) >= 0.95 * len(exact) > 0


def test_merged_summaries_keep_ranks_within_a_hundredth(spark):
    rng = random.Random(5)
    rows = [("big", year, int(rng.lognormvariate(12, 1)) // 1000) for year in range(2000, 2006) for _ in range(year % 7 * 900 + 30)]
    rows += [("small", 2000 + n % 3, rng.randint(1, 40)) for n in range(90)]
    prices = spark.createDataFrame(rows, "tile_name string, year int, price long").groupBy("tile_name", "year", "price").count()
    summaries = quantile_summaries.summarise(prices.withColumnRenamed("count", "sales"), ["tile_name", "year"], "price", "sales")
    assert max(r["count"] for r in summaries.groupBy("tile_name", "year").count().collect()) <= quantile_summaries.PARTS + 1
    for row in maps.quartiles_of(summaries.repartition(5)).collect():
        sold = sorted(price for tile, _, price in rows if tile == row.tile_name)
        assert row.sales == len(sold)
        for name, q in maps.QUARTILES.items():
            ranks = [n for n, price in enumerate(sold, 1) if price == row[name]]
            assert min(abs(n - math.ceil(q * len(sold))) for n in ranks) <= len(sold) // 100


def test_a_new_year_only_adds_its_price_summaries(spark, tiny, tmp_path):
    out = str(tmp_path / "summaries")
    years = [row.year for row in maps.tile_price_summaries(spark, tiny).select("year").distinct().collect()]
    maps.write_tile_price_summaries(spark, tiny, out, sorted(years)[:-1])
    before = {path: path.stat().st_mtime_ns for path in (tmp_path / "summaries").glob("year=*/*.parquet")}
    maps.write_tile_price_summaries(spark, tiny, out, sorted(years)[-1:])
    assert all(path.stat().st_mtime_ns == time for path, time in before.items())
    assert sorted(maps.quartiles_of(spark.read.parquet(out)).collect()) == sorted(maps.tile_price_quartiles(spark, tiny).collect())


def _cost(y, cuts, noise):
    total = 0.0
    for a, b in itertools.pairwise([*cuts, len(y)]):
        t = np.arange(a, b)
        total += float(np.sum((y[a:b] - np.polyval(np.polyfit(t, y[a:b], 1), t)) ** 2)) / noise
    return total + 3 * math.log(len(y)) * len(cuts)


@pytest.mark.parametrize("seed", range(6))
def test_trend_runs_cost_no_more_than_any_other_cuts(seed):
    rng = np.random.default_rng(seed)
    y = np.concatenate([np.linspace(0, 40, 11), np.linspace(90, 20, 10 + seed), np.full(9, 60.0)]) + rng.normal(0, 4, 30 + seed)
    noise = float(np.mean(np.diff(y) ** 2)) / 2
    n, found = len(y), segments.trend_runs(y, noise)
    others = [[0], *[[0, a] for a in range(8, n - 7)], *[[0, a, b] for a in range(8, n - 15) for b in range(a + 8, n - 7)],
              *[[0, a, b, c] for a in range(8, n - 23) for b in range(a + 8, n - 15) for c in range(b + 8, n - 7)]]
    assert found in others
    assert _cost(y, found, noise) <= min(_cost(y, cuts, noise) for cuts in others) * (1 + 1e-9)


def test_weekly_trends_cover_every_week_of_every_series(spark, sf):
    rows = trends.weekly_sales_trends(spark, sf).collect()
    sales = read_table(spark, sf, "price_paid").select("date_of_transfer").toPandas()["date_of_transfer"].dt.date
    last = max(sales)
    weeks = [dt.date(2020, 1, 6) + dt.timedelta(weeks=n) for n in range(400)]
    weeks = [week for week in weeks if week + dt.timedelta(days=6) <= last]
    country = {row.week_start: row.sales for row in rows if row.region is None}
    assert country == {week: sum(week <= day < week + dt.timedelta(days=7) for day in sales) for week in weeks}
    assert len(rows) == len(weeks) * len({row.region for row in rows}) and len({row.region for row in rows}) > 5
    for row in rows:
        assert row.trend_start <= row.week_start
        assert row.deviation is None or math.copysign(1, row.deviation) == math.copysign(1, row.sales - row.trend)


def test_trends_of_no_sales_are_empty(spark, tmp_path, sf):
    for name in ("price_paid", "postcode_directory", "region_names"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert trends.weekly_sales_trends(spark, str(tmp_path)).count() == 0
    assert maps.equal_sales_squares(spark, str(tmp_path)).count() == 0
