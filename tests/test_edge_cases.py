"""Edge cases of the analyses, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conveyance.functions.dates import parse_short_date, week_start
from conveyance.operators import audits, histograms, ranks, spatial, weekly
from conveyance.operators.distributions import Fit, ks_distances
from conveyance.sources import series


def square(x0, y0, size=10000.0):
    return [(x0, y0), (x0, y0 + size), (x0 + size, y0 + size), (x0 + size, y0), (x0, y0)]


@pytest.fixture(scope="module")
def four_tiles(spark):
    rows = [("A", square(0.0, 0.0)), ("B", square(10000.0, 0.0)), ("C", square(0.0, 10000.0)),
            ("D", square(10000.0, 10000.0))]
    return spark.createDataFrame(rows, "tile_name string, ring array<struct<x:double,y:double>>")


@pytest.fixture(scope="module")
def points(spark):
    rows = [("inside", 5000, 5000), ("edge", 10000, 5000), ("corner", 10000, 10000), ("none", None, None)]
    return spark.createDataFrame(rows, "postcode string, easting bigint, northing bigint")


def test_spatial_join_counts_boundary_points_in_every_tile(points, four_tiles):
    got = spatial.spatial_join(points, four_tiles).groupBy("postcode").agg(F.count("tile_name").alias("n"))
    assert {r["postcode"]: r["n"] for r in got.collect()} == {"inside": 1, "edge": 2, "corner": 4, "none": 0}


def test_assign_tile_is_half_open(points, four_tiles):
    got = {r["postcode"]: r["tile_name"] for r in spatial.assign_tile(points, four_tiles).collect()}
    assert got == {"inside": "A", "edge": "B", "corner": "D", "none": None}


def test_spatial_join_respects_rings_a_millimetre_short(spark):
    ring = [(0.0, 0.0), (0.0, 9999.999), (9999.999, 9999.999), (9999.999, 0.0), (0.0, 0.0)]
    tiles = spark.createDataFrame([("S", ring)], "tile_name string, ring array<struct<x:double,y:double>>")
    pts = spark.createDataFrame([("p", 10000, 5000), ("q", 0, 5000)], "postcode string, easting bigint, northing bigint")
    got = {r["postcode"]: r["tile_name"] for r in spatial.spatial_join(pts, tiles).collect()}
    assert got == {"p": None, "q": "S"}


def test_strict_fold_nulls_tiles_missing_a_year(spark):
    partials = spark.createDataFrame([("T", 2020, 2, 2, 30)],
                                     "tile_name string, year int, sales bigint, priced bigint, price_sum bigint")
    loose = spatial.fold_partials(partials).first()
    strict = spatial.fold_partials(partials, [2020, 2021], strict=True).first()
    assert loose["sales"] == 2 and strict["sales"] is None and strict["mean_price"] is None


def test_tile_partials_count_ids_and_average_priced_rows(spark):
    located = spark.createDataFrame([("a", 2020, 10, "T"), ("b", 2020, 20, "T"), ("c", 2020, None, "T")],
                                    "transaction_id string, year int, price bigint, tile_name string")
    folded = spatial.fold_partials(spatial.year_partials(located)).first()
    assert folded["sales"] == 3 and folded["mean_price"] == 15.0


def test_merge_partials_counts_missing_side_as_zero(spark):
    schema = "tile_name string, sales bigint, priced bigint, price_sum bigint"
    a = spark.createDataFrame([("T", 1, 1, 10), ("U", 2, 0, 0)], schema)
    b = spark.createDataFrame([("T", 3, 3, 30)], schema)
    got = {r["tile_name"]: r for r in spatial.merge_partials(a, b).collect()}
    assert got["T"]["sales"] == 4 and got["T"]["in_both"] and got["T"]["mean_price"] == 10.0
    assert got["U"]["mean_price"] is None and not got["U"]["in_both"]


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 5),), (dt.date(2020, 1, 6),), (dt.date(2020, 1, 1),)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2019, 12, 30), dt.date(2020, 1, 6), dt.date(2019, 12, 30)]


def test_quartiles_and_interpolated_percentile(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v bigint")
    q = ranks.group_quantiles(df.withColumn("g", F.lit(1)), ["g"], "v", {"a": .25, "b": .5, "c": .75}).first()
    assert (q["a"], q["b"], q["c"]) == (1, 2, 3)
    p = ranks.interpolated_percentile(df, "v", 0.99).first()
    assert p["n"] == 4 and abs(p["cutoff"] - 3.97) < 1e-12


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_cumulative_counts_against_sorting(spark, buckets):
    values = [5, 1, 1, 9, 3, 3, 3, 7, 2, 2, 8, 1, 6]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r["v"]: (r["count"], r["cumulative"], r["n"]) for r in ranks.cumulative_counts(df, "v", buckets).collect()}
    expected = {v: (values.count(v), sum(1 for x in values if x <= v), len(values)) for v in set(values)}
    assert got == expected


def test_histograms_left_and_right(spark):
    df = spark.createDataFrame([(0,), (25,), (50,), (75,), (100,)], "v bigint")
    left = [r["count"] for r in histograms.histogram_left(df, "v", 4).orderBy("bin").collect()]
    right = histograms.histogram_right(df, "v", 4).orderBy("bin").collect()
    assert left == [1, 1, 1, 2]
    assert [r["count"] for r in right] == [2, 1, 1, 1]
    assert abs(right[0]["mid"] - 12.45) < 1e-9


def test_histograms_with_a_single_value(spark):
    df = spark.createDataFrame([(7,), (7,)], "v bigint")
    left = [r["count"] for r in histograms.histogram_left(df, "v", 4).orderBy("bin").collect()]
    right = histograms.histogram_right(df, "v", 4).orderBy("bin").collect()
    assert left == [2, 0, 0, 0] and [r["count"] for r in right] == [0, 2, 0, 0]
    assert right[1]["upper"] == right[2]["lower"] == 7


def test_nth_last_week_of_a_short_year(spark):
    weeks = spark.createDataFrame([(dt.date(2021, 3, 1), 5)], "week_start date, sales bigint")
    assert weekly.nth_last_week(weeks, 0, []).count() == 1
    assert weekly.nth_last_week(weeks, 1, []).count() == 0


def test_two_digit_years(spark):
    df = spark.createDataFrame([("20 Nov 75",), ("01 Jan 68",), ("01 jan 69",)], "d string")
    got = [r[0] for r in df.select(parse_short_date("d")).collect()]
    assert got == [dt.date(1975, 11, 20), dt.date(2068, 1, 1), dt.date(1969, 1, 1)]


def test_rate_series_closing_row_and_early_weeks(spark):
    raw = spark.createDataFrame([("01 Mar 19", 0.75), ("01 Mar 21", 0.5), ("01 Mar 21", 0.5)],
                                "date_changed string, rate double")
    rows = series.rate_series(raw, dt.date(2020, 1, 1), dt.date(2024, 7, 1)).collect()
    assert sorted((r["change_date"], r["rate"], r["is_closing"]) for r in rows) == [
        (dt.date(2021, 3, 1), 0.5, False), (dt.date(2024, 7, 1), 0.5, True)]
    weeks = spark.createDataFrame([(dt.date(2020, 1, 6),), (dt.date(2021, 3, 1),)], "week_start date")
    got = {r["week_start"]: r["base_rate"] for r in weekly.align_step(weeks, series.rate_changes(raw)).collect()}
    assert got == {dt.date(2020, 1, 6): 0.75, dt.date(2021, 3, 1): 0.5}


def test_linear_alignment(spark):
    months = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 2, 1), 4.1)],
                                   "month_start date, rate double")
    weeks = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2020, 1, 6),), (dt.date(2020, 2, 3),),
                                   (dt.date(2019, 12, 30),)], "week_start date")
    got = {r["week_start"]: r["inflation"] for r in weekly.align_linear(weeks, months).collect()}
    assert got[dt.date(2020, 1, 1)] == 1.0 and abs(got[dt.date(2020, 1, 6)] - (1.0 + 5 / 31 * 3.1)) < 1e-12
    assert got[dt.date(2020, 2, 3)] is None and got[dt.date(2019, 12, 30)] is None


def test_events_overlapping_weeks(spark):
    events = spark.createDataFrame([(dt.date(2020, 1, 5), "b", None), (dt.date(2020, 1, 1), "a", dt.date(2020, 1, 13)),
                                    (dt.date(2020, 1, 5), "b", None)], "start_date date, label string, end_date date")
    weeks = spark.createDataFrame([(dt.date(2019, 12, 30),), (dt.date(2020, 1, 6),), (dt.date(2020, 1, 20),)],
                                  "week_start date")
    got = {r["week_start"]: r["events"] for r in weekly.tag_events(weeks, events).collect()}
    assert got == {dt.date(2019, 12, 30): ["a", "b", "b"], dt.date(2020, 1, 6): ["a"], dt.date(2020, 1, 20): []}


def test_exclusion_drops_null_districts(spark):
    df = spark.createDataFrame([("X",), (None,), ("Y",)], "district string")
    assert [r[0] for r in df.where(~F.col("district").isin(["Y"])).collect()] == ["X"]


def test_key_sample_ignores_layout(spark):
    df = spark.createDataFrame([(f"id{i % 500}", i) for i in range(3000)], "transaction_id string, price bigint")
    one = histograms.key_sample(df.repartition(1), "transaction_id", 0.1, 7)
    many = histograms.key_sample(df.repartition(7, "price"), "transaction_id", 0.1, 7)
    a = sorted(tuple(r) for r in one.collect())
    assert a == sorted(tuple(r) for r in many.collect()) and 0 < len({r[0] for r in a}) < 500


def test_ties_go_to_the_smaller_id(spark):
    df = spark.createDataFrame([("b", 9), ("a", 9), ("c", 1)], "transaction_id string, price bigint")
    assert audits.extreme_row(df, "price", "transaction_id").first()["transaction_id"] == "a"
    top = audits.latest(df.withColumn("d", F.lit(1)), "d", "transaction_id", 2).collect()
    assert [(r["rank"], r["transaction_id"]) for r in top] == [(1, "a"), (2, "b")]


def test_repeated_keys_detect_disagreeing_copies(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 1, "x"), ("b", 2, "x"), ("c", 1, "y")],
                               "transaction_id string, price bigint, postcode string")
    got = {r["transaction_id"]: (r["copies"], r["identical"]) for r in audits.repeated_keys(df, "transaction_id").collect()}
    assert got == {"a": (2, True), "b": (2, False)}


def test_ks_distance_against_a_uniform(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (4.0,)], "x double")
    cum = ranks.cumulative_counts(df, "x")
    d = ks_distances(cum, "x", [Fit("uniform", None, None, 0.0, 5.0, 0.0, 4, True)])
    assert abs(d["uniform"] - 0.35) < 1e-12


def test_generated_grid_names_match_the_tile_table(spark, tiny):
    from conveyance.sources.tables import read_table

    tiles = read_table(spark, tiny, "grid_tiles")
    corners = tiles.select("tile_name", F.array_min(F.transform("ring", lambda p: p["x"])).alias("x0"),
                           F.array_min(F.transform("ring", lambda p: p["y"])).alias("y0"))
    named = corners.select("tile_name", spatial.tile_names().alias("generated"))
    assert named.where(F.col("tile_name") != F.col("generated")).count() == 0
    generated = spatial.generate_tiles(spark)
    assert generated.count() == 70 * 130
    assert generated.join(tiles.select("tile_name"), "tile_name", "left_semi").count() == tiles.count()


def test_printed_tile_centres(spark):
    df = spark.createDataFrame([(440000.0, 1200000.0), (450000.0, 1200000.0), (450000.0, 1210000.0),
                                (460000.0, 1200000.0), (460000.0, 1210000.0)], "x0 double, y0 double")
    assert [r[0] for r in df.select(spatial.tile_names()).collect()] == ["HP40", "HP50", "HP51", "HP60", "HP61"]


def test_curve_width_rules_differ_by_a_constant(spark):
    from conveyance.plans.distribution import curve

    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 3, 3, 4, 4, 5, 9]], "v double")
    hist = histograms.histogram_right(df, "v", 5)
    fit = Fit("norm", None, None, 3.5, 2.0, 0.0, 10, True)
    a = curve(hist, fit).orderBy("bin").collect()
    b = curve(hist, fit, centre_span_width=True).orderBy("bin").collect()
    # the first right-closed bin is widened by its lowered edge; the rest share one width
    ratios = {round(x["expected"] / y["expected"], 12) for x, y in zip(a[1:], b[1:])}
    assert len(ratios) == 1
    assert abs(a[-1]["cdf"] - 1) < 1e-12 and abs(b[-1]["cdf"] - 1) < 1e-12
    dens = [y["expected"] for y in b]
    assert all(abs(y["pdf_prob"] - d / sum(dens)) < 1e-12 for y, d in zip(b, dens))


def _breaches_by_hand(text):
    """Plain-Python statement of the postcode rules, for comparison."""
    import re
    if text is None:
        return {"missing"}
    squeezed = re.sub(r"\s+", "", text.upper())
    canon = f"{squeezed[:-3]} {squeezed[-3:]}" if len(squeezed) >= 3 else squeezed
    out = set()
    if canon == "":
        out.add("blank")
    if text != text.upper():
        out.add("lower_case")
    if canon != "" and text.upper() != canon:
        out.add("spacing")
    if canon != "" and not re.fullmatch(r"[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}", canon):
        out.add("pattern")
    return out


def test_postcode_breaches_agree_with_plain_rules(spark):
    texts = ["SW1A 1AA", "sw1a 1aa", "SW1A1AA", " SW1A 1AA", "SW1A  1AA", "", "   ", "\t", "AB", "A1 1AA",
             "ZZ99 9ZZ9", "EC1A\t1BB", "m1 1ae", "1AA AA1", None, "SW1A 1AA", None]
    df = spark.createDataFrame([(t,) for t in texts], "postcode string")
    got = audits.format_breaches(df, "postcode").collect()
    want_rows, want_texts = {}, {}
    for t in texts:
        for reason in _breaches_by_hand(t):
            want_rows[reason] = want_rows.get(reason, 0) + 1
            want_texts.setdefault(reason, set())
            if t is not None:
                want_texts[reason].add(t)
    assert {r["reason"]: r["rows"] for r in got} == want_rows
    assert {r["reason"]: r["distinct_values"] for r in got} == {k: len(v) for k, v in want_texts.items()}
    assert "SW1A 1AA" not in {t for v in want_texts.values() for t in v}
