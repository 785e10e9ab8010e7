"""Weekly revisions, field information, mixtures and postcode evidence against plain recomputations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from conveyance.operators import information, mixtures
from conveyance.plans import certificates, distribution, modelling, register, valuations
from conveyance.sources.tables import SCHEMAS, read_table
from tests.test_register import simulate


def _weeks(rows):
    """Sales and their value per week of a register's rows."""
    count, value = Counter(), Counter()
    for row in rows:
        day = row[2].date() if hasattr(row[2], "date") else row[2]
        week = day - dt.timedelta(days=day.weekday())
        count[week] += 1
        value[week] += row[1]
    return count, value


def test_revisions_are_the_changes_between_registers(spark, tiny):
    base, changes = (read_table(spark, tiny, name).toPandas() for name in ("price_paid", "monthly_changes"))
    months, want = sorted(changes["release_month"].unique()), set()
    before = _weeks(simulate(base, changes[:0]))
    for month in months:
        after = _weeks(simulate(base, changes[changes["release_month"] <= month]))
        want |= {(month, week, before[0][week], after[0][week], before[1][week], after[1][week])
                 for week in {*before[0], *after[0]} if (before[0][week], before[1][week]) != (after[0][week], after[1][week])}
        before = after
    got = register.weekly_figure_revisions(spark, tiny)
    assert got.columns == ["release_month", "week_start", "sales_before", "sales_after", "value_before", "value_after"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def _bits(pairs):
    n, cells = len(pairs), Counter(pairs)
    one, other = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    return (sum(c / n * math.log2(c * n / (one[a] * other[b])) for (a, b), c in cells.items()),
            (len(one) - 1) * (len(other) - 1) / (2 * n * math.log(2)))


def test_field_information_matches_its_definition(spark):
    # invented levels; "b" follows the target, "a" doesn't
    rng = random.Random(2)
    rows = [(t, rng.choice("xyz"), rng.choice([t % 3, t % 3, None]), rng.choice("pq")) for t in (rng.randint(0, 9) for _ in range(400))]
    table = spark.createDataFrame(rows, "t int, a string, b int, c string")
    got = {(r.field, r.second_field): (r.bits, r.chance_bits) for r in information.field_information(table, "t", ["c", "b", "a"]).collect()}
    names = "abc"
    want = {(names[i], None): _bits([(r[i + 1], r[0]) for r in rows]) for i in range(3)}
    want |= {(names[i], names[j]): _bits([((r[i + 1], r[j + 1]), r[0]) for r in rows]) for i in range(3) for j in range(i + 1, 3)}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key], abs=1e-9) for key in want)
    assert information.field_information(table.limit(0), "t", ["a", "b"]).count() == 0


def test_levels_are_tenths_of_the_rows_with_smaller_values(spark):
    rng = random.Random(4)
    values = [(rng.choice("gh"), rng.choice([None, *range(30)])) for _ in range(500)]
    table = spark.createDataFrame(values, "g string, v int")
    found = table.join(information.level_starts(table, ["g"], "v"), "g").select(
        "g", "v", information.level_of(table.v, "starts").alias("level")).distinct().collect()
    for row in found:
        known = [v for g, v in values if g == row.g and v is not None]
        tenth = {v: 10 * sum(x < v for x in known) // len(known) for v in known}
        if row.v is None:
            assert row.level is None
        else:
            assert row.level == len({t for t in tenth.values() if t <= tenth[row.v]})


def test_price_fields_tell_more_in_pairs(spark, tiny):
    rows = modelling.price_field_information(spark, tiny).collect()
    alone = {row.field: row.bits for row in rows if row.second_field is None}
    assert len(alone) == 10 and len(rows) == 55
    assert all(row.bits >= max(alone[row.field], alone[row.second_field]) - 1e-9 for row in rows if row.second_field)


def test_mixture_finds_the_markets_it_was_drawn_from(spark):
    rng = np.random.default_rng(3)
    prices = np.round(np.exp(np.concatenate([rng.normal(11, 0.3, 6_000), rng.normal(13, 0.2, 3_000)])))
    values, counts = np.unique(prices, return_counts=True)
    wv = spark.createDataFrame(list(zip(values.tolist(), counts.tolist(), strict=True)), "x double, w long").repartition(3)
    fits = mixtures.fit_mixtures(wv, 3)
    two = fits[1][0]
    assert two.means == pytest.approx([11, 13], abs=0.03) and two.sds == pytest.approx([0.3, 0.2], abs=0.02)
    assert two.weights == pytest.approx([2 / 3, 1 / 3], abs=0.02)
    z = np.log(prices)
    density = sum(w / (s * math.sqrt(2 * math.pi)) * np.exp(-0.5 * ((z - m) / s) ** 2) for w, m, s in
                  zip(two.weights, two.means, two.sds, strict=True)) / prices
    assert fits[1][1] == pytest.approx(float(np.log(density).sum()), rel=1e-9)
    assert fits[0][1] < fits[1][1] <= fits[2][1] * (1 - 1e-6)


def test_price_mixture_of_the_tables(spark, tiny, tmp_path):
    rows = distribution.price_mixture(spark, tiny).collect()
    assert [(row.k, row.component) for row in rows] == [(k, n) for k in range(1, 7) for n in range(1, k + 1)]
    fits = {row.k: row.log_likelihood for row in rows}
    assert all(fits[k + 1] >= fits[k] * (1 + 1e-6) for k in range(1, 6))
    assert len({row.k for row in rows if row.chosen}) == 1
    assert all(row.log_sd >= 0.05 and 0 <= row.ks_d <= 1 for row in rows)
    spark.createDataFrame([], SCHEMAS["price_paid"]).write.parquet(str(tmp_path / "price_paid.parquet"))
    assert distribution.price_mixture(spark, str(tmp_path)).count() == 0


def test_records_without_a_district_lend_no_postcode(spark, tmp_path, tiny):
    """Made-up sales of one address: only those with a district share its postcode."""
    known = read_table(spark, tiny, "postcode_directory").first()["pcds"]
    blank = {f.name: None for f in SCHEMAS["price_paid"].fields} | {"street": "OAK ROAD", "paon": "1"}
    sales = [blank | {"transaction_id": name, "postcode": postcode, "district": district} for name, postcode, district in
             [("a", known, None), ("b", None, None), ("c", known, " Wick"), ("d", None, "WICK")]]
    spark.createDataFrame(sales, SCHEMAS["price_paid"]).write.parquet(str(tmp_path / "price_paid.parquet"))
    spark.createDataFrame([], SCHEMAS["energy_certificates"]).write.parquet(str(tmp_path / "energy_certificates.parquet"))
    read_table(spark, tiny, "postcode_directory").write.parquet(str(tmp_path / "postcode_directory.parquet"))
    got = {row.transaction_id: row.method for row in certificates.sale_postcode_repair(spark, str(tmp_path)).collect()}
    assert got == {"a": "as_written", "b": "none", "c": "as_written", "d": "same_address"}


def test_valuation_features_derive_the_sales_once(spark, tiny):
    plan = valuations.valuation_features(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "price_paid" not in plan  # stored sales serve as features, as neighbours and for the latest day


def test_valuations_learn_only_from_older_sales_and_beat_plain_means(spark, tmp_path, tiny):
    """Made-up sales whose price depends on type and floor area, which only certificates tell."""
    rng = random.Random(8)
    places = [row.pcds for row in read_table(spark, tiny, "postcode_directory").limit(40).collect()]
    sale, cert = ({f.name: None for f in SCHEMAS[name].fields} for name in ("price_paid", "energy_certificates"))
    sales, certs = [], []
    for n in range(1_500):
        area, kind, day = rng.choice([50.0, 80.0, 120.0]), rng.choice("DF"), dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 1_500))
        price = int(math.exp(11 + (kind == "D") + math.log(area / 50) + rng.gauss(0, 0.1)))
        where = {"postcode": rng.choice(places)}
        sales.append(sale | where | {"transaction_id": f"t{n}", "price": price, "date_of_transfer": day, "property_type": kind,
                                     "old_new": "N", "paon": str(n), "street": "OAK ROAD"})
        certs.append(cert | where | {"lmk_key": f"c{n}", "address1": f"{n} OAK ROAD", "total_floor_area": area,
                                     "inspection_date": dt.date(2019, 1, 1), "building_reference_number": n, "current_energy_efficiency": 60})

    def write(folder, changed):
        spark.createDataFrame(changed, SCHEMAS["price_paid"]).write.parquet(f"{folder}/price_paid.parquet")
        spark.createDataFrame(certs, SCHEMAS["energy_certificates"]).write.parquet(f"{folder}/energy_certificates.parquet")
        for name in ("postcode_directory", "region_names"):
            read_table(spark, tiny, name).write.parquet(f"{folder}/{name}.parquet")

    one, other = str(tmp_path / "one"), str(tmp_path / "other")
    write(one, sales)
    r2 = valuations.run_price_valuations(spark, one, f"{one}/valued", f"{one}/model")
    got = {row.transaction_id: row for row in spark.read.parquet(f"{one}/valued").collect()}
    latest = max(row["date_of_transfer"] for row in sales)
    assert got.keys() == {row["transaction_id"] for row in sales if (latest - row["date_of_transfer"]).days < 365}
    assert r2 > 0.9
    assert 0.7 < sum(row.low <= row.log_price <= row.high for row in got.values()) / len(got) < 0.9
    write(other, [row | {"price": row["price"] * (3 if row["date_of_transfer"] == latest else 1)} for row in sales])
    again = valuations.price_valuations(spark, other).collect()
    assert all(row.estimate == pytest.approx(got[row.transaction_id].estimate, abs=1e-6) for row in again)
