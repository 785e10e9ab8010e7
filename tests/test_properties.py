"""Property-level analyses and price models against plain recomputations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conveyance.operators.register import SALE_COLUMNS
from conveyance.plans import certificates, modelling, properties, register
from conveyance.sources.tables import PRICE_PAID_SCHEMA, read_table
from tests.test_register import simulate


@pytest.fixture(scope="module")
def members(spark, tiny):
    return properties.property_register(spark, tiny).toPandas()


def test_properties_are_the_connected_records(spark, tiny, members):
    keys = certificates.epc_address_normalize(spark, tiny).toPandas()
    certs = read_table(spark, tiny, "energy_certificates").toPandas().set_index("lmk_key")
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for row in keys.itertuples():
        me = (row.source, row.id)
        words = " ".join({"RD": "ROAD", "ST": "STREET"}.get(word, word) for word in row.address_key.split(" "))
        links = [("address", row.postcode, words)] if row.postcode and words else []
        if row.source == "certificate":
            cert = certs.loc[row.id]
            links += [("building", int(cert.building_reference_number))]
            links += [] if pd.isna(cert.uprn) else [("uprn", int(cert.uprn))]
        root(me)
        for link in links:
            parent[root(link)] = root(me)
    groups = {}
    for row in keys.itertuples():
        groups.setdefault(root((row.source, row.id)), []).append((row.source, row.id))
    expected = {record: min(group)[1] for group in groups.values() for record in group}
    assert {(row.source, row.id): row.property_id for row in members.itertuples()} == expected
    assert len(members) == len(keys)
    sizes = members.groupby("property_id").size()
    assert (members.certificates + members.sales == members.property_id.map(sizes)).all()


def test_features_hold_the_latest_certificate_known_at_the_sale(spark, tiny, members):
    found = properties.sale_feature_table(spark, tiny).toPandas()
    sales = read_table(spark, tiny, "price_paid").toPandas().drop_duplicates("transaction_id")
    certs = read_table(spark, tiny, "energy_certificates").toPandas()
    home = members.set_index(["source", "id"]).property_id
    certs["home"] = home["certificate"].loc[certs.lmk_key].to_numpy()
    sales["home"] = home["sale"].loc[sales.transaction_id].to_numpy()
    both = sales[["transaction_id", "home", "date_of_transfer"]].merge(certs, on="home")
    both = both[pd.to_datetime(both.inspection_date) <= both.date_of_transfer]
    last = both.sort_values(["inspection_date", "lodgement_datetime", "lmk_key"]).groupby("transaction_id").lmk_key.last()
    assert len(found) == len(sales) and len(last) > 10
    assert found.dropna(subset="lmk_key").set_index("transaction_id").lmk_key.to_dict() == last.to_dict()


def test_repeat_sales_index_is_the_least_squares_fit(spark, tiny, tmp_path):
    # sales made up for the test: forty homes, each sold up to four times
    rng = np.random.default_rng(3)
    sales = [(f"{{{home}-{turn}}}", int(rng.integers(50_000, 900_000)), dt.datetime(int(rng.integers(2000, 2008)), 5, 1),
              "XE1 1AA", None, str(home), "HIGH STREET") for home in range(40) for turn in range(home % 5)]
    names = ["transaction_id", "price", "date_of_transfer", "postcode", "saon", "paon", "street"]
    blank = [F.lit(None).cast(field.dataType).alias(field.name) for field in PRICE_PAID_SCHEMA if field.name not in names]
    typed = [F.col(field.name).cast(field.dataType) for field in PRICE_PAID_SCHEMA if field.name in names]
    made = spark.createDataFrame(sales + sales[:5], ", ".join(
        f"{name} {kind}" for name, kind in zip(names, ["string", "long", "timestamp_ntz", *["string"] * 4], strict=True)))
    made.select(*typed, *blank).write.parquet(f"{tmp_path}/price_paid.parquet")
    read_table(spark, tiny, "energy_certificates").limit(0).write.parquet(f"{tmp_path}/energy_certificates.parquet")

    found = properties.repeat_sales_index(spark, str(tmp_path)).toPandas().set_index("year")
    pairs = []
    for home in range(40):
        own = sorted((row[2], row[0], row[1]) for row in sales if row[5] == str(home))
        pairs += [(a[0].year, b[0].year, math.log(b[2] / a[2])) for a, b in zip(own, own[1:]) if a[0].year != b[0].year]
    first, design = min(pair[0] for pair in pairs), np.zeros((len(pairs), 2010))
    for at, (start, end, _) in enumerate(pairs):
        design[at, end], design[at, start] = 1, -1
    later = [year for year in found.index if year != first]
    level = np.linalg.lstsq(design[:, later], [pair[2] for pair in pairs], rcond=None)[0]
    assert found["index"][first] == 100 and found.sales.sum() == len(sales) and found.pairs.sum() == 2 * len(pairs)
    assert found["index"][later].to_numpy() == pytest.approx(100 * np.exp(level))


def test_years_without_a_chain_of_pairs_have_no_index():
    levels = properties._index_levels([(2000, 2001, 2, 0.2), (2005, 2006, 1, 0.5)])
    assert levels == {2000: 0.0, 2001: pytest.approx(0.1)}
    assert properties._index_levels([]) == {}


def _design(frame, year):
    levels = [pd.get_dummies(frame[name]).astype(float) for name in ("area", "property_type")]
    return np.column_stack([np.ones(len(frame)), frame[year], *levels])


def test_backtest_predicts_each_year_from_earlier_ones(spark, sf):
    found = modelling.price_model_backtest(spark, sf).toPandas().set_index("year")
    rows = modelling.regression_frame(spark, sf).where("price >= 1").toPandas()
    rows["log"], rows["no"] = np.log(rows.price), rows.year - 2000
    design = _design(rows, "no")
    assert found.scored_rows.iloc[0] == 0
    for year in (2003, 2015, 2024):
        past, now = (rows.year < year).to_numpy(), (rows.year == year).to_numpy()
        seen = (rows.area.isin(rows.area[past]) & rows.property_type.isin(rows.property_type[past])).to_numpy()
        guess = design[now & seen] @ np.linalg.lstsq(design[past], rows.log[past], rcond=None)[0]
        actual = rows.log[now & seen]
        line = found.loc[year]
        assert (line.train_rows, line.scored_rows, line.unscored_rows) == (past.sum(), len(actual), (now & ~seen).sum())
        assert line.bias == pytest.approx((guess - actual).mean(), abs=1e-8)
        assert line.r2 == pytest.approx(1 - ((guess - actual) ** 2).sum() / ((actual - actual.mean()) ** 2).sum(), abs=1e-8)


def test_gains_equal_fits_on_all_rows(spark, sf):
    found = modelling.price_model_gains(spark, sf).toPandas().set_index("model")
    rows = properties.sale_feature_table(spark, sf).toPandas().dropna(
        subset=["log_price", "area", "floor_area", "number_habitable_rooms"])
    plain = _design(rows, "year")
    yearly = np.column_stack([plain, pd.get_dummies(rows.year).astype(float)])
    details = np.column_stack([yearly, np.log(rows.floor_area), rows.number_habitable_rooms, rows.current_energy_efficiency,
                               pd.get_dummies(rows.built_form.fillna("")).astype(float)])
    for name, design in (("plain", plain), ("yearly", yearly), ("property", details)):
        residual = rows.log_price - design @ np.linalg.lstsq(design, rows.log_price, rcond=None)[0]
        assert found.r2[name] == pytest.approx(1 - residual.var(ddof=0) / rows.log_price.var(ddof=0), abs=1e-7)
        assert found.n_rows[name] == len(rows)


def test_history_gives_the_register_after_each_release(spark, tiny):
    history = register.register_history(spark, tiny).cache()
    base, changes = (read_table(spark, tiny, name).toPandas() for name in ("price_paid", "monthly_changes"))
    assert history.count() == history.select("transaction_id", "valid_from").distinct().count()
    for month in sorted(changes.release_month.unique())[::6]:
        then = history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(month)))
                             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(month))))
        expected = simulate(base, changes[changes.release_month <= month])
        assert {(row.transaction_id, row.price, row.postcode) for row in then.collect()} == {
            (row[0], row[1], row[SALE_COLUMNS.index("postcode")]) for row in expected}
    current = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    latest = register.apply_monthly_changes(spark, tiny)
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()
