"""Matching certificates to sales where one postcode holds very many addresses."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conveyance.operators import matching
from conveyance.plans import certificates
from tests.oracle import duck, normalise, same

POSTCODE = "ZZ1 1ZZ"


def _addresses(seed: int, n: int) -> list[tuple[str, str]]:
    """House and street, made up for the test."""
    rng = random.Random(seed)
    streets = [f"{a}{b} {kind}" for a in ("CAR", "PEN", "ULST", "WIN", "HOL") for b in ("BY", "FORD", "MERE", "HURST")
               for kind in ("STREET", "MEWS", "CRESCENT", "HILL")]
    return [(rng.choice(["", "", "FLAT 3 ", "APARTMENT 12 "]) + str(rng.randint(1, 400)), rng.choice(streets)) for _ in range(n)]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("crowded"))
    sales = [(f"{{{n:04}}}", POSTCODE, None, house, street) for n, (house, street) in enumerate(_addresses(1, 450))]
    sales += [("{few}", "ZZ2 2ZZ", None, "14", "CARBY LANE"), ("{name}", POSTCODE, None, "THE OLD HOUSE AT THE VERY END", "WINFORD HILL")]
    certs = [(f"{n:04}", f"{house}, {street.replace('STREET', 'ST')}", None, POSTCODE) for n, (house, street) in enumerate(_addresses(2, 450))]
    certs += [("few", "15 Carby Lane", None, "ZZ22ZZ"), ("name", "The Olde House at the Very End", "Winford Hill", POSTCODE)]
    details = [(*c, n // 2, n if n % 3 else None, datetime(2020, 1, 1) + timedelta(n)) for n, c in enumerate(certs)]
    tables = {
        "price_paid": (sales, "transaction_id string, postcode string, saon string, paon string, street string"),
        "energy_certificates": (details, "lmk_key string, address1 string, address2 string, postcode string, "
                                         "building_reference_number long, uprn long, lodgement_datetime timestamp_ntz")}
    for name, (rows, schema) in tables.items():
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{root}/{name}.parquet")
    return root


def _equals_all_pairs(spark, root, query, sql):
    got = query(spark, root)
    columns, rows = duck(root, sql)
    assert sorted(got.columns) == sorted(columns)
    got, expected = normalise(got.select(*columns).collect()), normalise(rows)
    assert len(got) == len(expected) and all(same(a, b) for a, b in zip(got, expected, strict=True))
    return got


def test_few_pairs_leave_a_crowded_postcode(spark):
    certs, sales = ([(" ".join(address), f"{n:04}") for n, address in enumerate(_addresses(seed, 500))] for seed in (3, 4))
    certs.append(("PLAS ŴYN ÂRD LANE", "c"))
    sales.append(("PLAS ŴYN ARD LANE", "s"))
    c = spark.createDataFrame(certs, "key string, id string").selectExpr(f"'{POSTCODE}' AS postcode", "key").distinct()
    s = spark.createDataFrame(sales, "key string, transaction_id string").selectExpr(f"'{POSTCODE}' AS postcode", "*").dropDuplicates(["key"])
    sizes = spark.createDataFrame([(POSTCODE, c.count(), s.count())], "postcode string, n_certs long, n_sales long")
    pairs = matching._crowded_pairs(c, s, sizes, 0.85, side=150)  # 4 x 4 cells
    found = {(row.a, row.b) for row in pairs.collect()}
    close = c.alias("c").join(s.alias("s"), "postcode").where(
        "1 - levenshtein(c.key, s.key) / greatest(length(c.key), length(s.key)) >= 0.85").selectExpr("c.key AS a", "s.key AS b")
    assert {(row.a, row.b) for row in close.collect()} <= found
    assert pairs.count() == len(found) < 0.05 * c.count() * s.count()


def test_addresses_are_not_copied_for_each_band_they_meet(spark):
    c = spark.createDataFrame([(POSTCODE, f"{n} CARBY LANE") for n in range(300)], "postcode string, key string")
    s = c.withColumn("transaction_id", F.col("key"))
    sizes = spark.createDataFrame([(POSTCODE, 300, 300)], "postcode string, n_certs long, n_sales long")
    plan = matching._crowded_pairs(c, s, sizes, 0.85, side=30)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan


def test_property_reference_of_repeated_deliveries(spark, crowded, tmp_path):
    """A sale that was delivered twice has one row."""
    for name in ("price_paid", "energy_certificates"):
        rows = spark.read.parquet(f"{crowded}/{name}.parquet")
        pq.write_table((rows.union(rows) if name == "price_paid" else rows).toArrow(), f"{tmp_path}/{name}.parquet")
    _equals_all_pairs(spark, str(tmp_path), certificates.sale_property_reference, certificates.SALE_PROPERTY_REFERENCE_SQL)


def test_summary_of_a_crowded_postcode(spark, crowded):
    got = _equals_all_pairs(spark, crowded, certificates.certificate_match_summary, certificates.CERTIFICATE_MATCH_SUMMARY_SQL)
    assert len(got) == 2


def test_fuzzy_match_of_a_crowded_postcode(spark, crowded):
    assert len(_equals_all_pairs(spark, crowded, certificates.epc_fuzzy_match, certificates.EPC_FUZZY_MATCH_SQL)) > 100


def test_property_reference_in_a_crowded_postcode(spark, crowded):
    _equals_all_pairs(spark, crowded, certificates.sale_property_reference, certificates.SALE_PROPERTY_REFERENCE_SQL)
