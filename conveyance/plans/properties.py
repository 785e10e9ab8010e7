"""Analyses that follow single properties: the property register, the table a
price model learns from, and the repeat-sales price index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyance.functions.dates import to_day
from conveyance.functions.postcodes import canonical_postcode, matches_pattern, postcode_area
from conveyance.operators import lookups
from conveyance.operators.properties import with_property
from conveyance.operators.register import dedupe
from conveyance.sources.tables import read_table

ADDRESS = ["postcode", "saon", "paon", "street"]
CERTIFICATE_DETAILS = ["lmk_key", "current_energy_rating", "potential_energy_rating", "current_energy_efficiency", "built_form",
                       "floor_area", "number_habitable_rooms", "construction_from_year", "main_fuel"]


def property_register(spark: SparkSession, root: str) -> DataFrame:
    """Every certificate and distinct sale with its property's identifier, reference number and record counts."""
    certs, sales = with_property(read_table(spark, root, "energy_certificates"),
                                 dedupe(read_table(spark, root, "price_paid").select("transaction_id", *ADDRESS)))
    lodged = F.when(F.col("uprn").isNotNull(), F.struct("lodgement_datetime", "lmk_key"))
    per_cert = certs.groupBy("property").agg(F.min("lmk_key").alias("first_cert"), F.max_by("uprn", lodged).alias("uprn"),
                                             F.count("*").alias("certificates"))
    per_sale = sales.groupBy("property").agg(F.min("transaction_id").alias("first_sale"), F.count("*").alias("sales"))
    facts = per_cert.join(per_sale, "property", "full").select(
        "property", F.coalesce("first_cert", "first_sale").alias("property_id"), "uprn",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("certificates", "sales")])
    records = certs.select(F.lit("certificate").alias("source"), F.col("lmk_key").alias("id"), "property").unionByName(
        sales.select(F.lit("sale").alias("source"), F.col("transaction_id").alias("id"), "property"))
    return records.join(facts, "property").select("source", "id", "property_id", "uprn", "certificates", "sales")


def write_property_register(spark: SparkSession, root: str, out: str) -> None:
    """Write the property register, partitioned by source (overwritten on rerun)."""
    property_register(spark, root).write.mode("overwrite").partitionBy("source").parquet(out)


def sales_with_certificates(spark: SparkSession, root: str, wanted: list[str] | None = None) -> DataFrame:
    """Every distinct sale with its day, price and location, and the latest certificate known at the time.

    Of the certificate only the ``wanted`` details are carried along, or all.
    """
    certs, sales = with_property(
        read_table(spark, root, "energy_certificates"),
        dedupe(read_table(spark, root, "price_paid").select("transaction_id", "price", "date_of_transfer", "property_type",
                                                            "old_new", *ADDRESS)))
    canon = canonical_postcode("postcode")
    built = F.regexp_extract("construction_age_band", r"(\d{4})", 1)
    known_details = {name: F.col(name) for name in CERTIFICATE_DETAILS} | {
        "built_form": F.when(F.col("built_form") != "NO DATA!", F.col("built_form")),
        "floor_area": F.when(F.col("total_floor_area") > 0, F.col("total_floor_area")),
        "construction_from_year": F.when(built != "", built.cast("int")),
        "main_fuel": F.when(F.col("main_fuel") != "NO DATA!", F.col("main_fuel"))}
    details = F.struct(*[known_details[name].alias(name) for name in wanted or CERTIFICATE_DETAILS])
    sale = F.struct(
        "transaction_id", F.when(F.col("price") >= 1, F.log("price")).alias("log_price"),
        F.year("date_of_transfer").alias("year"), F.when(matches_pattern(canon), postcode_area(canon)).alias("area"),
        "property_type", (F.col("old_new") == "Y").alias("new_build"), "postcode", "price")
    # on the day of a sale, certificates come first
    events = certs.select("property", F.col("inspection_date").alias("day"), F.lit(False).alias("sold"),
                          "lodgement_datetime", "lmk_key", details.alias("details")).unionByName(
        sales.select("property", to_day("date_of_transfer").alias("day"), F.lit(True).alias("sold"), sale.alias("sale")),
        allowMissingColumns=True)
    so_far = Window.partitionBy("property").orderBy("day", "sold", "lodgement_datetime", "lmk_key")
    known = events.withColumn("details", F.last("details", ignorenulls=True).over(so_far)).where("sold")
    places = lookups.attach(lookups.directory_columns(read_table(spark, root, "postcode_directory")),
                            lookups.region_names(read_table(spark, root, "region_names")), "region_code")
    placed = lookups.attach(known.select("sale.*", "day", "details"), places.drop("region_code"), "postcode")
    return placed.select("transaction_id", "log_price", "year", "area", "property_type", "new_build", "region", "easting",
                         "northing", "details.*", "day", "price")


def sale_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sale with its location and the property's latest certificate inspected by the transfer date."""
    return sales_with_certificates(spark, root).drop("day", "price")


def write_sale_feature_table(spark: SparkSession, root: str, out: str) -> None:
    """Write the feature table, partitioned by transfer year (overwritten on rerun)."""
    sale_feature_table(spark, root).write.mode("overwrite").partitionBy("year").parquet(out)


def _index_levels(pairs: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """Log price level of each year that pairs (from, to, number, summed log ratio) connect to the earliest one."""
    if not pairs:
        return {}
    base = min(pair[0] for pair in pairs)
    linked, size = {base}, 0
    while len(linked) > size:
        size = len(linked)
        linked |= {year for pair in pairs if linked & {*pair[:2]} for year in pair[:2]}
    at = {year: i for i, year in enumerate(sorted(linked - {base}))}
    left, right = np.zeros((len(at), len(at))), np.zeros(len(at))
    for start, end, n, ratio in pairs:
        for year, other, sign in ((start, end, -1), (end, start, 1)):
            if year in at:
                left[at[year], at[year]] += n
                right[at[year]] += sign * ratio
                if other in at:
                    left[at[year], at[other]] -= n
    return {base: 0.0} | dict(zip(at, np.linalg.solve(left, right).tolist(), strict=True))


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Yearly price index from consecutive sales of the same property, 100 in the first year that has a pair.

    Only sums per pair of calendar years reach the driver, which solves for one level a year.
    """
    priced = dedupe(read_table(spark, root, "price_paid").select("transaction_id", "price", "date_of_transfer", *ADDRESS)) \
        .where("price >= 1")
    _, sales = with_property(read_table(spark, root, "energy_certificates"), priced)
    order = Window.partitionBy("property").orderBy("date_of_transfer", "transaction_id")
    year = F.year("date_of_transfer")
    steps = sales.select(year.alias("year"), F.lag(year).over(order).alias("before"),
                         (F.log("price") - F.lag(F.log("price")).over(order)).alias("ratio"))
    found = steps.groupBy("year", "before").agg(F.count("*").alias("n"), F.sum("ratio").alias("ratio")).collect()
    pairs = [(row.before, row.year, row.n, row.ratio) for row in found if row.before is not None and row.before != row.year]
    years = sorted({row.year for row in found})
    levels = _index_levels(pairs)
    rows = [(year, sum(row.n for row in found if row.year == year), sum(pair[2] for pair in pairs if year in pair[:2]),
             100 * float(np.exp(levels[year])) if year in levels else None) for year in years]
    return spark.createDataFrame(rows, "year int, sales bigint, pairs bigint, index double")
