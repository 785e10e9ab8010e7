"""What similar homes nearby sold for: the local feature of a price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions.dates import to_day
from conveyance.operators import lookups
from conveyance.operators.neighbourhood import earlier_nearby
from conveyance.operators.register import dedupe
from conveyance.session import ship_package
from conveyance.sources.tables import read_table

RADIUS, WINDOW = 5_000, 365


def with_comparables(placed: DataFrame, radius: int = RADIUS, window: int = WINDOW) -> DataFrame:
    """Sales at x and y, of a kind, on a day number and with a value, each with its comparables' number and mean price."""
    ship_package(placed.sparkSession)
    near = earlier_nearby(placed.where("x IS NOT NULL AND y IS NOT NULL"), radius, window)
    n = F.coalesce("near_n", F.lit(0))
    return placed.join(near, ["x", "y", "kind", "day"], "left").select(
        *[placed[name] for name in placed.columns], n.alias("comparables"), F.when(n > 0, F.col("near_total") / n).alias("mean_price"))


def neighbourhood_prices(spark: SparkSession, root: str, radius: int = RADIUS, window: int = WINDOW) -> DataFrame:
    """For each distinct sale the number and mean price of its comparables.

    A comparable is a sale of the same property type, at most ``radius`` metres away and 1 to ``window`` days earlier.
    Sales without coordinates have none and count for nobody.
    """
    sales = dedupe(read_table(spark, root, "price_paid").select("transaction_id", "price", "date_of_transfer", "postcode",
                                                                "property_type"))
    places = lookups.directory_columns(read_table(spark, root, "postcode_directory")).select(
        "postcode", F.col("easting").alias("x"), F.col("northing").alias("y"))
    placed = lookups.attach(sales, places, "postcode").select(
        "transaction_id", "x", "y", F.col("property_type").alias("kind"), F.unix_date(to_day("date_of_transfer")).alias("day"),
        F.col("price").alias("value"))
    return with_comparables(placed, radius, window).select("transaction_id", "comparables", "mean_price")


NEIGHBOURHOOD_PRICES_SQL = f"""
WITH s AS (SELECT DISTINCT p.transaction_id, p.price, CAST(p.date_of_transfer AS DATE) AS day, p.property_type,
                  d.oseast1m AS x, d.osnrth1m AS y
           FROM price_paid p LEFT JOIN postcode_directory d ON p.postcode = d.pcds)
SELECT a.transaction_id, count(b.transaction_id) AS comparables, avg(b.price) AS mean_price
FROM s a LEFT JOIN s b ON a.property_type = b.property_type AND b.day BETWEEN a.day - {WINDOW} AND a.day - 1
     AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= {RADIUS} * {RADIUS}
GROUP BY a.transaction_id
"""
