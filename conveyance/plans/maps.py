"""Maps beyond the plain heat map: squares that follow the density of sales, clusters
of tiles, and each tile's typical prices from stored yearly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.operators import lookups
from conveyance.operators.quantile_summaries import merged_quantiles, summarise
from conveyance.operators.spatial import TILE_SIZE
from conveyance.plans.spatial import _TILE_SQUARES_CTE, located_postcodes, tile_price_level, tile_stats
from conveyance.sources.tables import read_table

#: Sides of the smallest and the largest squares, in metres; each is twice the one before.
SMALLEST_SQUARE, SQUARE_SIZES = 625, 11
#: A square holds at most one in this many sales, unless it is a smallest one.
SQUARES_PER_SALES = 1_000
QUARTILES = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}


def equal_sales_squares(spark: SparkSession, root: str) -> DataFrame:
    """Squares that are halved until each holds at most a thousandth of all sales, with their sales and mean price.

    Sales are counted once in the smallest squares; larger ones add these up.
    """
    per_postcode = read_table(spark, root, "price_paid").groupBy("postcode").agg(
        F.count("*").alias("sales"), F.count("price").alias("priced"), F.sum("price").alias("total"))
    places = lookups.directory_columns(read_table(spark, root, "postcode_directory")).drop("region_code")
    sums = [F.sum(name).alias(name) for name in ("sales", "priced", "total")]
    smallest = (lookups.attach(per_postcode, places, "postcode", "inner").where("easting IS NOT NULL AND northing IS NOT NULL")
                .groupBy(F.floor(F.col("easting") / SMALLEST_SQUARE).alias("fx"), F.floor(F.col("northing") / SMALLEST_SQUARE).alias("fy"))
                .agg(*sums))
    level = F.explode(F.sequence(F.lit(0), F.lit(SQUARE_SIZES - 1)))
    squares = (smallest.withColumn("level", level)
               .groupBy("level", F.expr("shiftright(fx, level)").alias("x"), F.expr("shiftright(fy, level)").alias("y")).agg(*sums))
    everything = smallest.agg((F.sum("sales") / SQUARES_PER_SALES).alias("most"))  # one row
    full = squares.join(F.broadcast(everything), F.col("sales") > F.col("most")).select(
        (F.col("level") - 1).alias("level"), F.col("x").alias("px"), F.col("y").alias("py"))
    # a square is on the map if the one around it is too full, and it isn't, or can't be halved
    halved = squares.withColumns({"px": F.shiftright("x", 1), "py": F.shiftright("y", 1)}).join(full, ["level", "px", "py"])
    top = squares.where(F.col("level") == SQUARE_SIZES - 1)
    shown = halved.select(*squares.columns).unionByName(top).join(F.broadcast(everything), F.lit(True)).where(
        (F.col("sales") <= F.col("most")) | (F.col("level") == 0))
    size = SMALLEST_SQUARE * F.pow(F.lit(2), F.col("level")).cast("long")
    return shown.select((F.col("x") * size).alias("easting"), (F.col("y") * size).alias("northing"), size.alias("size"), "sales",
                        F.try_divide("total", "priced").alias("mean_price"))


EQUAL_SALES_SQUARES_SQL = """
WITH RECURSIVE s AS (SELECT d.oseast1m AS x, d.osnrth1m AS y, p.price FROM price_paid p JOIN postcode_directory d ON p.postcode = d.pcds
                     WHERE d.oseast1m IS NOT NULL AND d.osnrth1m IS NOT NULL),
q AS (SELECT 640000 AS size, CAST(floor(x / 640000) AS BIGINT) AS cx, CAST(floor(y / 640000) AS BIGINT) AS cy, x, y, price,
             count(*) OVER (PARTITION BY floor(x / 640000), floor(y / 640000)) AS n, count(*) OVER () AS total FROM s
      UNION ALL
      SELECT size // 2, CAST(floor(x / (size // 2)) AS BIGINT), CAST(floor(y / (size // 2)) AS BIGINT), x, y, price,
             count(*) OVER (PARTITION BY size, floor(x / (size // 2)), floor(y / (size // 2))), total
      FROM q WHERE n * 1000 > total AND size > 625)
SELECT cx * size AS easting, cy * size AS northing, CAST(size AS BIGINT) AS size, count(*) AS sales, avg(price) AS mean_price
FROM q WHERE n * 1000 <= total OR size = 625 GROUP BY ALL
"""


def write_equal_sales_squares(spark: SparkSession, root: str, out: str) -> None:
    """Write the map of equal-sales squares (overwritten on rerun)."""
    equal_sales_squares(spark, root).write.mode("overwrite").parquet(out)


def tile_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    """How far sales numbers and price levels around each tile lie from what chance would put side by side.

    The score compares the sum over a tile and those that touch it with the sum over as many tiles drawn at
    random, in standard deviations.  All tables have a row per tile, at most some thousands.
    """
    corner = [F.floor(F.array_min(f"ring.{axis}") / TILE_SIZE).alias(f"c{axis}") for axis in "xy"]
    tiles = read_table(spark, root, "grid_tiles").select("tile_name", *corner)
    sales = tiles.join(tile_stats(spark, root), "tile_name", "left").select(
        F.lit("sales").alias("measure"), "tile_name", "cx", "cy", F.coalesce("sales", F.lit(0)).cast("double").alias("value"))
    levels = tiles.join(tile_price_level(spark, root), "tile_name").select(
        F.lit("price_level").alias("measure"), "tile_name", "cx", "cy", F.log("price_level").alias("value"))
    values = sales.unionByName(levels)
    spread = F.when(F.min("value") < F.max("value"), F.stddev_pop("value"))
    whole = values.groupBy("measure").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), spread.alias("spread"))
    around = values.select("measure", F.col("value").alias("near"), "cx", "cy")
    for c in ("cx", "cy"):
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    groups = values.join(around, ["measure", "cx", "cy"]).groupBy("measure", "tile_name", "value").agg(
        F.count("*").alias("group_size"), F.sum("near").alias("total"))
    w, n = F.col("group_size"), F.col("n")
    score = (F.col("total") - w * F.col("mean")) / (F.col("spread") * F.sqrt(w * (n - w) / (n - 1)))
    return groups.join(F.broadcast(whole), "measure").select(
        "measure", "tile_name", "value", "group_size", F.when(w < n, score).alias("score"))


TILE_HOT_SPOTS_SQL = f"""
WITH {_TILE_SQUARES_CTE},
located AS (SELECT p.*, pt.tile_name FROM price_paid p JOIN pt USING (postcode) WHERE pt.tile_name IS NOT NULL),
counted AS (SELECT tile_name, count(*) AS sales FROM located GROUP BY 1),
e AS (SELECT postcode, ln(price) - avg(ln(price)) OVER (PARTITION BY year(date_of_transfer), property_type) AS excess
      FROM price_paid WHERE price >= 1),
v AS (SELECT 'sales' AS measure, sq.*, CAST(coalesce(sales, 0) AS DOUBLE) AS x FROM sq LEFT JOIN counted USING (tile_name)
      UNION ALL
      SELECT 'price_level', sq.*, l.x FROM sq JOIN (SELECT tile_name, avg(excess) AS x FROM e JOIN pt USING (postcode) GROUP BY 1) l
      USING (tile_name)),
a AS (SELECT measure, count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM v GROUP BY measure),
g AS (SELECT t.measure, t.tile_name, t.x AS value, count(*) AS group_size, sum(o.x) AS total
      FROM v t JOIN v o ON t.measure = o.measure AND abs(t.cx - o.cx) <= 1 AND abs(t.cy - o.cy) <= 1 GROUP BY ALL)
SELECT measure, tile_name, value, group_size,
       CASE WHEN s > 0 AND group_size < n
            THEN (total - group_size * m) / (s * sqrt(group_size * (n - group_size) / (n - 1))) END AS score
FROM g JOIN a USING (measure)
"""


def tile_price_summaries(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """A mergeable summary of prices per tile and year (all years, or those named): tile_name, year, price and sales."""
    sales = read_table(spark, root, "price_paid").where("price IS NOT NULL").withColumn("year", F.year("date_of_transfer"))
    if years is not None:
        sales = sales.where(F.col("year").isin(years))
    per_postcode = sales.groupBy("postcode", "year", "price").agg(F.count("*").alias("sales"))
    tiles = located_postcodes(spark, root).where("tile_name IS NOT NULL").select("postcode", "tile_name")
    prices = lookups.attach(per_postcode, tiles, "postcode", "inner").groupBy("tile_name", "year", "price").agg(
        F.sum("sales").alias("sales"))
    return summarise(prices, ["tile_name", "year"], "price", "sales")


def write_tile_price_summaries(spark: SparkSession, root: str, out: str, years: list[int] | None = None) -> None:
    """Write price summaries, partitioned by year.  Only the given years are written or replaced; others stay as they are."""
    tile_price_summaries(spark, root, years).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("year").parquet(out)


def quartiles_of(summaries: DataFrame) -> DataFrame:
    """Each tile's sales and price quartiles over all years of the summaries."""
    return merged_quantiles(summaries.drop("year"), ["tile_name"], "price", "sales", QUARTILES)


def tile_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Each tile's quartile prices over all years, within one rank in 400 and exact for years of up to 400 sales."""
    return quartiles_of(tile_price_summaries(spark, root))


TILE_PRICE_QUARTILES_SQL = f"""
WITH {_TILE_SQUARES_CTE}
SELECT pt.tile_name, count(*) AS sales, quantile_disc(price, 0.25) AS lower_quartile, quantile_disc(price, 0.5) AS median_price,
       quantile_disc(price, 0.75) AS upper_quartile
FROM price_paid p JOIN pt USING (postcode) WHERE pt.tile_name IS NOT NULL AND price IS NOT NULL GROUP BY pt.tile_name
"""
