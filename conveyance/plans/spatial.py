"""Spatial analyses: locating postcodes on the 10 km grid and aggregating sales
per tile and year into a heat map.

Every postcode is located once (a directory-sized job); sales then reach a
tile through an ordinary postcode equi-join, after being collapsed to one
partial row per (postcode, year).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions.dates import in_range
from conveyance.operators import lookups, spatial
from conveyance.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 1995, 2024


def located_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Every directory postcode with its coordinates and half-open tile."""
    coords = lookups.directory_columns(read_table(spark, root, "postcode_directory")) \
        .select("postcode", "easting", "northing")
    return spatial.assign_tile(coords, read_table(spark, root, "grid_tiles"))


def postcode_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Each directory postcode located in its 10 km tile once, for reuse by sale-level jobs."""
    return located_postcodes(spark, root).select("postcode", "easting", "northing", "tile_name")


_TILE_SQUARES_CTE = """
sq AS (SELECT CAST(floor(list_min(list_transform(ring, lambda p: p.x)) / 10000) AS BIGINT) AS cx,
              CAST(floor(list_min(list_transform(ring, lambda p: p.y)) / 10000) AS BIGINT) AS cy,
              min(tile_name) AS tile_name
       FROM grid_tiles GROUP BY 1, 2),
pt AS (SELECT d.pcds AS postcode, d.oseast1m AS easting, d.osnrth1m AS northing, sq.tile_name
       FROM postcode_directory d LEFT JOIN sq
       ON CAST(floor(d.oseast1m / 10000) AS BIGINT) = sq.cx AND CAST(floor(d.osnrth1m / 10000) AS BIGINT) = sq.cy)"""

POSTCODE_TILES_SQL = f"WITH {_TILE_SQUARES_CTE} SELECT postcode, easting, northing, tile_name FROM pt"


def _tile_lookup(spark: SparkSession, root: str) -> DataFrame:
    return located_postcodes(spark, root).select("postcode", "tile_name")


def sales_tile_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every sale row with its transfer year and the single tile its postcode lies in."""
    sales = read_table(spark, root, "price_paid").select("transaction_id", "date_of_transfer", "price", "postcode")
    placed = lookups.attach(sales, _tile_lookup(spark, root), "postcode")
    return placed.select("transaction_id", F.year("date_of_transfer").alias("year"), "price", "tile_name")


SALES_TILE_ASSIGNMENT_SQL = f"""
WITH {_TILE_SQUARES_CTE}
SELECT p.transaction_id, CAST(year(p.date_of_transfer) AS INTEGER) AS year, p.price, pt.tile_name
FROM price_paid p LEFT JOIN pt ON p.postcode = pt.postcode
"""


def tile_price_level(spark: SparkSession, root: str) -> DataFrame:
    """Each tile's prices relative to the country's for the same year and property type (1.1: ten percent dearer).

    Sales collapse to one row per postcode, year and type before they meet the directory.
    """
    like = ["year", "property_type"]
    sums = (read_table(spark, root, "price_paid").where("price >= 1")
            .groupBy("postcode", F.year("date_of_transfer").alias("year"), "property_type")
            .agg(F.count("*").alias("n"), F.sum(F.log("price")).alias("logs")))
    country = sums.groupBy(*like).agg((F.sum("logs") / F.sum("n")).alias("mean"))
    # one row per year and property type, so always small
    placed = lookups.attach(sums.join(F.broadcast(country), like), _tile_lookup(spark, root), "postcode")
    excess = F.sum(F.col("logs") - F.col("n") * F.col("mean")) / F.sum("n")
    return placed.where("tile_name IS NOT NULL").groupBy("tile_name").agg(
        F.sum("n").alias("sales"), F.exp(excess).alias("price_level"))


TILE_PRICE_LEVEL_SQL = f"""
WITH {_TILE_SQUARES_CTE},
e AS (SELECT postcode, ln(price) - avg(ln(price)) OVER (PARTITION BY year(date_of_transfer), property_type) AS excess
      FROM price_paid WHERE price >= 1)
SELECT pt.tile_name, count(*) AS sales, exp(avg(excess)) AS price_level
FROM e JOIN pt USING (postcode) WHERE pt.tile_name IS NOT NULL GROUP BY pt.tile_name
"""


def spatial_join_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Directory postcodes joined to every tile polygon they intersect, edges included."""
    coords = lookups.directory_columns(read_table(spark, root, "postcode_directory")) \
        .select("postcode", "easting", "northing")
    return spatial.spatial_join(coords, read_table(spark, root, "grid_tiles")) \
        .select("postcode", "easting", "northing", "tile_name")


SPATIAL_JOIN_TILES_SQL = """
WITH e AS (SELECT tile_name, i, ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS bx, ring[i + 1].y AS by
           FROM grid_tiles, range(1, len(ring)) AS r(i)),
b AS (SELECT tile_name, list_min(list_transform(ring, lambda p: p.x)) AS x0, list_max(list_transform(ring, lambda p: p.x)) AS x1,
             list_min(list_transform(ring, lambda p: p.y)) AS y0, list_max(list_transform(ring, lambda p: p.y)) AS y1
      FROM grid_tiles),
d AS (SELECT pcds AS postcode, oseast1m AS easting, osnrth1m AS northing FROM postcode_directory),
c AS (SELECT d.postcode, b.tile_name FROM d JOIN b
      ON d.easting BETWEEN b.x0 AND b.x1 AND d.northing BETWEEN b.y0 AND b.y1),
t AS (SELECT c.postcode, c.tile_name,
             bool_or((e.bx - e.ax) * (d.northing - e.ay) - (e.by - e.ay) * (d.easting - e.ax) = 0
                     AND d.easting BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                     AND d.northing BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS on_edge,
             sum(CASE WHEN (e.ay > d.northing) <> (e.by > d.northing)
                       AND d.easting < e.ax + (e.bx - e.ax) * (d.northing - e.ay) / (e.by - e.ay)
                      THEN 1 ELSE 0 END) AS crossings
      FROM c JOIN d USING (postcode) JOIN e USING (tile_name) GROUP BY c.postcode, c.tile_name),
hit AS (SELECT postcode, tile_name FROM t WHERE on_edge OR crossings % 2 = 1)
SELECT d.postcode, d.easting, d.northing, hit.tile_name FROM d LEFT JOIN hit USING (postcode)
"""


def _located_partials(spark: SparkSession, root: str, first_year: int, last_year: int) -> DataFrame:
    sales = read_table(spark, root, "price_paid")
    sales = sales.where(in_range(sales, "date_of_transfer", _dt.date(first_year, 1, 1), _dt.date(last_year + 1, 1, 1)))
    per_postcode = (sales.groupBy("postcode", F.year("date_of_transfer").alias("year"))
                    .agg(F.count("transaction_id").alias("_ids"), F.count("price").alias("_priced"),
                         F.sum("price").alias("_sum")))
    placed = lookups.attach(per_postcode.where(F.col("postcode").isNotNull()), _tile_lookup(spark, root),
                            "postcode", "inner")
    return (placed.where(F.col("tile_name").isNotNull())
            .groupBy("tile_name", "year")
            .agg(F.sum("_ids").cast("long").alias("sales"), F.sum("_priced").cast("long").alias("priced"),
                 F.sum("_sum").cast("long").alias("price_sum")))


def tile_year_partials(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                       last_year: int = LAST_YEAR) -> DataFrame:
    """Per tile and year: located sales, priced sales and their price sum."""
    return _located_partials(spark, root, first_year, last_year) \
        .select("tile_name", F.col("year").cast("int"), "sales", "priced", "price_sum")


_PARTIALS_CTE = f"""{_TILE_SQUARES_CTE},
yp AS (SELECT pt.tile_name, CAST(year(p.date_of_transfer) AS INTEGER) AS year,
              count(p.transaction_id) AS sales, count(p.price) AS priced, CAST(sum(p.price) AS BIGINT) AS price_sum
       FROM price_paid p JOIN pt ON p.postcode = pt.postcode
       WHERE pt.tile_name IS NOT NULL AND year(p.date_of_transfer) BETWEEN 1995 AND 2024 GROUP BY 1, 2)"""

TILE_YEAR_PARTIALS_SQL = f"WITH {_PARTIALS_CTE} SELECT tile_name, year, sales, priced, price_sum FROM yp"


def merge_tile_partials(spark: SparkSession, root: str, year_a: int = 2022, year_b: int = 2023) -> DataFrame:
    """Full outer merge of two years' tile partials, adding their measures."""
    a = _located_partials(spark, root, year_a, year_a)
    b = _located_partials(spark, root, year_b, year_b)
    return spatial.merge_partials(a, b)


MERGE_TILE_PARTIALS_SQL = f"""
WITH {_PARTIALS_CTE},
a AS (SELECT * FROM yp WHERE year = 2022), b AS (SELECT * FROM yp WHERE year = 2023)
SELECT coalesce(a.tile_name, b.tile_name) AS tile_name,
       coalesce(a.sales, 0) + coalesce(b.sales, 0) AS sales,
       coalesce(a.priced, 0) + coalesce(b.priced, 0) AS priced,
       CAST(coalesce(a.price_sum, 0) + coalesce(b.price_sum, 0) AS BIGINT) AS price_sum,
       CASE WHEN coalesce(a.priced, 0) + coalesce(b.priced, 0) = 0 THEN NULL
            ELSE (coalesce(a.price_sum, 0) + coalesce(b.price_sum, 0))::DOUBLE
                 / (coalesce(a.priced, 0) + coalesce(b.priced, 0)) END AS mean_price,
       a.tile_name IS NOT NULL AND b.tile_name IS NOT NULL AS in_both
FROM a FULL OUTER JOIN b ON a.tile_name = b.tile_name
"""


def tile_stats(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
               last_year: int = LAST_YEAR) -> DataFrame:
    """Total located sales and weighted mean price per tile over all years."""
    return spatial.fold_partials(_located_partials(spark, root, first_year, last_year))


TILE_STATS_SQL = f"""
WITH {_PARTIALS_CTE}
SELECT tile_name, CAST(sum(sales) AS BIGINT) AS sales,
       CASE WHEN sum(priced) = 0 THEN NULL ELSE sum(price_sum)::DOUBLE / sum(priced) END AS mean_price
FROM yp GROUP BY tile_name
"""


def tile_stats_strict(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                      last_year: int = LAST_YEAR) -> DataFrame:
    """Per-tile totals, null unless the tile has a located sale in every year."""
    years = list(range(first_year, last_year + 1))
    return spatial.fold_partials(_located_partials(spark, root, first_year, last_year), years, strict=True)


TILE_STATS_STRICT_SQL = f"""
WITH {_PARTIALS_CTE}
SELECT tile_name, CASE WHEN count(DISTINCT year) = 30 THEN CAST(sum(sales) AS BIGINT) END AS sales,
       CASE WHEN count(DISTINCT year) = 30 AND sum(priced) > 0 THEN sum(price_sum)::DOUBLE / sum(priced) END
         AS mean_price
FROM yp GROUP BY tile_name
"""


def tile_heatmap(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                 last_year: int = LAST_YEAR) -> DataFrame:
    """Sales count and mean price per tile with its polygon, empty tiles included."""
    stats = tile_stats(spark, root, first_year, last_year)
    tiles = read_table(spark, root, "grid_tiles").select("tile_name", "ring")
    return stats.join(tiles, "tile_name", "full").select("tile_name", "sales", "mean_price", "ring")


TILE_HEATMAP_SQL = f"""
WITH {_PARTIALS_CTE},
ts AS (SELECT tile_name, CAST(sum(sales) AS BIGINT) AS sales,
              CASE WHEN sum(priced) = 0 THEN NULL ELSE sum(price_sum)::DOUBLE / sum(priced) END AS mean_price
       FROM yp GROUP BY tile_name)
SELECT coalesce(ts.tile_name, g.tile_name) AS tile_name, ts.sales, ts.mean_price, g.ring
FROM ts FULL OUTER JOIN grid_tiles g ON ts.tile_name = g.tile_name
"""


def write_tile_heatmap(spark: SparkSession, root: str, out: str) -> None:
    """Write the heat-map table (overwritten as a whole on rerun)."""
    tile_heatmap(spark, root).write.mode("overwrite").parquet(out)
