"""Spatial aggregation onto a square national grid.

Points are planar grid coordinates in metres and tiles are named squares (or
any simple polygon given as a closed ring).  Spark has no spatial index, and a
bare range condition plans as a nested-loop join, so every join here is an
equi-join on a grid-cell key followed, where needed, by an exact geometric
test on the few candidates that share the cell.

The tile table is reference data bounded by the grid's extent (a 700 x 1300 km
grid has at most 9,100 ten-kilometre squares), so it is broadcast after a
check of its estimated size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyance.operators.lookups import BROADCAST_BYTES, attach, estimated_bytes

TILE_SIZE = 10_000


def tile_squares(tiles: DataFrame, size: int = TILE_SIZE) -> DataFrame:
    """Each tile's grid cell: the cell holding its ring's smallest x and y.

    The square is half-open, [x0, x0 + size) by [y0, y0 + size), so a point
    belongs to at most one tile however the ring's far vertices are rounded.
    """
    x0 = F.array_min(F.transform("ring", lambda p: p["x"]))
    y0 = F.array_min(F.transform("ring", lambda p: p["y"]))
    cells = tiles.select("tile_name", F.floor(x0 / size).alias("_cx"), F.floor(y0 / size).alias("_cy"))
    return cells.groupBy("_cx", "_cy").agg(F.min("tile_name").alias("tile_name"))


def assign_tile(points: DataFrame, tiles: DataFrame, x: str = "easting", y: str = "northing",
                size: int = TILE_SIZE) -> DataFrame:
    """Add ``tile_name``: the single half-open tile square holding each point
    (null for null coordinates or points in no tile)."""
    keyed = points.withColumn("_cx", F.floor(F.col(x) / size)).withColumn("_cy", F.floor(F.col(y) / size))
    return attach(keyed, tile_squares(tiles, size), ["_cx", "_cy"]).drop("_cx", "_cy")


def _edge_terms(px: str, py: str) -> tuple[str, str]:
    """SQL for 'on the ring's boundary' and 'inside by ray crossing' of point (px, py)."""
    on_edge = (
        "exists(sequence(0, size(ring) - 2), i -> "
        f"(ring[i + 1].x - ring[i].x) * ({py} - ring[i].y) - (ring[i + 1].y - ring[i].y) * ({px} - ring[i].x) = 0 "
        f"AND {px} BETWEEN least(ring[i].x, ring[i + 1].x) AND greatest(ring[i].x, ring[i + 1].x) "
        f"AND {py} BETWEEN least(ring[i].y, ring[i + 1].y) AND greatest(ring[i].y, ring[i + 1].y))")
    crossings = (
        "aggregate(sequence(0, size(ring) - 2), 0, (acc, i) -> acc + CASE WHEN "
        f"(ring[i].y > {py}) <> (ring[i + 1].y > {py}) AND "
        f"{px} < ring[i].x + try_divide((ring[i + 1].x - ring[i].x) * ({py} - ring[i].y), ring[i + 1].y - ring[i].y) "
        "THEN 1 ELSE 0 END)")
    return on_edge, f"({crossings}) % 2 = 1"


def covers(px: str, py: str) -> Column:
    """True when the point lies inside the tile's ring or on its boundary."""
    on_edge, inside = _edge_terms(px, py)
    return F.expr(f"({on_edge}) OR ({inside})")


def tile_cells(tiles: DataFrame, size: int = TILE_SIZE) -> DataFrame:
    """Every grid cell a tile's closed bounding box touches, with the tile's ring."""
    xs = F.transform("ring", lambda p: p["x"])
    ys = F.transform("ring", lambda p: p["y"])
    return (tiles.select("tile_name", "ring",
                         F.floor(F.array_min(xs) / size).alias("_x0"), F.floor(F.array_max(xs) / size).alias("_x1"),
                         F.floor(F.array_min(ys) / size).alias("_y0"), F.floor(F.array_max(ys) / size).alias("_y1"))
            .withColumn("_cx", F.explode(F.sequence("_x0", "_x1")))
            .withColumn("_cy", F.explode(F.sequence("_y0", "_y1")))
            .select("tile_name", "ring", "_cx", "_cy"))


def spatial_join(points: DataFrame, tiles: DataFrame, x: str = "easting", y: str = "northing",
                 size: int = TILE_SIZE) -> DataFrame:
    """Left join of points to every tile polygon they intersect, boundary included.

    A point on a shared edge meets each tile on that edge (up to four at a
    corner); a point in no tile keeps one row with a null ``tile_name``.
    Candidates come from an equi-join on the point's grid cell; the exact test
    (on an edge, or an odd number of ray crossings) runs only on them.
    """
    keyed = (points.withColumn("_px", F.col(x).cast("double")).withColumn("_py", F.col(y).cast("double"))
             .withColumn("_pcx", F.floor(F.col("_px") / size)).withColumn("_pcy", F.floor(F.col("_py") / size)))
    cells = tile_cells(tiles, size)
    if estimated_bytes(cells) <= BROADCAST_BYTES:
        cells = F.broadcast(cells)
    cond = (F.col("_pcx") == F.col("_cx")) & (F.col("_pcy") == F.col("_cy")) & covers("_px", "_py")
    return keyed.join(cells, cond, "left").drop("_px", "_py", "_pcx", "_pcy", "_cx", "_cy", "ring")


def year_partials(located: DataFrame, id_col: str = "transaction_id", price: str = "price",
                  year: str = "year") -> DataFrame:
    """Mergeable per (tile, year) partials: ``sales``, ``priced`` and ``price_sum``."""
    return (located.where(F.col("tile_name").isNotNull())
            .groupBy("tile_name", year)
            .agg(F.count(id_col).alias("sales"), F.count(price).alias("priced"),
                 F.sum(price).alias("price_sum")))


def merge_partials(a: DataFrame, b: DataFrame, key: str = "tile_name") -> DataFrame:
    """Full outer merge of two partial aggregates, a missing side counting as zero."""
    sa = a.select(key, F.col("sales").alias("_sa"), F.col("priced").alias("_pa"), F.col("price_sum").alias("_ma"),
                  F.lit(True).alias("_in_a"))
    sb = b.select(key, F.col("sales").alias("_sb"), F.col("priced").alias("_pb"), F.col("price_sum").alias("_mb"),
                  F.lit(True).alias("_in_b"))
    z = F.lit(0)
    j = sa.join(sb, key, "full")
    priced = F.coalesce("_pa", z) + F.coalesce("_pb", z)
    price_sum = F.coalesce("_ma", z) + F.coalesce("_mb", z)
    return j.select(
        key,
        (F.coalesce("_sa", z) + F.coalesce("_sb", z)).cast("long").alias("sales"),
        priced.cast("long").alias("priced"),
        price_sum.cast("long").alias("price_sum"),
        F.try_divide(price_sum.cast("double"), priced).alias("mean_price"),
        (F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()).alias("in_both"))


def fold_partials(partials: DataFrame, years: list[int] | None = None, strict: bool = False) -> DataFrame:
    """Total sales and weighted mean price per tile over all partial years.

    With ``strict`` the totals are null for a tile missing a located sale in
    any of ``years`` (the yearly-merge rule where a gap poisons the sum).
    """
    agg = partials.groupBy("tile_name").agg(
        F.sum("sales").alias("_s"), F.sum("priced").alias("_p"), F.sum("price_sum").alias("_m"),
        F.count_distinct("year").alias("_years"))
    mean = F.try_divide(F.col("_m").cast("double"), F.col("_p"))
    if strict:
        full = F.col("_years") == len(years or [])
        return agg.select("tile_name", F.when(full, F.col("_s")).cast("long").alias("sales"),
                          F.when(full, mean).alias("mean_price"))
    return agg.select("tile_name", F.col("_s").cast("long").alias("sales"), mean.alias("mean_price"))


# Grid letters: the alphabet without I, in order.
GRID_LETTERS = "ABCDEFGHJKLMNOPQRSTUVWXYZ"


def tile_names(x: str = "x0", y: str = "y0") -> Column:
    """National-grid name of the 10 km square whose south-west corner is (x, y).

    Two letters name the 500 km and 100 km squares (the alphabet without I,
    five letters per row, counting rows from the north), then one digit each
    for the 10 km column and row inside the 100 km square.
    """
    e = F.floor(F.col(x) / 100000)
    n = F.floor(F.col(y) / 100000)
    row = F.lit(19) - n
    first = row - F.pmod(row, F.lit(5)) + F.floor((e + 10) / 5)
    second = F.pmod(row * 5, F.lit(25)) + F.pmod(e, F.lit(5))

    def letter(i: Column) -> Column:
        return F.substring(F.lit(GRID_LETTERS), (i + 1).cast("int"), 1)

    ex = F.floor(F.pmod(F.col(x), F.lit(100000)) / 10000).cast("int").cast("string")
    ny = F.floor(F.pmod(F.col(y), F.lit(100000)) / 10000).cast("int").cast("string")
    return F.concat(letter(first), letter(second), ex, ny)


def generate_tiles(spark, x_max: int = 700_000, y_max: int = 1_300_000, size: int = TILE_SIZE) -> DataFrame:
    """Every 10 km square of the grid extent as (tile_name, ring), ring clockwise
    from the south-west corner and closed.  Generated with ``spark.range``."""
    nx, ny = x_max // size, y_max // size
    cells = spark.range(nx * ny).select((F.col("id") % nx * size).cast("double").alias("x0"),
                                        (F.floor(F.col("id") / nx) * size).cast("double").alias("y0"))

    def pt(dx: int, dy: int) -> Column:
        return F.struct((F.col("x0") + dx).alias("x"), (F.col("y0") + dy).alias("y"))

    ring = F.array(pt(0, 0), pt(0, size), pt(size, size), pt(size, 0), pt(0, 0))
    return cells.select(tile_names().alias("tile_name"), ring.alias("ring"))
