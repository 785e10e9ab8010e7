"""Grouped price summaries and lookups: boroughs, regions, districts, events,
months, and the postcode-based enrichment of sales."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions.dates import in_range, month_start, on_or_after, to_day
from conveyance.operators import lookups, ranks, weekly
from conveyance.sources import series
from conveyance.sources.tables import read_table

CAPITAL_TOWN = "ALDERMERE"
# Districts outside the capital that still carry its town name on a few sales.
BORROWING_DISTRICTS = ["HOLLOWFORD", "WEST BRACKENSHIRE", "MARLOW VALE", "CWM TAWEL", "FENWICK HEATH"]


def _region_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookups.postcode_region_lookup(read_table(spark, root, "postcode_directory"),
                                          read_table(spark, root, "region_names"))


def borough_summary(spark: SparkSession, root: str, town: str = CAPITAL_TOWN, year: int = 2023,
                    exclude: list[str] = BORROWING_DISTRICTS) -> DataFrame:
    """Sales count and mean price per borough of the capital in one year.

    The year is a half-open date range so it reaches the Parquet scan; NOT IN
    also drops null districts.
    """
    sales = read_table(spark, root, "price_paid")
    kept = sales.where((F.col("town_city") == town)
                       & in_range(sales, "date_of_transfer", _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1))
                       & ~F.col("district").isin(exclude))
    return kept.groupBy(F.col("district").alias("borough")).agg(
        F.count("price").alias("sales"), F.avg("price").alias("mean_price"))


BOROUGH_SUMMARY_SQL = """
SELECT district AS borough, count(price) AS sales, avg(price) AS mean_price FROM price_paid
WHERE town_city = 'ALDERMERE' AND date_of_transfer >= TIMESTAMP '2023-01-01'
  AND date_of_transfer < TIMESTAMP '2024-01-01'
  AND district NOT IN ('HOLLOWFORD', 'WEST BRACKENSHIRE', 'MARLOW VALE', 'CWM TAWEL', 'FENWICK HEATH')
GROUP BY district
"""


def new_build_flats_by_region(spark: SparkSession, root: str, since: _dt.date = _dt.date(2020, 1, 1),
                              property_type: str = "F", new_build: str = "Y") -> DataFrame:
    """New-build sales of one property type since a cut-off, per region; unplaced
    sales (null, unknown or unnamed postcode region) under a null region."""
    sales = read_table(spark, root, "price_paid")
    kept = sales.where((F.col("old_new") == new_build) & (F.col("property_type") == property_type)
                       & on_or_after(sales, "date_of_transfer", since))
    per_postcode = kept.groupBy("postcode").agg(F.count(F.lit(1)).alias("_n"))
    placed = lookups.attach(per_postcode, _region_lookup(spark, root).select("postcode", "region"), "postcode")
    return placed.groupBy("region").agg(F.sum("_n").cast("long").alias("sales"))


NEW_BUILD_FLATS_BY_REGION_SQL = """
SELECT r.rgn20nm AS region, count(*) AS sales FROM price_paid p
LEFT JOIN postcode_directory d ON p.postcode = d.pcds LEFT JOIN region_names r ON d.rgn = r.rgn20cd
WHERE p.old_new = 'Y' AND p.property_type = 'F' AND p.date_of_transfer >= TIMESTAMP '2020-01-01'
GROUP BY 1
"""


def sales_by_district_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales count and price statistics for every district."""
    sales = read_table(spark, root, "price_paid")
    return sales.groupBy("district", F.year("date_of_transfer").alias("year")).agg(
        F.count("price").alias("sales"), F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


SALES_BY_DISTRICT_YEAR_SQL = """
SELECT district, CAST(year(date_of_transfer) AS INTEGER) AS year, count(price) AS sales,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM price_paid GROUP BY 1, 2
"""


def region_year_prices(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, mean and exact (lower) median price per region and year.

    Sales collapse to (postcode, year, price) counts before the region lookup;
    the median is then a running count over each group's distinct prices.
    """
    from pyspark.sql import Window

    sales = read_table(spark, root, "price_paid")
    collapsed = (sales.groupBy("postcode", F.year("date_of_transfer").alias("year"), "price")
                 .agg(F.count(F.lit(1)).alias("_n")))
    placed = lookups.attach(collapsed, _region_lookup(spark, root).select("postcode", "region"), "postcode")
    counts = placed.groupBy("region", "year", "price").agg(F.sum("_n").alias("count"))
    priced = F.when(F.col("price").isNotNull(), F.col("count")).otherwise(F.lit(0))
    part = Window.partitionBy("region", "year")
    running = part.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (counts.withColumn("_k", priced)
           .withColumn("_cum", F.sum("_k").over(running))
           .withColumn("_tot", F.sum("_k").over(part)))
    return cum.groupBy("region", "year").agg(
        F.sum("_k").cast("long").alias("sales"),
        F.try_divide(F.sum(F.col("_k") * F.col("price").cast("double")), F.sum("_k")).alias("mean_price"),
        F.min(F.when(F.col("price").isNotNull() & (F.col("_cum") * 2 >= F.col("_tot")), F.col("price")))
        .alias("median_price")) \
        .select("region", F.col("year").cast("int"), "sales", "mean_price", "median_price")


REGION_YEAR_PRICES_SQL = """
WITH s AS (SELECT r.rgn20nm AS region, CAST(year(p.date_of_transfer) AS INTEGER) AS year, p.price
           FROM price_paid p LEFT JOIN postcode_directory d ON p.postcode = d.pcds
           LEFT JOIN region_names r ON d.rgn = r.rgn20cd),
c AS (SELECT region, year, price, count(*) AS k FROM s WHERE price IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY region, year ORDER BY price) AS cum,
             sum(k) OVER (PARTITION BY region, year) AS n FROM c),
m AS (SELECT region, year, min(price) FILTER (WHERE cum * 2 >= n) AS median_price FROM r GROUP BY ALL)
SELECT s.region, s.year, count(s.price) AS sales, avg(s.price) AS mean_price, any_value(m.median_price) AS median_price
FROM s LEFT JOIN m ON s.region IS NOT DISTINCT FROM m.region AND s.year = m.year
GROUP BY s.region, s.year
"""


def sales_with_region(spark: SparkSession, root: str) -> DataFrame:
    """Region code and name attached to every sale row through its postcode."""
    sales = read_table(spark, root, "price_paid").select("transaction_id", "postcode")
    lookup = _region_lookup(spark, root).select("postcode", "region_code", "region")
    return lookups.attach(sales, lookup, "postcode").select("transaction_id", "postcode", "region_code",
                                                           "region")


SALES_WITH_REGION_SQL = """
SELECT p.transaction_id, p.postcode, d.rgn AS region_code, r.rgn20nm AS region
FROM price_paid p LEFT JOIN postcode_directory d ON p.postcode = d.pcds
LEFT JOIN region_names r ON d.rgn = r.rgn20cd
"""


def sales_with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Grid coordinates attached to every sale row through its postcode."""
    sales = read_table(spark, root, "price_paid").select("transaction_id", "date_of_transfer", "price",
                                                         "postcode")
    coords = lookups.directory_columns(read_table(spark, root, "postcode_directory")) \
        .select("postcode", "easting", "northing")
    return lookups.attach(sales, coords, "postcode").select(
        "transaction_id", to_day("date_of_transfer").alias("transfer_date"), "price", "easting", "northing")


SALES_WITH_COORDINATES_SQL = """
SELECT p.transaction_id, CAST(p.date_of_transfer AS DATE) AS transfer_date, p.price,
       d.oseast1m AS easting, d.osnrth1m AS northing
FROM price_paid p LEFT JOIN postcode_directory d ON p.postcode = d.pcds
"""


def sales_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and mean price during each calendar event or period.

    Sales collapse to one row per calendar day; events expand to the days they
    cover; the two meet on an equi-join.  Both sides are calendar-sized.
    """
    sales = read_table(spark, root, "price_paid")
    days = weekly.daily_totals(sales, "date_of_transfer", "price")
    events = read_table(spark, root, "event_calendar")
    covered = weekly.event_days(events).join(days, "day", "left")
    return covered.groupBy("label", "start_date", "end_date").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("sales"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("mean_price"))


SALES_BY_EVENT_SQL = """
SELECT e.label, e.start_date, e.end_date, count(p.price) AS sales, avg(p.price) AS mean_price
FROM event_calendar e LEFT JOIN price_paid p
  ON CAST(p.date_of_transfer AS DATE) BETWEEN e.start_date AND coalesce(e.end_date, e.start_date)
GROUP BY e.label, e.start_date, e.end_date
"""


def monthly_sales_with_index(spark: SparkSession, root: str,
                             since: _dt.date = _dt.date(2020, 1, 1)) -> DataFrame:
    """Monthly sales count and mean price beside that month's inflation rate."""
    sales = read_table(spark, root, "price_paid")
    months = (sales.where(on_or_after(sales, "date_of_transfer", since))
              .groupBy(month_start("date_of_transfer").alias("month_start"))
              .agg(F.count("price").alias("sales"), F.avg("price").alias("mean_price")))
    index = series.monthly_index(read_table(spark, root, "monthly_index")) \
        .groupBy("month_start").agg(F.first("rate").alias("index_rate"))
    return lookups.attach(months, index, "month_start") \
        .select("month_start", "sales", "mean_price", "index_rate")


MONTHLY_SALES_WITH_INDEX_SQL = """
WITH mon(m, k) AS (VALUES ('JAN',1),('FEB',2),('MAR',3),('APR',4),('MAY',5),('JUN',6),('JUL',7),('AUG',8),
                          ('SEP',9),('OCT',10),('NOV',11),('DEC',12)),
mi AS (SELECT make_date(CAST(split_part(date, ' ', 1) AS INTEGER), mon.k, 1) AS month_start, rate
       FROM monthly_index JOIN mon ON upper(split_part(date, ' ', 2)) = mon.m),
s AS (SELECT CAST(date_trunc('month', date_of_transfer) AS DATE) AS month_start, count(price) AS sales,
             avg(price) AS mean_price FROM price_paid WHERE date_of_transfer >= TIMESTAMP '2020-01-01' GROUP BY 1)
SELECT s.month_start, s.sales, s.mean_price, mi.rate AS index_rate FROM s LEFT JOIN mi USING (month_start)
"""


def postcode_region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every directory postcode with its region name, unnamed codes kept."""
    return _region_lookup(spark, root)


POSTCODE_REGION_LOOKUP_SQL = """
SELECT d.rgn AS region_code, d.pcds AS postcode, r.rgn20nm AS region
FROM postcode_directory d LEFT JOIN region_names r ON d.rgn = r.rgn20cd
"""


def ingest_postcode_directory(spark: SparkSession, root: str) -> DataFrame:
    """Display postcode, region code and grid coordinates of every directory row."""
    return lookups.directory_columns(read_table(spark, root, "postcode_directory"))


def write_postcode_directory(spark: SparkSession, root: str, out: str) -> None:
    """Write the typed directory table for later joins (replaced on rerun)."""
    ingest_postcode_directory(spark, root).write.mode("overwrite").parquet(out)


INGEST_POSTCODE_DIRECTORY_SQL = """
SELECT pcds AS postcode, rgn AS region_code, oseast1m AS easting, osnrth1m AS northing FROM postcode_directory
"""


def ingest_region_names(spark: SparkSession, root: str) -> DataFrame:
    """The region code-to-name table."""
    return lookups.region_names(read_table(spark, root, "region_names"))


INGEST_REGION_NAMES_SQL = "SELECT rgn20cd AS region_code, rgn20nm AS region FROM region_names"


def ingest_rate_changes(spark: SparkSession, root: str, since: _dt.date = _dt.date(2020, 1, 1),
                        until: _dt.date = _dt.date(2024, 7, 1)) -> DataFrame:
    """Base-rate changes from a cut-off, closed with the latest rate at an end date."""
    return series.rate_series(read_table(spark, root, "rate_changes"), since, until)


INGEST_RATE_CHANGES_SQL = """
WITH mon(m, k) AS (VALUES ('JAN',1),('FEB',2),('MAR',3),('APR',4),('MAY',5),('JUN',6),('JUL',7),('AUG',8),
                          ('SEP',9),('OCT',10),('NOV',11),('DEC',12)),
rc AS (SELECT DISTINCT make_date(CASE WHEN CAST(split_part(date_changed, ' ', 3) AS INTEGER) >= 69
                        THEN 1900 ELSE 2000 END + CAST(split_part(date_changed, ' ', 3) AS INTEGER),
                   mon.k, CAST(split_part(date_changed, ' ', 1) AS INTEGER)) AS change_date, rate
       FROM rate_changes JOIN mon ON upper(split_part(date_changed, ' ', 2)) = mon.m)
SELECT change_date, rate, false AS is_closing FROM rc WHERE change_date >= DATE '2020-01-01'
UNION ALL
SELECT DATE '2024-07-01', (SELECT rate FROM rc ORDER BY change_date DESC, rate DESC LIMIT 1), true
"""


def ingest_monthly_index(spark: SparkSession, root: str, since: _dt.date = _dt.date(2020, 1, 1)) -> DataFrame:
    """The monthly inflation series from a cut-off, keyed by month start."""
    return series.monthly_index(read_table(spark, root, "monthly_index"), since)


INGEST_MONTHLY_INDEX_SQL = """
WITH mon(m, k) AS (VALUES ('JAN',1),('FEB',2),('MAR',3),('APR',4),('MAY',5),('JUN',6),('JUL',7),('AUG',8),
                          ('SEP',9),('OCT',10),('NOV',11),('DEC',12))
SELECT make_date(CAST(split_part(date, ' ', 1) AS INTEGER), mon.k, 1) AS month_start, rate
FROM monthly_index JOIN mon ON upper(split_part(date, ' ', 2)) = mon.m
WHERE make_date(CAST(split_part(date, ' ', 1) AS INTEGER), mon.k, 1) >= DATE '2020-01-01'
"""
