"""Weekly sales analyses: counts, means and quartiles per Monday-start week,
year-end markers, and the week aligned with base rate, inflation and events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.operators import ranks, weekly
from conveyance.sources import series
from conveyance.sources.tables import read_table

SINCE = _dt.date(2020, 1, 1)
EXCLUDED_YEARS = [2024]
# Weeks of the two registration spikes (quarter-end deadlines of a tax relief).
SPIKE_WEEKS = [_dt.date(2021, 6, 28), _dt.date(2021, 9, 27)]


def weekly_sales(spark: SparkSession, root: str, since: _dt.date = SINCE) -> DataFrame:
    """Observed weeks since ``since`` with their sales count and mean price."""
    sales = read_table(spark, root, "price_paid")
    return weekly.weekly_stats(sales, "date_of_transfer", "price", since)


def sales_per_week(spark: SparkSession, root: str, since: _dt.date = SINCE) -> DataFrame:
    """Weekly count, mean price and approximate quartiles since a cut-off, with the
    calendar parts of each week's Monday.

    One aggregation pass: count, mean and a single quantile sketch for all
    three quartiles (rank error at most one in ten thousand).
    """
    sales = read_table(spark, root, "price_paid").select("date_of_transfer", "price")
    q = weekly.approx_quartiles("price")
    stats = (weekly.with_week(sales, "date_of_transfer", since)
             .groupBy("week_start")
             .agg(F.count("price").alias("sales"), F.avg("price").alias("mean_price"), q.alias("_q")))
    out = stats.select(
        "week_start", "sales", "mean_price",
        F.col("_q")[2].alias("upper_quartile"), F.col("_q")[1].alias("median_price"),
        F.col("_q")[0].alias("lower_quartile"))
    return weekly.calendar_parts(out, "week_start")


SALES_PER_WEEK_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', date_of_transfer) AS DATE) AS week_start, price
  FROM price_paid WHERE date_of_transfer >= TIMESTAMP '2020-01-01'),
c AS (SELECT week_start, price, count(*) AS k FROM w WHERE price IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY week_start ORDER BY price) AS cum,
             sum(k) OVER (PARTITION BY week_start) AS n FROM c),
q AS (SELECT week_start,
             min(price) FILTER (WHERE cum >= 0.75 * n) AS upper_quartile,
             min(price) FILTER (WHERE cum >= 0.5 * n) AS median_price,
             min(price) FILTER (WHERE cum >= 0.25 * n) AS lower_quartile
      FROM r GROUP BY week_start),
s AS (SELECT week_start, count(price) AS sales, avg(price) AS mean_price FROM w GROUP BY week_start)
SELECT s.week_start, s.sales, s.mean_price, q.upper_quartile, q.median_price, q.lower_quartile,
       CAST(year(s.week_start) AS INTEGER) AS year, CAST(month(s.week_start) AS INTEGER) AS month,
       CAST(day(s.week_start) AS INTEGER) AS day
FROM s LEFT JOIN q USING (week_start)
"""


def weekly_quartiles_exact(spark: SparkSession, root: str, since: _dt.date = SINCE) -> DataFrame:
    """Exact weekly quartiles: the smallest price with at least q*n prices at or below it."""
    sales = read_table(spark, root, "price_paid").select("date_of_transfer", "price")
    weeks = weekly.with_week(sales, "date_of_transfer", since)
    return ranks.group_quantiles(weeks, ["week_start"], "price",
                                 {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}) \
        .select("week_start", "lower_quartile", "median_price", "upper_quartile")


WEEKLY_QUARTILES_EXACT_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', date_of_transfer) AS DATE) AS week_start, price
  FROM price_paid WHERE date_of_transfer >= TIMESTAMP '2020-01-01' AND price IS NOT NULL),
c AS (SELECT week_start, price, count(*) AS k FROM w GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY week_start ORDER BY price) AS cum,
             sum(k) OVER (PARTITION BY week_start) AS n FROM c)
SELECT week_start,
       min(price) FILTER (WHERE cum >= 0.25 * n) AS lower_quartile,
       min(price) FILTER (WHERE cum >= 0.5 * n) AS median_price,
       min(price) FILTER (WHERE cum >= 0.75 * n) AS upper_quartile
FROM r GROUP BY week_start
"""


def weekly_markers(spark: SparkSession, root: str, since: _dt.date = SINCE,
                   exclude_years: list[int] = EXCLUDED_YEARS,
                   spike_weeks: list[_dt.date] = SPIKE_WEEKS) -> DataFrame:
    """Flag each observed week as last, last-but-one, last-but-two of its year, or a spike."""
    ranked = weekly.rank_from_year_end(weekly_sales(spark, root, since))
    counted = ~F.col("year").isin(exclude_years)
    return ranked.select(
        "week_start", "sales",
        (counted & (F.col("rank_from_end") == 0)).alias("is_last"),
        (counted & (F.col("rank_from_end") == 1)).alias("is_last_but_one"),
        (counted & (F.col("rank_from_end") == 2)).alias("is_last_but_two"),
        F.col("week_start").isin(spike_weeks).alias("is_spike"))


WEEKLY_MARKERS_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('week', date_of_transfer) AS DATE) AS week_start, count(price) AS sales
  FROM price_paid WHERE date_of_transfer >= TIMESTAMP '2020-01-01' GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY year(week_start) ORDER BY week_start DESC) - 1 AS rk,
             year(week_start) <> 2024 AS counted FROM s)
SELECT week_start, sales, counted AND rk = 0 AS is_last, counted AND rk = 1 AS is_last_but_one,
       counted AND rk = 2 AS is_last_but_two,
       week_start IN (DATE '2021-06-28', DATE '2021-09-27') AS is_spike
FROM r
"""


def last_weeks_of_year(spark: SparkSession, root: str, since: _dt.date = SINCE,
                       exclude_years: list[int] = EXCLUDED_YEARS, n: int = 2) -> DataFrame:
    """The latest ``n + 1`` observed weeks of each year, with their weekly figures."""
    picked = weekly.last_weeks(weekly_sales(spark, root, since), n, exclude_years)
    return picked.select(F.col("year").cast("int"), "week_start", "rank_from_end", "sales", "mean_price")


LAST_WEEKS_OF_YEAR_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('week', date_of_transfer) AS DATE) AS week_start, count(price) AS sales,
         avg(price) AS mean_price
  FROM price_paid WHERE date_of_transfer >= TIMESTAMP '2020-01-01' GROUP BY 1),
r AS (SELECT *, CAST(year(week_start) AS INTEGER) AS year,
             CAST(row_number() OVER (PARTITION BY year(week_start) ORDER BY week_start DESC) - 1 AS INTEGER) AS rank_from_end
      FROM s)
SELECT year, week_start, rank_from_end, sales, mean_price FROM r
WHERE rank_from_end <= 2 AND year <> 2024
"""


def nth_last_week(spark: SparkSession, root: str, since: _dt.date = SINCE,
                  exclude_years: list[int] = EXCLUDED_YEARS, n: int = 1) -> DataFrame:
    """For each year, the observed week exactly ``n`` places before its last one."""
    picked = weekly.nth_last_week(weekly_sales(spark, root, since), n, exclude_years)
    return picked.select(F.col("year").cast("int"), "week_start", "sales", "mean_price")


NTH_LAST_WEEK_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('week', date_of_transfer) AS DATE) AS week_start, count(price) AS sales,
         avg(price) AS mean_price
  FROM price_paid WHERE date_of_transfer >= TIMESTAMP '2020-01-01' GROUP BY 1),
r AS (SELECT *, CAST(year(week_start) AS INTEGER) AS year,
             row_number() OVER (PARTITION BY year(week_start) ORDER BY week_start DESC) - 1 AS rk
      FROM s)
SELECT year, week_start, sales, mean_price FROM r WHERE rk = 1 AND year <> 2024
"""


def _all_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    return series.rate_changes(read_table(spark, root, "rate_changes"))


def _all_months(spark: SparkSession, root: str) -> DataFrame:
    return series.monthly_index(read_table(spark, root, "monthly_index"))


def weekly_base_rate(spark: SparkSession, root: str, since: _dt.date = SINCE) -> DataFrame:
    """The base rate in force at the start of each observed week (changes before
    the cut-off count, so early weeks carry the rate set earlier)."""
    weeks = weekly_sales(spark, root, since).select("week_start")
    return weekly.align_step(weeks, _all_rate_changes(spark, root))


_RATE_CTE = """
mon(m, k) AS (VALUES ('JAN',1),('FEB',2),('MAR',3),('APR',4),('MAY',5),('JUN',6),('JUL',7),('AUG',8),
                     ('SEP',9),('OCT',10),('NOV',11),('DEC',12)),
rc AS (
  SELECT make_date(CASE WHEN CAST(split_part(date_changed, ' ', 3) AS INTEGER) >= 69
                        THEN 1900 ELSE 2000 END + CAST(split_part(date_changed, ' ', 3) AS INTEGER),
                   mon.k, CAST(split_part(date_changed, ' ', 1) AS INTEGER)) AS change_date, rate
  FROM rate_changes JOIN mon ON upper(split_part(date_changed, ' ', 2)) = mon.m),
rd AS (SELECT change_date, max(rate) AS rate FROM rc GROUP BY change_date)"""

_WEEKS_CTE = """
wk AS (SELECT DISTINCT CAST(date_trunc('week', date_of_transfer) AS DATE) AS week_start
       FROM price_paid WHERE date_of_transfer >= TIMESTAMP '2020-01-01')"""

WEEKLY_BASE_RATE_SQL = f"""
WITH {_RATE_CTE}, {_WEEKS_CTE}
SELECT week_start,
       (SELECT rate FROM rd WHERE rd.change_date <= wk.week_start ORDER BY change_date DESC LIMIT 1) AS base_rate
FROM wk
"""


def weekly_inflation(spark: SparkSession, root: str, since: _dt.date = SINCE) -> DataFrame:
    """The monthly inflation rate interpolated (linearly in days) to each week start."""
    weeks = weekly_sales(spark, root, since).select("week_start")
    return weekly.align_linear(weeks, _all_months(spark, root))


_MONTHS_CTE = """
mon2(m, k) AS (VALUES ('JAN',1),('FEB',2),('MAR',3),('APR',4),('MAY',5),('JUN',6),('JUL',7),('AUG',8),
                      ('SEP',9),('OCT',10),('NOV',11),('DEC',12)),
mi AS (SELECT make_date(CAST(split_part(date, ' ', 1) AS INTEGER), mon2.k, 1) AS month_start, rate
       FROM monthly_index JOIN mon2 ON upper(split_part(date, ' ', 2)) = mon2.m)"""

WEEKLY_INFLATION_SQL = f"""
WITH {_MONTHS_CTE}, {_WEEKS_CTE},
b AS (SELECT week_start,
        (SELECT max(month_start) FROM mi WHERE month_start <= week_start) AS pd,
        (SELECT min(month_start) FROM mi WHERE month_start >= week_start) AS nd FROM wk)
SELECT week_start,
  CASE WHEN pd = week_start THEN (SELECT rate FROM mi WHERE month_start = pd)
       WHEN pd IS NOT NULL AND nd IS NOT NULL THEN
         (SELECT rate FROM mi WHERE month_start = pd)
         + (datediff('day', pd, week_start) / datediff('day', pd, nd))
           * ((SELECT rate FROM mi WHERE month_start = nd) - (SELECT rate FROM mi WHERE month_start = pd))
  END AS inflation
FROM b
"""


def weekly_events(spark: SparkSession, root: str, since: _dt.date = SINCE) -> DataFrame:
    """Sorted labels (repeats kept) of the calendar events overlapping each week."""
    weeks = weekly_sales(spark, root, since).select("week_start")
    tagged = weekly.tag_events(weeks, read_table(spark, root, "event_calendar"))
    return tagged.select("week_start", "events", F.size("events").cast("int").alias("event_count"))


WEEKLY_EVENTS_SQL = f"""
WITH {_WEEKS_CTE},
m AS (SELECT wk.week_start, e.label FROM wk JOIN event_calendar e
      ON e.start_date <= wk.week_start + 6 AND coalesce(e.end_date, e.start_date) >= wk.week_start),
g AS (SELECT week_start, list_sort(list(label)) AS events FROM m GROUP BY week_start)
SELECT wk.week_start, coalesce(g.events, []::VARCHAR[]) AS events,
       CAST(len(coalesce(g.events, []::VARCHAR[])) AS INTEGER) AS event_count
FROM wk LEFT JOIN g USING (week_start)
"""


def weekly_context(spark: SparkSession, root: str, since: _dt.date = SINCE) -> DataFrame:
    """Weekly sales figures beside the base rate, interpolated inflation and events."""
    rated = weekly.align_step(weekly_sales(spark, root, since), _all_rate_changes(spark, root))
    indexed = weekly.align_linear(rated, _all_months(spark, root))
    return (weekly.tag_events(indexed, read_table(spark, root, "event_calendar"))
            .select("week_start", "sales", "mean_price", "base_rate", "inflation", "events"))


def write_weekly_context(spark: SparkSession, root: str, out: str, since: _dt.date = SINCE) -> None:
    """Write the weekly context table (one small file set; overwritten on rerun)."""
    weekly_context(spark, root, since).coalesce(1).write.mode("overwrite").parquet(out)


def region_weekly_sales(spark: SparkSession, root: str, since: _dt.date = SINCE) -> DataFrame:
    """Weekly sales count and mean price per region since a cut-off.

    Sales are first collapsed to (postcode, week) partials, so the region
    lookup joins one row per postcode-week rather than one per sale, and a
    postcode holding a large share of sales cannot swamp one join task.
    """
    from conveyance.operators import lookups

    sales = read_table(spark, root, "price_paid").select("date_of_transfer", "price", "postcode")
    partial = (weekly.with_week(sales, "date_of_transfer", since)
               .groupBy("postcode", "week_start")
               .agg(F.count("price").alias("_n"), F.sum("price").alias("_sum")))
    lookup = lookups.postcode_region_lookup(read_table(spark, root, "postcode_directory"),
                                            read_table(spark, root, "region_names"))
    placed = lookups.attach(partial, lookup.select("postcode", "region"), "postcode")
    return (placed.groupBy("region", "week_start")
            .agg(F.sum("_n").alias("sales"), F.try_divide(F.sum("_sum"), F.sum("_n")).alias("mean_price"))
            .select("region", "week_start", "sales", "mean_price"))


REGION_WEEKLY_SALES_SQL = """
SELECT r.rgn20nm AS region, CAST(date_trunc('week', p.date_of_transfer) AS DATE) AS week_start,
       count(p.price) AS sales, avg(p.price) AS mean_price
FROM price_paid p
LEFT JOIN postcode_directory d ON p.postcode = d.pcds
LEFT JOIN region_names r ON d.rgn = r.rgn20cd
WHERE p.date_of_transfer >= TIMESTAMP '2020-01-01'
GROUP BY 1, 2
"""
