"""Weekly time series: Monday-start weeks, year-end ranking and alignment with
rate series and an event calendar.

A weekly table has one row per observed week, so its size is bounded by the
calendar span (about 52 rows a year) however many sales feed it.  The joins
that align it with rate series and calendars are therefore written as
equi-joins or as windows over calendar-sized tables, never as range joins
against fact rows.  Each alignment keeps the weekly table's other columns, so
several can follow one aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyance.functions.dates import on_or_after, to_day, week_start


def with_week(df: DataFrame, date: str, since: _dt.date | None = None) -> DataFrame:
    """Keep rows dated on or after ``since`` (pushed to the scan) and add ``week_start``.

    The filter applies to the date itself, so the first week may begin before
    ``since``.
    """
    if since is not None:
        df = df.where(on_or_after(df, date, since))
    return df.withColumn("week_start", week_start(date))


def weekly_stats(df: DataFrame, date: str, value: str, since: _dt.date | None = None,
                 keys: list[str] | None = None) -> DataFrame:
    """Count of non-null values and their mean per Monday-start week (and keys)."""
    keys = keys or []
    return (with_week(df, date, since)
            .groupBy(*keys, "week_start")
            .agg(F.count(value).alias("sales"), F.avg(value).alias("mean_price")))


def approx_quartiles(col: str, accuracy: int = 20000):
    """One sketch for all three quartiles: a single ``percentile_approx`` with an array."""
    return F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)


def calendar_parts(df: DataFrame, date: str) -> DataFrame:
    return (df.withColumn("year", F.year(date))
            .withColumn("month", F.month(date))
            .withColumn("day", F.dayofmonth(date)))


def rank_from_year_end(weekly: DataFrame) -> DataFrame:
    """``year`` of each week's Monday and ``rank_from_end`` (0 = latest observed week)."""
    by_year = Window.partitionBy("year").orderBy(F.col("week_start").desc())
    return (weekly.withColumn("year", F.year("week_start"))
            .withColumn("rank_from_end", (F.row_number().over(by_year) - 1).cast("int")))


def last_weeks(weekly: DataFrame, n: int, exclude_years: list[int]) -> DataFrame:
    """The latest ``n + 1`` observed weeks of every year not excluded."""
    ranked = rank_from_year_end(weekly)
    return ranked.where((F.col("rank_from_end") <= n) & ~F.col("year").isin(exclude_years))


def nth_last_week(weekly: DataFrame, n: int, exclude_years: list[int]) -> DataFrame:
    """The week ``n`` places before each year's last observed week."""
    ranked = rank_from_year_end(weekly)
    return ranked.where((F.col("rank_from_end") == n) & ~F.col("year").isin(exclude_years))


def align_step(weekly: DataFrame, changes: DataFrame, date: str = "change_date",
               rate: str = "rate", out: str = "base_rate") -> DataFrame:
    """Backward as-of join: the rate of the latest change dated on or before week_start.

    Both sides are calendar-sized, so the as-of is a union ordered by date with
    ``last(ignorenulls)``; a change on week_start applies; two rates on one date
    resolve to the larger.
    """
    points = changes.groupBy(date).agg(F.max(rate).alias("_rate"))
    stacked = (weekly.select("*", F.col("week_start").alias("_d"), F.lit(1).alias("_kind"),
                             F.lit(None).cast("double").alias("_rate"))
               .unionByName(points.select(F.lit(None).cast("date").alias("week_start"),
                                          F.col(date).alias("_d"), F.lit(0).alias("_kind"), "_rate"), allowMissingColumns=True))
    upto = Window.orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (stacked.withColumn(out, F.last("_rate", ignorenulls=True).over(upto))
            .where(F.col("_kind") == 1).select(*weekly.columns, out))


def align_linear(weekly: DataFrame, series: DataFrame, date: str = "month_start",
                 rate: str = "rate", out: str = "inflation") -> DataFrame:
    """Linear interpolation of a sampled series at each week_start, by days.

    Uses the two consecutive series points that bracket the week start; equal
    to the point's value on an exact date; null outside the series' span.
    """
    stacked = (weekly.select("*", F.col("week_start").alias("_d"), F.lit(1).alias("_kind"),
                             F.lit(None).cast("date").alias("_pd"), F.lit(None).cast("double").alias("_pr"))
               .unionByName(series.select(F.lit(None).cast("date").alias("week_start"),
                                          F.col(date).alias("_d"), F.lit(0).alias("_kind"),
                                          F.col(date).alias("_pd"), F.col(rate).alias("_pr")), allowMissingColumns=True))
    order = Window.orderBy("_d", "_kind")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    s = (stacked
         .withColumn("_prev_d", F.last("_pd", ignorenulls=True).over(before))
         .withColumn("_prev_r", F.last("_pr", ignorenulls=True).over(before))
         .withColumn("_next_d", F.first("_pd", ignorenulls=True).over(after))
         .withColumn("_next_r", F.first("_pr", ignorenulls=True).over(after))
         .where(F.col("_kind") == 1))
    span = F.datediff("_next_d", "_prev_d")
    frac = F.datediff("week_start", "_prev_d") / span
    value = (F.when(F.col("_prev_d") == F.col("week_start"), F.col("_prev_r"))
             .when(F.col("_next_d").isNotNull() & F.col("_prev_d").isNotNull(),
                   F.col("_prev_r") + frac * (F.col("_next_r") - F.col("_prev_r"))))
    return s.select(*weekly.columns, value.alias(out))


def event_weeks(events: DataFrame) -> DataFrame:
    """Expand each event into the Monday-start weeks it overlaps.

    An event covers ``start_date`` through ``end_date`` (or ``start_date`` alone
    when the end is null).  A week [w, w + 6] overlaps it exactly when w is a
    Monday between the week starts of its first and last day, so the expansion
    is an equi-join key, not a range condition.
    """
    last = F.coalesce(F.col("end_date"), F.col("start_date"))
    return events.withColumn(
        "week_start",
        F.explode(F.sequence(week_start("start_date"), week_start(last), F.expr("INTERVAL 7 DAYS"))))


def event_days(events: DataFrame) -> DataFrame:
    """Expand each event into the calendar days it covers (end inclusive)."""
    last = F.coalesce(F.col("end_date"), F.col("start_date"))
    return events.withColumn("day", F.explode(F.sequence(F.col("start_date"), last)))


def tag_events(weekly: DataFrame, events: DataFrame) -> DataFrame:
    """Sorted labels of the events overlapping each week (empty when none)."""
    per_week = (event_weeks(events)
                .groupBy("week_start")
                .agg(F.array_sort(F.collect_list("label")).alias("events")))
    return (weekly.join(per_week, "week_start", "left")
            .select(*weekly.columns,
                    F.coalesce(F.col("events"), F.array().cast("array<string>")).alias("events")))


def daily_totals(df: DataFrame, date: str, value: str) -> DataFrame:
    """Per calendar day: count and sum of non-null values (a calendar-sized table)."""
    return (df.groupBy(to_day(date).alias("day"))
            .agg(F.count(value).alias("_n"), F.sum(value).alias("_sum")))
