"""Rate series and calendars: parsing the base-rate list, the monthly inflation
index and the event calendar into typed, date-keyed tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.functions.dates import parse_short_date, parse_year_month


def rate_changes(raw: DataFrame) -> DataFrame:
    """Parsed base-rate changes ``(change_date, rate)``, exact repeats removed."""
    return (raw.select(parse_short_date("date_changed").alias("change_date"), F.col("rate"))
            .dropDuplicates())


def rate_series(raw: DataFrame, since: _dt.date, until: _dt.date) -> DataFrame:
    """Changes on or after ``since`` plus one closing row at ``until``.

    The closing row carries the rate of the latest-dated change in the whole
    list (not only the kept part); if several rates share that date the larger
    one wins.  ``is_closing`` marks it.
    """
    parsed = rate_changes(raw)
    kept = (parsed.where(F.col("change_date") >= F.lit(since))
            .select("change_date", "rate", F.lit(False).alias("is_closing")))
    closing = parsed.agg(F.max_by("rate", F.struct("change_date", "rate")).alias("rate")) \
        .where(F.col("rate").isNotNull()) \
        .select(F.lit(until).alias("change_date"), "rate", F.lit(True).alias("is_closing"))
    return kept.unionByName(closing)


def monthly_index(raw: DataFrame, since: _dt.date | None = None) -> DataFrame:
    """Parsed monthly inflation series ``(month_start, rate)`` from ``since``."""
    parsed = raw.select(parse_year_month("date").alias("month_start"), F.col("rate"))
    if since is not None:
        parsed = parsed.where(F.col("month_start") >= F.lit(since))
    return parsed
