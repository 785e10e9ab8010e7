"""Trend lines and unusual weeks of the weekly sales series."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions.dates import on_or_after, to_day, week_start
from conveyance.operators import lookups
from conveyance.operators.segments import trend_lines
from conveyance.session import ship_package
from conveyance.sources.tables import read_table

#: A Monday.
FIRST_WEEK = _dt.date(2020, 1, 6)


def weekly_sales_trends(spark: SparkSession, root: str, first_week: _dt.date = FIRST_WEEK) -> DataFrame:
    """Weekly sales of the country (null region) and of each region beside their trend lines.

    Only whole weeks up to the latest transfer date count; weeks without sales are 0.  ``deviation`` says how far a
    week lies from its line, in units of the series' usual weekly change.  Each series has a value a week, so one task fits it.
    """
    ship_package(spark)
    sales = read_table(spark, root, "price_paid").select("date_of_transfer", "postcode")
    latest = sales.agg(F.max(to_day("date_of_transfer"))).scalar()
    n_weeks = F.floor((F.datediff(latest, F.lit(first_week)) + 1) / 7)
    week = F.floor(F.datediff(week_start("date_of_transfer"), F.lit(first_week)) / 7).cast("int")
    counts = (sales.where(on_or_after(sales, "date_of_transfer", first_week)).groupBy("postcode", week.alias("week"))
              .agg(F.count("*").alias("sales"), F.max(n_weeks).cast("int").alias("n_weeks")).where("week < n_weeks"))
    regions = lookups.postcode_region_lookup(read_table(spark, root, "postcode_directory"), read_table(spark, root, "region_names"))
    series = lookups.attach(counts, regions.select("postcode", "region"), "postcode", "inner").where("region IS NOT NULL") \
        .select("region", "week", "sales", "n_weeks").unionByName(
        counts.select(F.lit(None).cast("string").alias("region"), "week", "sales", "n_weeks"))
    series = series.groupBy("region", "week", "n_weeks").agg(F.sum("sales").alias("sales"))

    def lines(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(rows["n_weeks"].iloc[0], np.int64)
        values[rows["week"]] = rows["sales"]
        first, trend, noise = trend_lines(values.astype(float))
        weeks = np.array([first_week + _dt.timedelta(weeks=n) for n in range(len(values))])
        away = (values - trend) / np.sqrt(noise) if noise else [None] * len(values)
        return pd.DataFrame({"region": key[0], "week_start": weeks, "sales": values, "trend_start": weeks[first], "trend": trend,
                             "deviation": pd.array(away, "Float64")})

    return series.groupBy("region").applyInPandas(
        lines, "region string, week_start date, sales long, trend_start date, trend double, deviation double")
