"""Physical-plan properties the analyses rely on at scale."""

from __future__ import annotations

from conveyance.plans import spatial, summaries, weekly
from tests.conftest import scale_dir


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_is_an_equi_join(spark):
    plan = _plan(spatial.spatial_join_tiles(spark, scale_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_date_filter_reaches_the_scan(spark):
    plan = _plan(weekly.sales_per_week(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date_of_transfer), GreaterThanOrEqual(date_of_transfer" in plan


def test_year_and_town_filters_reach_the_scan(spark):
    plan = _plan(summaries.borough_summary(spark, scale_dir("sf0.001")))
    assert "EqualTo(town_city,ALDERMERE)" in plan and "LessThan(date_of_transfer" in plan


def test_only_needed_columns_are_read(spark):
    plan = _plan(weekly.sales_per_week(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<price:bigint,date_of_transfer:timestamp_ntz>" in plan


def test_weekly_context_scans_sales_once(spark):
    plan = _plan(weekly.weekly_context(spark, scale_dir("sf0.001")))
    assert plan.count("price_paid.parquet") == 1
