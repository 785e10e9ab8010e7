"""Streaming jobs processed in several micro-batches, stopped and restarted,
give the same tables as the batch analyses."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conveyance.operators import register
from conveyance.plans.spatial import located_postcodes
from conveyance.sources.tables import MONTHLY_CHANGES_SCHEMA, read_table
from conveyance.streaming import changes
from tests.conftest import scale_dir
from tests.oracle import assert_matches, assert_rows_equal
from conveyance.plans.streams import STREAM_WEEKLY_SALES_SQL


def _split_by_release(spark, root, folder):
    mc = read_table(spark, root, "monthly_changes")
    months = sorted(r[0] for r in mc.select("release_month").distinct().collect())
    for m in months:
        mc.where(F.col("release_month") == m).coalesce(1).write.parquet(os.path.join(folder, f"release={m}"))
    return months


def _stream(spark, folder):
    return (spark.readStream.schema(MONTHLY_CHANGES_SCHEMA).option("maxFilesPerTrigger", 2)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_register_stream_restarts_without_double_application(spark):
    root = scale_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    src, staged = os.path.join(work, "src"), os.path.join(work, "staged")
    months = _split_by_release(spark, root, staged)
    os.makedirs(src)
    base = read_table(spark, root, "price_paid")
    half = len(months) // 2
    for m in months[:half]:
        os.rename(os.path.join(staged, f"release={m}"), os.path.join(src, f"release={m}"))
    out, ck = os.path.join(work, "state"), os.path.join(work, "ck")
    changes.register_stream(spark, _stream(spark, src), base, out, ck).awaitTermination()
    for m in months[half:]:
        os.rename(os.path.join(staged, f"release={m}"), os.path.join(src, f"release={m}"))
    changes.register_stream(spark, _stream(spark, src), base, out, ck).awaitTermination()
    expected, _ = register.apply_changes(base, read_table(spark, root, "monthly_changes"))
    assert_rows_equal([tuple(r) for r in changes.register_result(spark, out).collect()],
                      [tuple(r) for r in expected.collect()])


def test_weekly_and_tile_streams_in_many_batches(spark):
    root = scale_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    _split_by_release(spark, root, src)
    out = os.path.join(work, "weekly")
    changes.weekly_sales_stream(spark, _stream(spark, src), out, os.path.join(work, "ck1")).awaitTermination()
    assert_matches(changes.weekly_result(spark, out), root, STREAM_WEEKLY_SALES_SQL)
    tiles = located_postcodes(spark, root).select("postcode", "tile_name").where("tile_name IS NOT NULL")
    out2 = os.path.join(work, "tiles")
    changes.tile_counts_stream(spark, _stream(spark, src), tiles, out2, os.path.join(work, "ck2")).awaitTermination()
    mc = read_table(spark, root, "monthly_changes").where("record_status_monthly_file_only = 'A'")
    first = mc.groupBy("transaction_id").agg(F.min(F.struct("release_month", "price", "postcode")).alias("r")) \
        .select("r.price", "r.postcode")
    expected = first.join(tiles, "postcode").groupBy("tile_name").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("price_sum"))
    assert_rows_equal([tuple(r) for r in changes.tile_counts_result(spark, out2).collect()],
                      [tuple(r) for r in expected.collect()])


def test_tied_additions_go_to_the_smaller_postcode_and_nulls_last(spark):
    rows = [("{1}", None, 1), ("{1}", "XE2 1AA", 1), ("{1}", "XE1 1AA", 2), ("{2}", None, 3)]
    adds = spark.createDataFrame(rows, "transaction_id string, postcode string, day int").selectExpr(
        "transaction_id", "postcode", "'A' AS record_status_monthly_file_only", "DATE'2023-01-01' AS release_month",
        "100L AS price", "date_add(DATE'2022-01-01', day) AS date_of_transfer")
    found = {row.transaction_id: row.postcode for row in changes._first_additions(adds).collect()}
    assert found == {"{1}": "XE1 1AA", "{2}": None}
