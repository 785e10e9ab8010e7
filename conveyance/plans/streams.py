"""Streaming analyses run to completion over the change files in a folder.

Each call streams ``monthly_changes`` from ``root`` through its job into a
fresh run folder under the session's shared checkpoint folder (stream
checkpoint plus versioned state), waits until all available files are
processed, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conveyance.plans.spatial import located_postcodes
from conveyance.sources.tables import read_table
from conveyance.streaming import changes
from conveyance.streaming.state import run_folder

CHANGE_FILE = "monthly_changes.parquet"


def _source(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change table: its folder when it is one, else the single file by name."""
    path = f"{root.rstrip('/')}/{CHANGE_FILE}"
    files = spark.read.parquet(path).inputFiles()
    if any(f.rstrip("/").split(":", 1)[-1].lstrip("/").startswith(path.lstrip("/") + "/") for f in files):
        return changes.change_stream(spark, path)
    return changes.change_stream(spark, root, file_name=CHANGE_FILE)


def stream_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Weekly counts and mean price of newly registered sales, late rows included."""
    out = run_folder(spark, "weekly-sales")
    q = changes.weekly_sales_stream(spark, _source(spark, root), f"{out}/state", f"{out}/checkpoint")
    q.awaitTermination()
    return changes.weekly_result(spark, f"{out}/state")


STREAM_WEEKLY_SALES_SQL = """
WITH a AS (SELECT transaction_id, min({'r': release_month, 'p': price, 'd': date_of_transfer}) AS m
           FROM monthly_changes WHERE record_status_monthly_file_only = 'A' GROUP BY transaction_id)
SELECT CAST(date_trunc('week', m.d) AS DATE) AS week_start, count(*) AS sales, avg(m.p) AS mean_price
FROM a GROUP BY 1
"""


def stream_tile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-tile counts and price sums of newly registered sales."""
    out = run_folder(spark, "tile-counts")
    tiles = located_postcodes(spark, root).select("postcode", "tile_name").where("tile_name IS NOT NULL")
    q = changes.tile_counts_stream(spark, _source(spark, root), tiles, f"{out}/state", f"{out}/checkpoint")
    q.awaitTermination()
    return changes.tile_counts_result(spark, f"{out}/state")


def stream_monthly_changes(spark: SparkSession, root: str) -> DataFrame:
    """The sales register kept current by streaming the change files."""
    out = run_folder(spark, "register")
    base = read_table(spark, root, "price_paid")
    q = changes.register_stream(spark, _source(spark, root), base, f"{out}/state", f"{out}/checkpoint")
    q.awaitTermination()
    return changes.register_result(spark, f"{out}/state")
