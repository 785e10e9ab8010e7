"""Streaming jobs over the monthly change files.

* ``weekly_sales_stream`` and ``tile_counts_stream`` count newly registered
  sales: A rows, one per transaction id (its A row in the earliest release,
  ties to the smaller price), whatever their lateness.
* ``register_stream`` keeps the sales register current with every change row.

Every job runs as ``readStream`` -> ``foreachBatch``.  Inside a batch the work
is ordinary DataFrame code and touches only the ids the batch names; state
lives in versioned tables (see ``state``) next to the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions.dates import week_start
from conveyance.operators import register
from conveyance.sources.tables import MONTHLY_CHANGES_SCHEMA
from conveyance.streaming.state import VersionedTable


def change_stream(spark: SparkSession, source: str, file_name: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """The change files under folder ``source`` as a stream (schema declared).

    ``file_name`` restricts the stream to files with that name (a glob).
    """
    reader = spark.readStream.schema(MONTHLY_CHANGES_SCHEMA)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


# The smallest row in this order is an id's first addition.
_ADDITION_ORDER = ["release_month", "price", "no_postcode", "postcode", "date_of_transfer"]


def _first_additions(batch: DataFrame) -> DataFrame:
    """Per id in a batch: its earliest-release A row (ties to the smaller price, then postcode, nulls last)."""
    adds = batch.where(F.col("record_status_monthly_file_only") == "A").withColumn("no_postcode", F.col("postcode").isNull())
    return (adds.groupBy("transaction_id")
            .agg(F.min(F.struct(*_ADDITION_ORDER)).alias("_r"))
            .select("transaction_id", "_r.*"))


def _changed_additions(seen: VersionedTable, batch: DataFrame, batch_id: int):
    """(old rows, new rows) of ids whose chosen A row this batch changes; writes the new seen table."""
    spark = batch.sparkSession
    cand = _first_additions(batch)
    prev = seen.before(spark, batch_id)
    if prev is None:
        prev = spark.createDataFrame([], cand.schema)
    joined = cand.alias("c").join(prev.alias("p"), "transaction_id", "left")
    c_key, p_key = (F.struct(*[F.col(f"{side}.{name}") for name in _ADDITION_ORDER]) for side in ("c", "p"))
    better = F.col("p.release_month").isNull() | (c_key < p_key)
    changed = joined.where(better)
    new_rows = changed.select("transaction_id", *[F.col(f"c.{c}").alias(c) for c in _ADDITION_ORDER])
    old_rows = changed.where(F.col("p.release_month").isNotNull()).select(
        "transaction_id", *[F.col(f"p.{c}").alias(c) for c in _ADDITION_ORDER])
    updated = prev.join(new_rows.select("transaction_id"), "transaction_id", "left_anti").unionByName(new_rows)
    seen.write(updated, batch_id)
    return old_rows, new_rows


def _add_deltas(prev: DataFrame | None, delta: DataFrame, key: str) -> DataFrame:
    if prev is None:
        return delta
    merged = prev.unionByName(delta).groupBy(key).agg(F.sum("sales").alias("sales"),
                                                      F.sum("price_sum").alias("price_sum"))
    return merged.where(F.col("sales") != 0)


def weekly_sales_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str):
    """Start the weekly newly-registered-sales job; returns the streaming query."""
    seen, weekly = VersionedTable(f"{out}/seen"), VersionedTable(f"{out}/weekly")

    def process(batch: DataFrame, batch_id: int) -> None:
        old, new = _changed_additions(seen, batch, batch_id)

        def per_week(rows: DataFrame, sign: int) -> DataFrame:
            return rows.groupBy(week_start("date_of_transfer").alias("week_start")).agg(
                (F.count(F.lit(1)) * sign).alias("sales"), (F.sum("price") * sign).alias("price_sum"))

        delta = per_week(new, 1).unionByName(per_week(old, -1))
        weekly.write(_add_deltas(weekly.before(batch.sparkSession, batch_id), delta, "week_start"), batch_id)

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def weekly_result(spark: SparkSession, out: str) -> DataFrame:
    table = VersionedTable(f"{out}/weekly").latest(spark)
    if table is None:  # no file held an addition
        return spark.createDataFrame([], "week_start date, sales long, mean_price double")
    return table.select("week_start", F.col("sales").cast("long"),
                        F.try_divide(F.col("price_sum").cast("double"), F.col("sales")).alias("mean_price"))


def tile_counts_stream(spark: SparkSession, stream: DataFrame, tiles: DataFrame, out: str, checkpoint: str):
    """Start the per-tile newly-registered-sales job; ``tiles`` maps postcode to tile_name."""
    seen, counts = VersionedTable(f"{out}/seen"), VersionedTable(f"{out}/tiles")

    def process(batch: DataFrame, batch_id: int) -> None:
        old, new = _changed_additions(seen, batch, batch_id)

        def per_tile(rows: DataFrame, sign: int) -> DataFrame:
            located = rows.join(tiles, "postcode").where(F.col("tile_name").isNotNull())
            return located.groupBy("tile_name").agg((F.count(F.lit(1)) * sign).alias("sales"),
                                                    (F.sum("price") * sign).alias("price_sum"))

        delta = per_tile(new, 1).unionByName(per_tile(old, -1))
        counts.write(_add_deltas(counts.before(batch.sparkSession, batch_id), delta, "tile_name"), batch_id)

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def tile_counts_result(spark: SparkSession, out: str) -> DataFrame:
    table = VersionedTable(f"{out}/tiles").latest(spark)
    if table is None:  # no file held an addition
        return spark.createDataFrame([], "tile_name string, sales long, price_sum long")
    return table.select("tile_name", F.col("sales").cast("long"), F.col("price_sum").cast("long"))


def register_stream(spark: SparkSession, stream: DataFrame, base: DataFrame, out: str, checkpoint: str):
    """Start the register job: every batch's rows join a change log, and the ids
    it names are re-decided from the base row plus their whole logged history,
    so the register does not depend on where batch boundaries fall and a row
    arriving twice changes nothing."""
    log, reg = VersionedTable(f"{out}/log"), VersionedTable(f"{out}/register")
    start = register.dedupe(base).select(*register.SALE_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        log.write(batch.dropDuplicates(), batch_id)
        history = spark_.read.parquet(log.path).where(F.col("_batch") <= batch_id).drop("_batch").dropDuplicates()
        touched = batch.select("transaction_id").distinct()
        prev = reg.before(spark_, batch_id)
        if prev is None:
            prev = start
        base_rows = start.join(touched, "transaction_id", "left_semi")
        decided, _ = register.apply_changes(base_rows, history.join(touched, "transaction_id", "left_semi"))
        kept = prev.join(touched, "transaction_id", "left_anti")
        reg.write(kept.unionByName(decided.select(*register.SALE_COLUMNS)), batch_id)

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def register_result(spark: SparkSession, out: str) -> DataFrame:
    return VersionedTable(f"{out}/register").latest(spark)
