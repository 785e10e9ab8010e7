"""The sales register: ingest of the raw sales file, deduplication, and the
monthly change files applied release by release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyance.functions.dates import week_start
from conveyance.operators import register
from conveyance.sources import ingest
from conveyance.sources.tables import read_table


def ingest_price_paid(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows that pass validation, typed, repeats kept (failures go to quarantine)."""
    passed, _ = ingest.validate_sales(read_table(spark, root, "price_paid"))
    return passed


def run_ingest_price_paid(spark: SparkSession, source: DataFrame, sales_out: str, quarantine_out: str) -> None:
    """Validate a raw sales frame and write the sales and quarantine tables."""
    passed, quarantined = ingest.validate_sales(source)
    ingest.write_sales(passed, quarantined, sales_out, quarantine_out)


INGEST_PRICE_PAID_SQL = """
SELECT transaction_id, price, CAST(date_of_transfer AS DATE) AS transfer_date, postcode, property_type, old_new,
       duration, paon, saon, street, locality, town_city, district, county, ppd_category_type,
       record_status_monthly_file_only
FROM price_paid
WHERE regexp_matches(transaction_id, '^\\{[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}\\}$')
  AND price >= 1 AND date_of_transfer IS NOT NULL AND property_type IN ('D', 'S', 'T', 'F', 'O')
  AND old_new IN ('Y', 'N') AND duration IN ('F', 'L', 'U')
"""


def ingest_energy_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Certificates that pass validation, typed (failures go to quarantine)."""
    passed, _ = ingest.validate_certificates(read_table(spark, root, "energy_certificates"))
    return passed


def run_ingest_energy_certificates(spark: SparkSession, source: DataFrame, out: str, quarantine_out: str) -> None:
    passed, quarantined = ingest.validate_certificates(source)
    ingest.write_certificates(passed, quarantined, out, quarantine_out)


INGEST_ENERGY_CERTIFICATES_SQL = """
SELECT lmk_key, building_reference_number, uprn, postcode, inspection_date,
       CAST(lodgement_datetime AS DATE) AS lodgement_date, current_energy_rating, current_energy_efficiency,
       property_type, CASE WHEN total_floor_area > 0 THEN total_floor_area END AS total_floor_area,
       CAST(nullif(regexp_extract(construction_age_band, '(\\d{4})', 1), '') AS INTEGER) AS construction_from_year
FROM energy_certificates
WHERE current_energy_rating IN ('A','B','C','D','E','F','G')
  AND potential_energy_rating IN ('A','B','C','D','E','F','G')
  AND current_energy_efficiency BETWEEN 1 AND 110
"""


def dedupe_price_paid(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id from repeated deliveries of the same sale."""
    return register.dedupe(read_table(spark, root, "price_paid"))


def write_deduplicated_sales(spark: SparkSession, root: str, out: str) -> None:
    """Write the deduplicated sales table (overwritten as a whole on rerun)."""
    dedupe_price_paid(spark, root).write.mode("overwrite").parquet(out)


DEDUPE_PRICE_PAID_SQL = """
SELECT transaction_id, r.price, r.date_of_transfer, r.postcode, r.property_type, r.old_new, r.duration,
       r.paon, r.saon, r.street, r.locality, r.town_city, r.district, r.county, r.ppd_category_type,
       r.record_status_monthly_file_only
FROM (SELECT transaction_id,
             min({'price': price, 'date_of_transfer': date_of_transfer, 'postcode': postcode,
                  'property_type': property_type, 'old_new': old_new, 'duration': duration, 'paon': paon,
                  'saon': saon, 'street': street, 'locality': locality, 'town_city': town_city,
                  'district': district, 'county': county, 'ppd_category_type': ppd_category_type,
                  'record_status_monthly_file_only': record_status_monthly_file_only}) AS r
      FROM price_paid GROUP BY transaction_id)
"""


def apply_monthly_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current register: deduplicated sales with every monthly release applied in order."""
    current, _ = register.apply_changes(read_table(spark, root, "price_paid"),
                                        read_table(spark, root, "monthly_changes"))
    return current


def register_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each sale and the releases between which it was valid, to read the register as of any month."""
    return register.version_history(read_table(spark, root, "price_paid"), read_table(spark, root, "monthly_changes"))


def write_register_history(spark: SparkSession, root: str, out: str) -> None:
    """Write the history table (overwritten as a whole on rerun)."""
    register_history(spark, root).write.mode("overwrite").parquet(out)


def weekly_figure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each monthly release changes the number and value of sales of weeks already published.

    Every version of a sale adds to its week when it becomes valid and takes from it when it ends, so a release's
    revisions are sums over the versions that it starts or ends, and the register is never rebuilt.
    """
    versions = register_history(spark, root).select(
        week_start("date_of_transfer").alias("week_start"), F.coalesce("price", F.lit(0)).alias("price"), "valid_from", "valid_to")
    starts = versions.select(F.col("valid_from").alias("release_month"), "week_start", F.lit(1).alias("n"), F.col("price").alias("value"))
    ends = versions.where("valid_to IS NOT NULL").select(F.col("valid_to").alias("release_month"), "week_start", F.lit(-1).alias("n"),
                                                         (-F.col("price")).alias("value"))
    steps = starts.unionByName(ends).groupBy("release_month", "week_start").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    # the starting table has no release month; a week has at most one row a release
    so_far = Window.partitionBy("week_start").orderBy(F.col("release_month").asc_nulls_first())
    after = steps.withColumns({"sales_after": F.sum("n").over(so_far), "value_after": F.sum("value").over(so_far)})
    return after.where("release_month IS NOT NULL AND (n <> 0 OR value <> 0)").select(
        "release_month", "week_start", (F.col("sales_after") - F.col("n")).alias("sales_before"), "sales_after",
        (F.col("value_after") - F.col("value")).alias("value_before"), "value_after")


def write_weekly_figure_revisions(spark: SparkSession, root: str, out: str) -> None:
    """Write the revision table (overwritten as a whole on rerun)."""
    weekly_figure_revisions(spark, root).write.mode("overwrite").parquet(out)


def run_monthly_updates(spark: SparkSession, base: DataFrame, changes: DataFrame, out: str) -> list[str]:
    """Apply releases one at a time, each exactly once and in month order.

    The register after each release is written as partition ``release=<month>``
    of ``<out>/register`` and its rejects under ``<out>/rejects``; the written
    partitions are the progress record, so a restarted job reads the last
    completed release and resumes after it.  Each write replaces only its own
    partition, so repeating a release is harmless.  Returns the months applied
    in this run.
    """
    reg_path, rej_path = f"{out}/register", f"{out}/rejects"
    done = _completed_releases(spark, reg_path)
    months = [r["release_month"] for r in
              changes.select("release_month").distinct().orderBy("release_month").collect()]
    pending = [m for m in months if str(m) not in done]
    if done:
        last = max(done)
        current = spark.read.parquet(reg_path).where(F.col("release") == last).drop("release")
    else:
        current = register.dedupe(base).select(*register.SALE_COLUMNS)
    applied = []
    for month in pending:
        if done and str(month) <= max(done):
            continue
        release = changes.where(F.col("release_month") == F.lit(month))
        nxt, rejects = register.apply_release(current, release)
        # the register's partition marks the release as done, so it comes last
        for rows, path in ((rejects, rej_path), (nxt, reg_path)):
            rows.withColumn("release", F.lit(str(month))).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("release").parquet(path)
        current = spark.read.parquet(reg_path).where(F.col("release") == str(month)).drop("release")
        applied.append(str(month))
    return applied


def _completed_releases(spark: SparkSession, reg_path: str) -> set[str]:
    try:
        parts = spark.read.parquet(reg_path).select("release").distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise
    return {str(r["release"]) for r in parts}


def latest_register(spark: SparkSession, out: str) -> DataFrame:
    """The register after the last completed release written by ``run_monthly_updates``."""
    reg = spark.read.parquet(f"{out}/register")
    last = reg.agg(F.max("release")).scalar()
    return reg.where(F.col("release") == last).drop("release")
