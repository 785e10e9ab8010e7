"""Ingest jobs: validate raw rows against declared rules, quarantine failures
with a reason, and write typed tables.

Writes replace their target as a whole (``mode("overwrite")``), committed by
Spark's output committer only when every task has succeeded, so a rerun after
a stop leaves neither partial nor doubled output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyance.functions.dates import to_day
from conveyance.sources.tables import PRICE_PAID_COLUMNS

# A transaction id: an upper-case hexadecimal GUID in braces.
TRANSACTION_ID_PATTERN = r"^\{[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}\}\z"
PROPERTY_TYPES = ["D", "S", "T", "F", "O"]
NEW_BUILD_FLAGS = ["Y", "N"]
DURATIONS = ["F", "L", "U"]
ENERGY_RATINGS = ["A", "B", "C", "D", "E", "F", "G"]


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule a row fails (a rule passes only when true)."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def sales_failure_reason() -> Column:
    return _first_failure([
        ("transaction_id is not a braced upper-case GUID", F.col("transaction_id").rlike(TRANSACTION_ID_PATTERN)),
        ("price is missing or below 1", F.col("price") >= 1),
        ("date_of_transfer is missing", F.col("date_of_transfer").isNotNull()),
        ("property_type is not one of D S T F O", F.col("property_type").isin(PROPERTY_TYPES)),
        ("old_new is not Y or N", F.col("old_new").isin(NEW_BUILD_FLAGS)),
        ("duration is not F, L or U", F.col("duration").isin(DURATIONS)),
    ])


SALES_OUTPUT_COLUMNS = ["transaction_id", "price", "transfer_date"] + PRICE_PAID_COLUMNS[3:]


def validate_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw sales into typed passing rows and quarantined rows with a reason."""
    checked = raw.withColumn("_reason", sales_failure_reason())
    passed = (checked.where(F.col("_reason").isNull())
              .withColumn("transfer_date", to_day("date_of_transfer"))
              .select(*SALES_OUTPUT_COLUMNS))
    quarantined = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return passed, quarantined


def write_sales(passed: DataFrame, quarantined: DataFrame, sales_out: str, quarantine_out: str) -> None:
    """Write passing rows partitioned by transfer year, and the quarantine table."""
    (passed.withColumn("transfer_year", F.year("transfer_date"))
     .write.mode("overwrite").partitionBy("transfer_year").parquet(sales_out))
    quarantined.write.mode("overwrite").parquet(quarantine_out)


def certificate_failure_reason() -> Column:
    return _first_failure([
        ("current_energy_rating is not a letter A-G", F.col("current_energy_rating").isin(ENERGY_RATINGS)),
        ("potential_energy_rating is not a letter A-G", F.col("potential_energy_rating").isin(ENERGY_RATINGS)),
        ("current_energy_efficiency is outside 1-110",
         F.col("current_energy_efficiency").between(1, 110)),
    ])


def validate_certificates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split certificates into typed passing rows and quarantined rows with a reason."""
    checked = raw.withColumn("_reason", certificate_failure_reason())
    year = F.regexp_extract(F.col("construction_age_band"), r"(\d{4})", 1)
    passed = checked.where(F.col("_reason").isNull()).select(
        "lmk_key", "building_reference_number", "uprn", "postcode", "inspection_date",
        to_day("lodgement_datetime").alias("lodgement_date"), "current_energy_rating",
        "current_energy_efficiency", "property_type",
        F.when(F.col("total_floor_area") > 0, F.col("total_floor_area")).alias("total_floor_area"),
        F.when(year != "", year.cast("int")).alias("construction_from_year"))
    quarantined = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return passed, quarantined


def write_certificates(passed: DataFrame, quarantined: DataFrame, out: str, quarantine_out: str) -> None:
    passed.write.mode("overwrite").parquet(out)
    quarantined.write.mode("overwrite").parquet(quarantine_out)
