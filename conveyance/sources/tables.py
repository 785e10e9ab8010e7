"""Declared schemas and readers for the property-sales tables.

Every reader takes the location explicitly.  A folder of tables holds one
Parquet file (or folder) per table name, e.g. ``<root>/price_paid.parquet``.
Schemas are declared, never inferred: a reader with an explicit schema does
not scan the input to guess types, and a drifting file fails loudly instead of
silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The sixteen columns of the registered-sales file, in file order.
PRICE_PAID_COLUMNS = [
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type",
    "old_new", "duration", "paon", "saon", "street", "locality", "town_city",
    "district", "county", "ppd_category_type", "record_status_monthly_file_only",
]

PRICE_PAID_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("date_of_transfer", T.TimestampNTZType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("old_new", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("paon", T.StringType()),
    T.StructField("saon", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("town_city", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("ppd_category_type", T.StringType()),
    T.StructField("record_status_monthly_file_only", T.StringType()),
])

MONTHLY_CHANGES_SCHEMA = T.StructType(
    PRICE_PAID_SCHEMA.fields + [T.StructField("release_month", T.DateType())])

ENERGY_CERTIFICATES_SCHEMA = T.StructType([
    T.StructField("lmk_key", T.StringType()),
    T.StructField("address1", T.StringType()),
    T.StructField("address2", T.StringType()),
    T.StructField("address3", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("building_reference_number", T.LongType()),
    T.StructField("uprn", T.LongType()),
    T.StructField("inspection_date", T.DateType()),
    T.StructField("lodgement_datetime", T.TimestampNTZType()),
    T.StructField("current_energy_rating", T.StringType()),
    T.StructField("potential_energy_rating", T.StringType()),
    T.StructField("current_energy_efficiency", T.LongType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("built_form", T.StringType()),
    T.StructField("total_floor_area", T.DoubleType()),
    T.StructField("number_habitable_rooms", T.LongType()),
    T.StructField("construction_age_band", T.StringType()),
    T.StructField("main_fuel", T.StringType()),
    T.StructField("local_authority_label", T.StringType()),
])

POSTCODE_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("pcd", T.StringType()),
    T.StructField("pcds", T.StringType()),
    T.StructField("dointr", T.StringType()),
    T.StructField("doterm", T.StringType()),
    T.StructField("rgn", T.StringType()),
    T.StructField("oseast1m", T.LongType()),
    T.StructField("osnrth1m", T.LongType()),
])

REGION_NAMES_SCHEMA = T.StructType([
    T.StructField("rgn20cd", T.StringType()),
    T.StructField("rgn20nm", T.StringType()),
    T.StructField("rgn20nmw", T.StringType()),
])

RATE_CHANGES_SCHEMA = T.StructType([
    T.StructField("date_changed", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

MONTHLY_INDEX_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

EVENT_CALENDAR_SCHEMA = T.StructType([
    T.StructField("start_date", T.DateType()),
    T.StructField("label", T.StringType()),
    T.StructField("end_date", T.DateType()),
])

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

GRID_TILES_SCHEMA = T.StructType([
    T.StructField("tile_name", T.StringType()),
    T.StructField("tile_25k", T.StringType()),
    T.StructField("england", T.StringType()),
    T.StructField("wales", T.StringType()),
    T.StructField("scotland", T.StringType()),
    T.StructField("ring", T.ArrayType(POINT_TYPE)),
])

SCHEMAS = {
    "price_paid": PRICE_PAID_SCHEMA,
    "monthly_changes": MONTHLY_CHANGES_SCHEMA,
    "energy_certificates": ENERGY_CERTIFICATES_SCHEMA,
    "postcode_directory": POSTCODE_DIRECTORY_SCHEMA,
    "region_names": REGION_NAMES_SCHEMA,
    "rate_changes": RATE_CHANGES_SCHEMA,
    "monthly_index": MONTHLY_INDEX_SCHEMA,
    "event_calendar": EVENT_CALENDAR_SCHEMA,
    "grid_tiles": GRID_TILES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw, headerless sales CSV: sixteen columns named by position."""
    return (spark.read.schema(PRICE_PAID_SCHEMA)
            .option("header", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm")
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .csv(path))


def read_headered_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV and select the declared columns by header name, then cast.

    Columns are matched by name rather than position, so extra or reordered
    columns in the file do not matter.  A header's case is ignored and its spaces
    count as underscores (``Date Changed`` is ``date_changed``).
    """
    from pyspark.sql import functions as F

    raw = spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"').csv(path)
    lower = {c.strip().lower().replace(" ", "_"): c for c in raw.columns}
    return raw.select([F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
