"""Dimension lookups: postcode directory, region names and the joins that
attach them to sales.

The directory is reference data (about 2.6 million postcodes for a whole
country) but not tiny, so a lookup is broadcast only if the size that Spark
estimates for it, from its files and the columns read, is within a limit; above
the limit the join is a shuffle join and adaptive execution splits skewed keys (a
single postcode may carry a large share of all sales).  Aggregating analyses
collapse sales to one row per postcode before the join, which removes that skew
altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, as estimated from its files, that is shipped whole to every executor.
# Rows take several times as much in memory; a country's directory comes to about 30 MB.
BROADCAST_BYTES = 64 << 20


def directory_columns(directory: DataFrame) -> DataFrame:
    """Display postcode, region code and grid coordinates, typed."""
    return directory.select(
        F.col("pcds").alias("postcode"),
        F.col("rgn").alias("region_code"),
        F.col("oseast1m").cast("long").alias("easting"),
        F.col("osnrth1m").cast("long").alias("northing"))


def region_names(regions: DataFrame) -> DataFrame:
    return regions.select(F.col("rgn20cd").alias("region_code"), F.col("rgn20nm").alias("region"))


def postcode_region_lookup(directory: DataFrame, regions: DataFrame) -> DataFrame:
    """Every directory postcode with its region code and name (null for codes
    with no name).  Region names are a handful of rows and are broadcast once
    their count is checked."""
    names = region_names(regions).dropDuplicates(["region_code"])
    coded = directory.select(F.col("rgn").alias("region_code"), F.col("pcds").alias("postcode"))
    return attach(coded, names, "region_code").select("region_code", "postcode", "region")


def estimated_bytes(df: DataFrame) -> int:
    """The size of ``df`` that Spark's optimizer expects, without running a job.

    Tables made from local rows or RDDs have no estimate and count as very large.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def attach(fact: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left",
           limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join a lookup to a fact table on ``key``; broadcast the lookup only when
    its estimated size is within ``limit`` bytes."""
    if estimated_bytes(lookup) <= limit:
        return fact.join(F.broadcast(lookup), key, how)
    return fact.join(lookup, key, how)


def distinct_keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-null values of ``column`` renamed ``alias`` (a join-safe key set)."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()
