"""Spark-native analytics for large tables of priced, dated and located sales.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column builders (``functions``), table readers and ingest jobs (``sources``),
end-to-end analyses over a folder of tables (``plans``) and incremental jobs
over arriving change files (``streaming``).  All row-level work runs on Spark
executors; only small, bounded summaries (parameters, split points, single
result rows) ever reach the Spark driver.
"""

__version__ = "0.1.0"
