"""End-to-end analyses over a folder of tables.

Each public function takes ``(spark, root)`` -- a session and the folder that
holds the tables -- plus keyword parameters with sensible defaults, and
returns a lazy ``DataFrame``.  Where a result can be stated in SQL the module
also carries that statement as a constant named ``<ANALYSIS>_SQL``; it reads
the raw tables as views under their own names and serves as an independent
check of the Spark plan.
"""
