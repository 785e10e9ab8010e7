"""Versioned tables for exactly-once micro-batch state.

Each micro-batch writes the new state of a table as partition
``_batch=<id>`` of one Parquet folder, replacing only that partition
(dynamic partition overwrite, committed atomically per job).  A replayed
batch -- after a failure, the stream re-runs the uncommitted batch with the
same id -- reads the newest version strictly older than itself and rewrites
its own partition, so nothing is applied twice.  Together with the stream's
checkpoint (source offsets and commits) this gives restart without loss or
double counting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.session import checkpoint_dir

BATCH = "_batch"


class VersionedTable:
    def __init__(self, path: str):
        self.path = path

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except Exception as exc:
            text = str(exc)
            if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "does not exist" in text:
                return None
            raise

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest version written by a batch older than ``batch_id``."""
        table = self._versions(spark)
        if table is None:
            return None
        older = table.where(F.col(BATCH) < batch_id)
        last = older.agg(F.max(BATCH)).first()[0]
        if last is None:
            return None
        return older.where(F.col(BATCH) == last).drop(BATCH)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        table = self._versions(spark)
        if table is None:
            return None
        last = table.agg(F.max(BATCH)).first()[0]
        return None if last is None else table.where(F.col(BATCH) == last).drop(BATCH)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) to run streaming jobs")
    return f"{base.rstrip('/')}/conveyance-{name}-{uuid.uuid4().hex}"
