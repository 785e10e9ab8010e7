"""Session helpers: a tuned local session and lineage cutting.

Library code never invents storage locations.  Lineage is cut with
``DataFrame.checkpoint`` into the folder the cluster names in
``spark.checkpoint.dir``; when no folder is configured the frame is persisted
instead (recomputable from lineage if an executor is lost).
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "conveyance",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the operators assume."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so iterative jobs do not replay its plan.

    Uses a reliable checkpoint in the configured shared folder; without one,
    falls back to ``persist`` (memory and disk), which Spark recomputes from
    lineage after an executor loss.  Once the checkpoint is written, the shuffle
    files behind it are freed at once, not when the driver next collects garbage.
    """
    conf = df.sparkSession.conf
    if checkpoint_dir(df.sparkSession) is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for plans made after it
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Arrow-batched Python tasks unpickle functions from this package by
    reference, so the executors need the package on their path.  The package
    sources are zipped on the Spark driver and registered with ``addPyFile``,
    which Spark distributes to every executor; on clusters where the package
    is already installed this is harmless.
    """
    import tempfile
    import zipfile

    import conveyance

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(conveyance.__file__)
    base = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="conveyance-pkg-")
    archive = os.path.join(folder, "conveyance.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
