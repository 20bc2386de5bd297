"""Session settings and the shared working folder.

The operators never collect data; what they need from the session is adaptive
execution (so hot keys such as the laboratory-import placeholder visit are split
at run time) and a shared folder for written tables and checkpoints.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the study's joins and aggregations rely on. They are applied only
# where the session has no value of its own.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-subject aggregation follows most skewed joins; let the split happen
    # even when it costs one more (pre-aggregated) exchange.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Removes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        **RUNTIME_DEFAULTS,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    tune(spark)
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_DEFAULTS` where the session leaves them unset."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the SQL warehouse (the
    cluster's table location) is registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return it read from there.

    Used where one result feeds two branches of a plan (rows and their whole-table
    statistics), which Spark would otherwise compute twice; it also cuts the lineage,
    so a lost executor costs a re-read rather than a recomputation. Nothing reads the shuffle
    files of ``df`` after that, so they are removed at once and long jobs do not fill the disks.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a plan of its own, so that ``df`` keeps its files
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder, for tables a job writes."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, *parts]) if parts else base


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job, inside the shared folder."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)
