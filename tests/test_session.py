"""Materialised tables keep their rows and leave no shuffle files behind."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from cohortlens.session import SHUFFLE_CLEANUP, materialize


def _shuffle_files(spark) -> set[str]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for folder in manager.localDirsString() for _, _, files in os.walk(folder) for name in files
            if name.startswith("shuffle_")}


def test_shuffle_files_go_once_rows_are_written(spark):
    before = _shuffle_files(spark)
    counted = spark.range(10_000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n"))
    kept = materialize(counted)
    for _ in range(50):
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert kept.agg(F.sum("n")).first()[0] == 10_000
    assert counted.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
