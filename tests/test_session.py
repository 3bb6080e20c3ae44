"""Stored intermediates and the disk that they take."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from trendspark.session import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark) -> set[Path]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {p for folder in folders for p in Path(folder.getPath()).glob("*/shuffle_*")}


def test_stored_rows_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counted = spark.range(1_000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = materialize(counted)
    ends = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert sorted(stored.collect()) == sorted(counted.collect())
    assert shuffle_files(spark) - before  # an action on the caller's own frame keeps its files, as ever
