"""Stored tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import prepare


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder`` (``<folder>/<name>.parquet``)."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
