"""The top list that the dashboard reads: one list, replaced by newer ones.

Every replacement is a file of its own under the next version number, and the
greatest complete version is served.  Readers therefore see either the old
list or the new one, never a half-written file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_DDL = "window_end timestamp, top array<struct<entity: string, count: bigint>>, version bigint"


def _held(spark: SparkSession, path: str) -> DataFrame:
    try:
        stored = spark.read.schema(SNAPSHOT_DDL).parquet(path)
    except AnalysisException:  # nothing was stored yet
        return spark.createDataFrame([], SNAPSHOT_DDL)
    return stored.orderBy(F.desc("version")).limit(1)


def served_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The list now served (``window_end, top``); no row while there is none."""
    return _held(spark, path).select("window_end", "top")


def replace_snapshot(latest: DataFrame, path: str) -> bool:
    """Serve ``latest`` (``window_end, top``; at most one row) if its window end is strictly greater than the served one's.

    Among lists with equal ends the first one stored stays, so storing a list again changes nothing.
    """
    spark = latest.sparkSession
    new, held = latest.select("window_end").first(), _held(spark, path).select("window_end", "version").first()
    if new is None or (held and new["window_end"] <= held["window_end"]):
        return False
    version = held["version"] + 1 if held else 1
    latest.select("window_end", "top").coalesce(1).write.mode("append").parquet(f"{path}/version={version}")
    return True
