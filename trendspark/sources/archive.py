"""The post archive: a seven-column table of raw posts.

``id, created_at, author_name, is_reply, is_retweet, text, json``.  Replays
read a time range of it and take only the raw ``json``; the time range is
pushed down to the Parquet scan (row-group statistics, and date partitions
when the table is partitioned by ``created_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.posts import parse_post, millis_to_time
from ..schemas import ARCHIVE_DDL, ARCHIVE_SCHEMA
from ..session import materialize
from .store import replace_partitions


def scan_archive(archive: DataFrame, start, stop) -> DataFrame:
    """Rows with ``start < created_at < stop`` (both exclusive) as ``json`` and ``event_time``.

    ``event_time`` is read from the post's own ``timestamp_ms`` (null when it
    has none); repeated rows stay.
    """
    rows = created_between(archive, start, stop)
    return rows.select("json", millis_to_time(parse_post(F.col("json"))["timestamp_ms"]).alias("event_time"))


def create_archive(spark: SparkSession, table: str, force: bool = False) -> DataFrame:
    """Create the archive table ``table`` in the catalog unless it exists.

    An existing table (or view) is left alone; with ``force`` it is dropped
    and recreated empty.  Returns the table.
    """
    if spark.catalog.tableExists(table):
        if not force:
            return spark.table(table)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ARCHIVE_DDL}, created_date DATE) USING parquet PARTITIONED BY (created_date)")
    return spark.table(table)


def created_between(archive: DataFrame, start, stop) -> DataFrame:
    """Archive rows with ``start < created_at < stop``; of a partitioned archive only those dates are read."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(stop).cast("timestamp")
    rows = archive.where((F.col("created_at") > lo) & (F.col("created_at") < hi))
    if "created_date" in archive.columns:
        rows = rows.where(F.col("created_date").between(F.to_date(lo), F.to_date(hi)))
    return rows


def new_posts(rows: DataFrame, archive: DataFrame, order: list[str]) -> DataFrame:
    """One row per post id of ``rows`` that the archive does not hold yet.

    Among several rows of one id the first by ``order`` wins.  The choice is a
    ``min_by`` aggregate, combined map-side, so one id redelivered a million
    times costs no more than a few.  Archive ids are matched with a semi-join
    restricted to the incoming ids; adaptive execution broadcasts the
    incoming side when its measured size allows.  Post ids rise with time,
    so the archive is first cut to the incoming id range (two scalars), which
    Parquet row-group statistics turn into skipped files on a time-ordered
    archive; the cut is exact.
    """
    cols = [c for c in ARCHIVE_SCHEMA.fieldNames()]
    first = materialize(rows.groupBy("id")
                            .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
                            .select("_r.*"))  # the incoming posts are parsed once for bounds and check
    lo, hi = first.agg(F.min("id"), F.max("id")).first()
    if lo is None:
        return first
    candidates = archive.where(F.col("id").between(lo, hi)).select("id")
    seen = candidates.join(first.select("id"), "id", "left_semi")
    return first.join(seen, "id", "left_anti").select(*cols)


def append_archive(rows: DataFrame, table: str) -> None:
    """Append archive rows to the catalog table ``table``, under their date where it is partitioned."""
    dated = rows.withColumn("created_date", F.to_date("created_at"))
    dated.select(rows.sparkSession.table(table).columns).write.mode("append").insertInto(table)


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """One row per post id; copies of an id are equal, so any may stay.

    ``dropDuplicates`` is an aggregate with map-side combining, so an id with
    a huge number of copies is reduced before the shuffle.
    """
    return archive.dropDuplicates(["id"])


def compact_archive(spark: SparkSession, table: str, staging: str) -> int:
    """Keep one row per post id in the archive table, and return the rows removed.

    Copies of a post share its date, so only dates that hold copies are
    rewritten, through the new folder ``staging``.
    """
    archive = spark.table(table)
    copies = archive.groupBy("created_date", "id").agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = {r["created_date"]: r["extra"]
                for r in copies.groupBy("created_date").agg(F.sum(F.col("copies") - 1).alias("extra")).collect()}
    if repeated:
        replace_partitions(dedupe_archive(archive.where(F.col("created_date").isin(list(repeated)))), table, staging)
    return sum(repeated.values())
