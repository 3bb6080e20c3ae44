"""The stored count table: ``count_key, entity, timestamp, frequency``.

Loaders either append (duplicates kept, every row under a new key) or
replace: every stored row with the same ``(entity, timestamp)`` as an update
is deleted and one row with the update's frequency is inserted.  Replacing
is an anti-join plus a union, so it is idempotent: loading the same updates
twice gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["entity", "timestamp"]


def new_keys(rows: DataFrame, existing: DataFrame, order: str) -> DataFrame:
    """Give ``rows`` fresh ``count_key`` values above every key in ``existing``.

    ``order`` is a unique, non-null integer column of ``rows`` (a message id);
    the key is the greatest existing key plus one plus the row's distance
    from the smallest ``order``, so keys are unique without a global sort.
    The two bounds are single aggregated scalars.
    """
    base = existing.agg(F.max("count_key")).first()[0] or 0
    low = rows.agg(F.min(order)).first()[0] or 0
    return rows.withColumn("count_key", F.lit(base + 1 - low) + F.col(order).cast("long"))


def latest_per_key(updates: DataFrame, order: str | None = "message_id") -> DataFrame:
    """One update per ``(entity, timestamp)``: the greatest ``order``, else the greatest frequency.

    With ``order`` the winning row's ``order`` value is kept as well.
    """
    if order is None:
        return updates.groupBy(*KEY).agg(F.max("frequency").alias("frequency"))
    return updates.groupBy(*KEY).agg(F.max_by("frequency", F.col(order)).alias("frequency"),
                                     F.max(order).alias(order))


def upsert_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """The table after replacing every stored row whose key an update has.

    ``updates`` must hold one row per key (see :func:`latest_per_key`).
    Stored rows of other keys stay, repeats included.
    """
    kept = existing.select(*KEY, "frequency").join(updates.select(*KEY), KEY, "left_anti")
    return kept.unionByName(updates.select(*KEY, "frequency"))


@dataclass
class UpsertReport:
    received: int
    deleted: int
    inserted: int


def upsert_report(existing: DataFrame, updates: DataFrame, received: int | None = None) -> UpsertReport:
    """Rows an upsert deletes and inserts (one aggregate each), and messages received (default: the updates)."""
    deleted = existing.join(updates.select(*KEY), KEY, "left_semi").count()
    inserted = updates.count()
    return UpsertReport(inserted if received is None else received, deleted, inserted)


def replace_partitions(rows: DataFrame, table: str, staging: str) -> None:
    """Write ``rows`` over those partitions of the catalog table ``table`` that they belong to.

    The rows may come from the table itself, so they are first written to the
    new folder ``staging``.
    """
    spark = rows.sparkSession
    rows.write.mode("errorifexists").parquet(staging)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.read.parquet(staging).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def replace_counts(spark: SparkSession, table: str, updates: DataFrame, staging: str,
                   order: str = "message_id", received: int | None = None) -> UpsertReport:
    """Replace stored rows of the catalog table ``table`` (partitioned by ``day``) in place.

    Only the days that ``updates`` touch are read (partition pruning) and
    rewritten: the merged rows of those days are staged in the new folder
    ``staging`` and then written over their partitions with dynamic
    partition overwrite, so every other day stays as it is.  ``updates``
    holds one row per key and a unique integer ``order`` column for keys.
    """
    day = F.to_date("timestamp")
    days = [r[0] for r in updates.select(day).distinct().collect()]  # one row per calendar day
    stored = spark.table(table)
    touched = stored.where(F.col("day").isin(days)) if days else stored.where(F.lit(False))
    report = upsert_report(touched, updates, received)
    kept = touched.join(updates.select(*KEY), KEY, "left_anti")
    inserted = new_keys(updates, stored, order).withColumn("day", day)
    merged = kept.select("count_key", *KEY, "frequency", "day").unionByName(
        inserted.select("count_key", *KEY, "frequency", "day"))
    replace_partitions(merged, table, staging)
    return report


def compact_counts(spark: SparkSession, table: str, staging: str) -> int:
    """Keep one row per entity and window end in the count table: the greatest frequency, with its smallest key.

    Only days that hold repeated rows are rewritten, through the new folder
    ``staging``.  Returns the rows removed.
    """
    per_day = spark.table(table).groupBy("day", *KEY).agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = {r["day"]: r["extra"] for r in per_day.groupBy("day").agg(F.sum(F.col("copies") - 1).alias("extra")).collect()}
    if repeated:
        best = F.min(F.struct(-F.col("frequency"), "count_key", "frequency")).alias("best")
        rows = spark.table(table).where(F.col("day").isin(list(repeated))).groupBy("day", *KEY).agg(best)
        replace_partitions(rows.select("best.count_key", *KEY, "best.frequency", "day"), table, staging)
    return sum(repeated.values())


def create_count_table(spark: SparkSession, table: str) -> DataFrame:
    """Create the count table ``table`` (partitioned by ``day``) unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (count_key BIGINT, entity STRING, timestamp TIMESTAMP, "
              f"frequency BIGINT, day DATE) USING parquet PARTITIONED BY (day)")
    return spark.table(table)
