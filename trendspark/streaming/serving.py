"""The serving loader: published count and top lines kept up to date in what the dashboard reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.loads import audit_loads, count_updates, with_loads
from ..operators.ranking import latest_top
from ..functions.formats import parse_top_lines
from ..session import materialize
from ..sources.snapshots import replace_snapshot, served_snapshot
from ..sources.store import KEY, replace_counts
from .live import epoch_committed


def apply_loads(spark: SparkSession, loads: DataFrame, table: str, snapshot: str, staging: str) -> None:
    """Replace the stored counts and the snapshot by what some whole loads say; doing it again changes nothing."""
    last = F.max_by(F.struct("frequency", "message_id"), F.struct("load_start", "message_id")).alias("last")
    updates = materialize(count_updates(loads).groupBy(*KEY).agg(last).select(*KEY, "last.*"))
    if not updates.isEmpty():
        replace_counts(spark, table, updates, f"{staging}/{uuid.uuid4().hex}")
        spark.catalog.refreshTable(table)
    tops = parse_top_lines(loads.where("topic = 'tops'"), keep=("message_id", "load_start"))
    order = tops.withColumn("order", F.struct("load_start", "message_id"))
    best = order.groupBy("window_end").agg(F.min_by("top", "order").alias("top")).withColumn("message_id", F.lit(0))
    replace_snapshot(latest_top(best), snapshot)


def run_serving_loader(lines: DataFrame, table: str, snapshot: str, audit: str, staging: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Continuously load published lines into the count table ``table`` and the snapshot, with an audit row per load.

    ``lines`` is a stream in publish order.  A load is complete, and applied,
    once a line of a later slot arrives; until then its lines wait beside the
    checkpoint.  The audit of a micro-batch is written to a folder of its own
    under ``audit`` before the table changes, so a batch that runs again after
    a stop keeps its audit and replaces the same rows by the same rows.
    """
    caller = lines.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        waiting, rest = f"{checkpoint}/waiting/{epoch_id - 1}", f"{checkpoint}/waiting/{epoch_id}"
        arrived = with_loads(batch)
        if epoch_committed(spark, waiting):
            arrived = arrived.unionByName(spark.read.schema(arrived.schema).parquet(waiting))
        arrived = materialize(arrived)
        latest = arrived.agg(F.max("load_start")).first()[0]
        if not epoch_committed(spark, rest):
            arrived.where(F.col("load_start") == F.lit(latest)).write.mode("append").parquet(rest)
        loads = arrived.where(F.col("load_start") < F.lit(latest))
        if latest is None or loads.isEmpty():
            return
        report = f"{audit}/batch={epoch_id}"
        if not epoch_committed(spark, report):
            audit_loads(loads, spark.table(table), served_snapshot(spark, snapshot)).write.mode("append").parquet(report)
        apply_loads(spark, loads, table, snapshot, staging)
        caller.catalog.refreshTable(table)

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(**trigger) if trigger else w).start()
