"""Loads of published result lines: what each one changes in the count table and in the top snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formats import parse_count_lines, parse_top_lines
from ..session import materialize
from ..sources.store import KEY

LOAD_SECONDS = 10


def with_loads(lines: DataFrame, seconds: int = LOAD_SECONDS) -> DataFrame:
    """Count and top lines with ``load_start``: the start of the slot of ``seconds`` in which they were published."""
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("publish_time") / seconds) * seconds)
    return lines.where(F.col("topic").isin("counts", "tops")).withColumn("load_start", slot)


def count_updates(loads: DataFrame) -> DataFrame:
    """Parsed count lines, the last one per load and key: ``load_start, entity, timestamp, frequency, message_id``."""
    parsed = parse_count_lines(loads.where("topic = 'counts'"), keep=("message_id", "load_start"))
    return parsed.groupBy("load_start", *KEY).agg(
        F.max_by("frequency", "message_id").alias("frequency"), F.max("message_id").alias("message_id"))


def _lists(loads: DataFrame, held: DataFrame | None) -> DataFrame:
    """The top list that each load would leave if none was held: greatest window end, first arrival on ties.

    Lists compare by window end, then by the time of their load, earlier ones being greater.
    """
    parsed = parse_top_lines(loads.where("topic = 'tops'"), keep=("message_id", "load_start"))
    best = parsed.groupBy("load_start").agg(
        F.max_by(F.struct("window_end", "top"), F.struct("window_end", -F.col("message_id"))).alias("list"))
    if held is not None:
        best = best.unionByName(held.select(F.timestamp_seconds(F.lit(0)).alias("load_start"), F.struct("window_end", "top").alias("list")))
    return best.select("load_start", F.struct(
        F.col("list.window_end").alias("end"), (-F.unix_seconds("load_start")).alias("first"), F.col("list.top").alias("top")).alias("own"))


def audit_loads(loads: DataFrame, stored: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """One row per load: lines received, table rows deleted and inserted, whether all went in, and the snapshot held.

    Loads apply in time order, and each replaces what the table then holds:
    rows of ``stored`` are deleted by the first load that has their entity and
    window end, and one row by every later one.  A top list replaces the held
    one only if its window end is strictly greater; ``held`` (``window_end,
    top``; at most one row) is the list before the first load.

    The greatest list so far is found within each day and then raised by those
    of the days before, so no task sorts all loads.
    """
    updates = materialize(count_updates(loads).select("load_start", *KEY))
    first = updates.groupBy(*KEY).agg(F.min("load_start").alias("load_start"))
    old = stored.select(*KEY).join(first, KEY).groupBy("load_start").agg(F.count("*").alias("old"))
    fresh = first.groupBy("load_start").agg(F.count("*").alias("fresh"))
    inserted = updates.groupBy("load_start").agg(F.count("*").alias("inserted"))
    rows = loads.groupBy("load_start").agg(F.count_if(F.col("topic") == "counts").alias("received"))
    for part in (inserted, fresh, old):
        rows = rows.join(part, "load_start", "left")
    rows = materialize(rows.fillna(0).join(_lists(loads, held), "load_start", "full").withColumn("day", F.to_date("load_start")))

    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = rows.groupBy("day").agg(F.max("own").alias("own")).select("day", F.max("own").over(before).alias("earlier"))
    so_far = F.max("own").over(Window.partitionBy("day").orderBy("load_start"))
    return (rows.withColumn("so_far", so_far).join(days, "day").withColumn("now", F.greatest("so_far", "earlier"))
            .where(F.col("received").isNotNull())
            .select("load_start", "received", (F.col("inserted") - F.col("fresh") + F.col("old")).alias("deleted"), "inserted",
                    (F.col("received") == F.col("inserted")).alias("ok"), F.col("now.end").alias("snapshot_end"), "now.top"))
