"""Top lists: the k largest counts per window and the latest list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import TOP_LIST
from ..session import materialize
from .counts import sliding_counts


def top_entities(counts: DataFrame, k: int = 10, group: str = "window_end", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` largest counts per window, as ``group, rank, entity, count`` and the ``keep`` columns.

    Ties go to the entity that sorts first by code point.  Spark plans this as
    a per-partition group limit before the shuffle, so each window ships at
    most ``k`` rows per map task.
    """
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("entity").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select(group, F.col("rank").cast("int").alias("rank"), "entity", "count", *keep))


def pack_top(top_rows: DataFrame, group: str = "window_end") -> DataFrame:
    """Long-form ranked rows to one ``top`` array (entity, count) per window."""
    return (top_rows.groupBy(group)
                    .agg(F.sort_array(F.collect_list(F.struct("rank", "entity", "count"))).alias("_t"))
                    .select(group, F.transform("_t", lambda p: F.struct(p["entity"].alias("entity"),
                                                                       p["count"].alias("count")))
                                    .cast(TOP_LIST).alias("top")))


def latest_top(tops: DataFrame, order: str = "message_id") -> DataFrame:
    """The list with the greatest ``window_end``; among equal ends the first by ``order``.

    One global aggregate (partial per task, then one tiny merge); no row when
    ``tops`` is empty.
    """
    key = F.struct(F.col("window_end"), (-F.col(order)).alias("_first"))
    best = tops.agg(F.max_by(F.struct("window_end", "top"), key).alias("_s"))
    return best.where(F.col("_s").isNotNull()).select("_s.window_end", "_s.top")


def top_names(snapshot: DataFrame, n: int | None = None) -> DataFrame:
    """Names of a snapshot in rank order: ``rank``, ``entity``, ``snapshot_time``."""
    top = F.col("top") if n is None else F.slice("top", 1, n)
    return (snapshot.select(F.col("window_end").alias("snapshot_time"), F.posexplode(top).alias("_p", "_e"))
                    .select((F.col("_p") + 1).cast("int").alias("rank"), F.col("_e.entity").alias("entity"),
                            "snapshot_time"))


def pushed_places(occurrences: DataFrame, size: int, slide: int, k: int) -> DataFrame:
    """Places in the top ``k`` of a window whose entity has fewer authors than ``k`` others.

    ``occurrences`` has ``event_time``, ``entity`` and ``author``.  Each place
    comes with its number of authors and the author who used it most (ties:
    the first by code point).  Counts are per author first, so an account that
    repeats itself is reduced before the shuffle.  The windows grow with the
    input, so their bars are joined by sorting, never gathered on the driver.
    """
    pairs = occurrences.select("event_time", F.struct("entity", "author").alias("pair"))
    used = sliding_counts(pairs, size, slide, entity="pair").select("window_end", "entity.entity", "entity.author", "count")
    stats = materialize(used.groupBy("window_end", "entity").agg(
        F.sum("count").alias("count"), F.count("*").alias("authors"),
        F.min(F.struct((-F.col("count")).alias("n"), "author")).alias("most")))
    order = Window.partitionBy("window_end").orderBy(F.col("authors").desc())
    bars = (stats.select("window_end", "authors").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= k).groupBy("window_end").agg(F.count("*").alias("wide"), F.min("authors").alias("bar")))
    places = top_entities(stats, k, keep=("authors", "most")).join(bars.hint("merge"), "window_end")
    return places.where((F.col("wide") == k) & (F.col("authors") < F.col("bar"))).select(
        "window_end", "rank", "entity", "count", "authors", F.col("most.author").alias("top_author"),
        (-F.col("most.n")).alias("top_count"))
