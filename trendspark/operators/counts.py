"""Counting entity occurrences: all-time, tumbling and sliding windows.

Windows are epoch-aligned and half-open; a window is labelled by its end ``e``
and holds times ``e - size <= t < e``.  Only windows with a count of at least
one produce a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _check(size: int, slide: int) -> None:
    if size <= 0 or slide <= 0:
        raise ValueError("window size and slide must be positive")
    if slide > size:
        raise ValueError("slide must not exceed the window size")


def count_entities(entities: DataFrame, entity: str = "entity") -> DataFrame:
    """Occurrences per entity over all input (``entity``, ``count``)."""
    return entities.groupBy(entity).agg(F.count(F.lit(1)).alias("count"))


def slot_end_ms(t: Column, slide_ms: int) -> Column:
    """End, in epoch milliseconds, of the ``slide_ms`` grid slot holding ``t``."""
    ms = F.unix_millis(t)
    return ms - F.pmod(ms, F.lit(slide_ms)) + F.lit(slide_ms)


def window_column(t: Column, size: int, slide: int | None = None) -> Column:
    """Spark's time window struct for ``size`` seconds sliding by ``slide``."""
    if slide is None or slide == size:
        return F.window(t, f"{size} seconds")
    return F.window(t, f"{size} seconds", f"{slide} seconds")


def sliding_counts(entities: DataFrame, size: int = 600, slide: int = 10, time: str = "event_time",
                   entity: str = "entity", method: str = "slots") -> DataFrame:
    """Count per entity per sliding window: ``window_end``, ``entity``, ``count``.

    ``method='slots'`` (for bounded input) first counts per ``slide`` slot,
    map-side combined, then spreads each slot count over the ``size/slide``
    windows containing the slot and sums.  A hot entity therefore fans out
    once per slot instead of once per occurrence.  ``method='window'`` uses
    ``F.window`` directly, which is what streaming queries need, because a late
    event must still count in its windows that are open.
    """
    _check(size, slide)
    if method == "window" or size % slide:
        w = window_column(F.col(time), size, slide)
        return (entities.groupBy(w.alias("w"), F.col(entity).alias("entity"))
                        .agg(F.count(F.lit(1)).alias("count"))
                        .select(F.col("w.end").alias("window_end"), "entity", "count"))
    n = size // slide
    slide_ms = slide * 1000
    slots = (entities.where(F.col(time).isNotNull())
                     .groupBy(slot_end_ms(F.col(time), slide_ms).alias("slot"), F.col(entity).alias("entity"))
                     .agg(F.count(F.lit(1)).alias("n")))
    spread = slots.select(
        F.explode(F.sequence(F.col("slot"), F.col("slot") + F.lit((n - 1) * slide_ms), F.lit(slide_ms)))
         .alias("end_ms"), "entity", "n")
    return (spread.groupBy("end_ms", "entity").agg(F.sum("n").alias("count"))
                  .select(F.timestamp_millis("end_ms").alias("window_end"), "entity", "count"))


def tumbling_counts(entities: DataFrame, size: int = 10, time: str = "event_time",
                    entity: str = "entity") -> DataFrame:
    """Count per entity per fixed window: ``window_end``, ``entity``, ``count``."""
    _check(size, size)
    return (entities.where(F.col(time).isNotNull())
                    .groupBy(F.timestamp_millis(slot_end_ms(F.col(time), size * 1000)).alias("window_end"),
                             F.col(entity).alias("entity"))
                    .agg(F.count(F.lit(1)).alias("count")))


def total_counts(marked: DataFrame, time: str = "event_time", entity: str = "entity") -> DataFrame:
    """All-time count and latest event time per entity of a marked occurrence frame.

    ``marked`` comes from :func:`trendspark.functions.entities.with_post_marker`,
    so the ``total_tweets`` row counts every post once.  ``as_of`` is the
    greatest event time among the rows counted for the entity.
    """
    return marked.groupBy(F.col(entity).alias("entity")).agg(
        F.count(F.lit(1)).alias("count"), F.max(time).alias("as_of"))


def windows_from(counts: DataFrame, cutoff, column: str = "window_end") -> DataFrame:
    """Windows ending at or after ``cutoff`` (inclusive)."""
    return counts.where(F.col(column) >= F.lit(cutoff).cast("timestamp"))


def complete_windows(counts: DataFrame, start, stop, size: int = 600, column: str = "window_end") -> DataFrame:
    """Windows lying wholly inside ``(start, stop]``: ``end - size > start`` and ``end <= stop``."""
    end = F.col(column)
    return counts.where((end - F.expr(f"INTERVAL {size} SECONDS") > F.lit(start).cast("timestamp"))
                        & (end <= F.lit(stop).cast("timestamp")))
