"""Arrival-order watermarks for replaying a feed exactly.

A stream's watermark before a record is the greatest event time among the
records that arrived before it.  An occurrence counts only in windows ending
after that watermark.  Replaying a stored feed, this is a running maximum
over arrival order, excluding the row itself.

A running maximum over one global order would put every row in one task, so
it is computed as a distributed scan over blocks of arrival time: each block
reports its maximum, the blocks get a prefix maximum in two levels, and each
row combines the prefix of the blocks before it with the running maximum
inside its block.  A row's block follows from its own arrival time, and the
number of blocks grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.counts import slot_end_ms
from ..session import materialize


#: Blocks whose prefix maxima are worked out together.
BLOCKS_TOGETHER = 4096


def prior_max(df: DataFrame, value: str, order: list[str], out: str = "watermark", block: float = 1.0) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows strictly before each row in ``order``.

    ``order`` must be a unique key of ``df`` whose first column is a time or a
    number; ``block`` is the length of a block in seconds, or in that number.
    The first row gets null.  ``df`` is stored once (in
    ``spark.checkpoint.dir``), as block maxima and scan both read it.  Pass
    only the columns needed downstream.  The blocks grow with the feed, so
    their prefixes are joined by sorting, never gathered on the driver.
    """
    first = F.coalesce(F.col(order[0]).cast("double"), F.lit(-1e15))  # nulls come first
    rows = materialize(df.withColumn("_blk", F.floor(first / block)))
    maxima = (rows.groupBy("_blk").agg(F.max(value).alias("_max"))
                  .withColumn("_far", F.floor(F.col("_blk") / BLOCKS_TOGETHER)))
    up_to = (Window.unboundedPreceding, -1)
    far = maxima.groupBy("_far").agg(F.max("_max").alias("_far_max"))  # about 20 rows a day of feed
    far = far.select("_far", F.max("_far_max").over(Window.orderBy("_far").rowsBetween(*up_to)).alias("_far_prefix"))
    near = F.max("_max").over(Window.partitionBy("_far").orderBy("_blk").rowsBetween(*up_to))
    prefix = (maxima.withColumn("_near_prefix", near).join(far, "_far")
                    .select("_blk", F.greatest("_near_prefix", "_far_prefix").alias("_prefix")))
    inside = Window.partitionBy("_blk").orderBy(*order).rowsBetween(*up_to)
    return (rows.withColumn("_inner", F.max(value).over(inside)).join(prefix.hint("merge"), "_blk")
                .withColumn(out, F.greatest("_prefix", "_inner")).drop("_blk", "_prefix", "_inner"))


def dropped_windows(event_time: str, watermark: str | Column, size: int, slide: int) -> Column:
    """How many windows of ``event_time`` end at or before ``watermark``."""
    slide_ms, n = slide * 1000, size // slide
    first = slot_end_ms(F.col(event_time), slide_ms)
    wm = F.unix_millis(watermark)
    closed = F.when(wm.isNull() | (wm < first), F.lit(0)).otherwise(
        F.least(F.lit(n), F.floor((wm - first) / F.lit(slide_ms)).cast("int") + 1))
    return closed.cast("int")


def late_windowed_counts(entities: DataFrame, size: int, slide: int, time: str = "event_time",
                         watermark: str = "watermark") -> DataFrame:
    """Window counts where each occurrence counts only in windows ending after its watermark.

    ``entities`` carries ``entity``, ``time`` and ``watermark`` per occurrence.
    Occurrences of an event-time slot that lose equally many windows are
    counted together before they fan out to the windows left.
    """
    slide_ms, n = slide * 1000, size // slide
    slots = (entities.groupBy(slot_end_ms(F.col(time), slide_ms).alias("_slot"),
                              dropped_windows(time, watermark, size, slide).alias("_lost"), "entity")
                     .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_lost") < n))
    ends = F.sequence(F.col("_slot") + F.col("_lost") * F.lit(slide_ms), F.col("_slot") + F.lit((n - 1) * slide_ms),
                      F.lit(slide_ms))
    spread = slots.select(F.explode(ends).alias("_end"), "entity", "_n")
    return (spread.groupBy("_end", "entity").agg(F.sum("_n").alias("count"))
                  .select(F.timestamp_millis("_end").alias("window_end"), "entity", "count"))
