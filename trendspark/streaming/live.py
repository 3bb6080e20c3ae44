"""The live trend job on a stream of posts.

One input fans out to three outputs: sliding-window counts emitted once when
the watermark passes a window's end (append mode), the top list of each
closed window, and running totals re-emitted for changed entities on a fixed
processing-time trigger (update mode).  Counts and top lists share one query
whose micro-batches are written by ``foreachBatch``; a closed window arrives
whole in one micro-batch, so its top list can be ranked there.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ..functions.entities import extract_entities, with_post_marker
from ..functions.formats import format_counts, format_top
from ..functions.posts import millis_to_time, post_if_valid
from ..functions.messages import attribute_time, decode_payload
from ..functions.terms import TermList
from ..operators.counts import total_counts, window_column
from ..operators.filters import filter_entities
from ..operators.ranking import top_entities
from ..sources.sinks import write_console


def feed_posts(records: DataFrame) -> DataFrame:
    """Posts of a broker record stream, event time from the payload (each record parsed once)."""
    parsed = records.select("*", F.explode(post_if_valid(F.col("value"))).alias("post"))
    return (parsed.withColumn("id", F.col("post.id"))
                  .withColumn("event_time", millis_to_time(F.col("post.timestamp_ms"))))


def message_posts(messages: DataFrame, dedupe: bool = True, dedupe_within: str | None = None) -> DataFrame:
    """Posts of a queue message stream, event time from the ``timestamp_ms`` attribute.

    Redelivered messages are dropped by ``message_id``.  By default the state
    holds every id seen (use the RocksDB state store for long runs).  With
    ``dedupe_within`` (for example ``"1 hour"``) ids are kept only that long
    after their publish time, bounding the state; a redelivery later than
    that counts again, and the query's watermark becomes the smaller of the
    publish-time and event-time watermarks.
    """
    if dedupe and dedupe_within:
        messages = (messages.withWatermark("publish_time", dedupe_within)
                            .dropDuplicatesWithinWatermark(["message_id"]))
    elif dedupe:
        messages = messages.dropDuplicates(["message_id"])
    decoded = (messages.withColumn("payload", decode_payload(F.col("data")))
                       .withColumn("event_time", attribute_time(F.col("attributes")))
                       .where(F.col("event_time").isNotNull()))
    posts = decoded.select("*", F.explode(post_if_valid(F.col("payload"))).alias("post"))
    return posts.withColumn("id", F.col("post.id"))


def stream_counts(posts: DataFrame, size: int, slide: int | None = None, delay: str = "0 seconds") -> DataFrame:
    """Windowed entity counts of a post stream, each window emitted once when the watermark passes its end.

    The watermark follows all posts, those without entities too.
    Allowed lateness is zero: an event older than the watermark still counts
    in its windows that are open and is dropped from the closed ones.  Spark
    judges late rows against the watermark of the previous micro-batch (and
    evicts with the current one), so a row is late relative to the greatest
    event time of the batches before the previous one.
    """
    entities = extract_entities(posts.withWatermark("event_time", delay), True, keep=("event_time",))
    w = window_column(F.col("event_time"), size, slide)
    return (entities.groupBy(w.alias("w"), "entity").agg(F.count(F.lit(1)).alias("count"))
                    .select(F.col("w.end").alias("window_end"), "entity", "count"))


def stream_totals(posts: DataFrame) -> DataFrame:
    """Running count and latest event time per entity, plus the ``total_tweets`` post counter.

    No watermark: every key's state lives for the life of the query, as the
    totals never close.  Run in update mode so only changed keys are emitted.
    """
    return total_counts(with_post_marker(posts, keep=("event_time",)))


def _top_writer(deny: TermList, k: int, counts_path: str, tops_path: str, checkpoint: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        write_epoch_lines(batch.select(format_counts(batch).alias("line")), counts_path, checkpoint, epoch_id)
        tops = top_entities(filter_entities(batch, deny), k)
        write_epoch_lines(format_top(tops).select("line"), tops_path, checkpoint, epoch_id)
        batch.unpersist()
    return write


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint: the same after a restart, new with a new checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def epoch_committed(spark: SparkSession, folder: str) -> bool:
    """True when a complete write (its ``_SUCCESS`` marker) exists in ``folder``."""
    try:
        spark.read.text(f"{folder}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def write_epoch_lines(lines: DataFrame, path: str, checkpoint: str, epoch_id: int) -> None:
    """Write the ``line`` rows of one micro-batch to a folder of its own under ``path``, once.

    The folder is named by the stream's id and the epoch, because epochs start
    at 0 again with a new checkpoint.  An epoch whose write completed before a
    restart is skipped.  A write cut short leaves no visible files (the commit
    protocol publishes them at job commit), so it is simply written again.
    """
    spark = lines.sparkSession
    target = f"{path}/stream={stream_id(spark, checkpoint)}/epoch={epoch_id}"
    if epoch_committed(spark, target):
        return
    lines.select("line").write.mode("append").text(target)


def run_live(posts: DataFrame, counts_path: str, tops_path: str, totals_path: str, checkpoint: str,
             deny: TermList, size: int = 600, slide: int = 10, delay: str = "0 seconds", k: int = 10,
             trigger: dict | None = None, totals_trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the live job: counts and top lines in one query, totals lines in another.

    ``posts`` is a stream with ``post`` and ``event_time``; each output goes
    to its own folder (one per topic).  ``trigger`` and ``totals_trigger``
    are keyword arguments of ``DataStreamWriter.trigger``; totals default to
    a 60-second processing-time trigger.  Both queries resume from their
    checkpoints; the line writers skip epochs already written, so a restart
    does not publish twice.
    """
    counts = stream_counts(posts, size, slide, delay)
    writer = counts.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/counts")
    if trigger:
        writer = writer.trigger(**trigger)
    q1 = writer.foreachBatch(_top_writer(deny, k, counts_path, tops_path, f"{checkpoint}/counts")).start()
    totals = stream_totals(posts)
    lines = totals.select(format_counts(totals, "as_of").alias("line"))

    def write_totals(batch: DataFrame, epoch_id: int) -> None:
        write_epoch_lines(batch, totals_path, f"{checkpoint}/totals", epoch_id)

    q2 = (lines.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/totals")
               .trigger(**(totals_trigger or {"processingTime": "60 seconds"})).foreachBatch(write_totals).start())
    return q1, q2


class LateRows(StreamingQueryListener):
    """Counts the window-entity rows that streams drop as later than the watermark, over their whole run.

    Add it with ``spark.streams.addListener`` before the queries start;
    ``dropped`` has the number by query id.  The figure counts aggregated rows
    (window and entity), not posts.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.dropped[str(progress.id)] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def run_broker_counts(records: DataFrame, checkpoint: str, size: int = 10, slide: int | None = None,
                      delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Windowed counts of a broker record stream, logged to the console as ``entity,count`` lines.

    Event time comes from the payload; windows are tumbling unless ``slide``
    is given.  Start the source at the earliest offsets to count the whole feed.
    """
    counts = stream_counts(feed_posts(records), size, slide, delay)
    lines = counts.select(format_counts(counts, None).alias("line"))
    return write_console(lines, checkpoint, trigger=trigger)
