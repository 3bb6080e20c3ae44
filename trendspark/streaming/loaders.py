"""Streaming loaders: the archiver and the count-table appender.

Both write each micro-batch with ``foreachBatch`` and stay correct after a
restart: the archiver anti-joins against the archive it writes to, and the
count appender gives a batch the same keys again and skips rows whose keys are
stored.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.entities import entity_array, extract_entities
from ..functions.formats import format_counts, parse_count_lines
from ..functions.messages import decode_payload, encode_payload, time_attributes
from ..functions.posts import archive_row, millis_to_time, post_if_valid
from ..functions.terms import TermList
from ..operators.filters import filter_tracked
from ..sources.archive import append_archive, new_posts
from ..sources.sinks import publish_records
from ..sources.store import latest_per_key, replace_counts
from .live import epoch_committed, feed_posts, stream_id
from .state import stream_early_counts

log = logging.getLogger(__name__)

ORDER = ["arrival_time", "stream_partition", "stream_offset"]


def _append(spark: SparkSession, batch: DataFrame, rows: DataFrame, table: str) -> None:
    """Append to a catalog table from a micro-batch and refresh its cached listing.

    A streaming query runs its batches in its own session; refreshing the
    table there and in the caller's session lets the next batch's duplicate
    check, and the caller's readers, see the appended files.
    """
    append_archive(rows, table)
    batch.sparkSession.catalog.refreshTable(table)
    spark.catalog.refreshTable(table)


def archive_batch(spark: SparkSession, batch: DataFrame, table: str, track: TermList) -> tuple[int, int]:
    """Append the tracked, not yet archived posts of one batch of records; returns (received, inserted)."""
    posts = feed_posts(batch).withColumn("_ents", entity_array(F.col("post"), True))
    tracked = filter_tracked(posts, "_ents", track)
    rows = tracked.select(*ORDER, *archive_row(F.col("post"), F.col("event_time"), F.col("value")))
    fresh = new_posts(rows, batch.sparkSession.table(table), ORDER)
    inserted = fresh.count()
    _append(spark, batch, fresh, table)
    return batch.count(), inserted


def run_archiver(records: DataFrame, table: str, track: TermList, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Continuously archive tracked posts of a record stream into the catalog table ``table``."""
    spark = records.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        received, inserted = archive_batch(spark, batch, table, track)
        log.info("archive batch %d: received %d, inserted %d", epoch_id, received, inserted)

    w = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


#: Keys set aside for one appending stream at a time.
KEY_RANGE = 1 << 32


def _noted(spark: SparkSession, folder: str) -> int | None:
    """The number noted in a folder, None if its write did not complete."""
    return int(spark.read.text(folder).first()[0]) if epoch_committed(spark, folder) else None


def _stored_keys(spark: SparkSession, table_path: str, first: int, stop: int) -> DataFrame:
    """Keys from ``first`` up to ``stop`` that the count table at ``table_path`` holds; none while it has no files."""
    try:
        keys = spark.read.parquet(table_path).select("count_key")
    except AnalysisException:
        return spark.createDataFrame([], "count_key long")
    return keys.where((F.col("count_key") >= first) & (F.col("count_key") < stop))


def _free_range(spark: SparkSession, table_path: str, stream: str) -> int:
    """First key of a range for the stream of this id, which no stored row uses."""
    for attempt in range(1_000):
        number = int.from_bytes(hashlib.blake2b(f"{stream} {attempt}".encode(), digest_size=8).digest(), "big")
        first = (1 + number % ((1 << 30) - 1)) * KEY_RANGE
        if _stored_keys(spark, table_path, first, first + KEY_RANGE).isEmpty():
            return first
    raise RuntimeError("found no free range of keys")


def run_count_appender(lines: DataFrame, table_path: str, checkpoint: str,
                       trigger: str = "10 seconds") -> StreamingQuery:
    """Append parsed count lines of a published-lines stream to the count table's files.

    Any number of loaders may append to one table.  Each stream takes keys
    from a range of its own, and notes beside its checkpoint which key follows
    each batch.  A batch that was cut short by a stop runs again with the same
    keys, and only rows whose keys are not stored yet are appended.  So no
    line is lost or repeated, whatever other loaders do.  Stored rows stay.
    """
    spark = lines.sparkSession
    running = False

    def write(batch: DataFrame, epoch_id: int) -> None:
        nonlocal running
        notes = f"{checkpoint}/next_keys"
        if _noted(spark, f"{notes}/{epoch_id}") is not None:
            return
        first = _noted(spark, f"{notes}/{epoch_id - 1}") if epoch_id else None
        if first is None:
            first = _noted(spark, f"{notes}/first")
        if first is None:
            first = _free_range(spark, table_path, stream_id(spark, checkpoint))
            _note(spark, first, f"{notes}/first")
        parsed = parse_count_lines(batch.where(F.col("topic") == "counts"))
        low, high = parsed.agg(F.min("message_id"), F.max("message_id")).first()
        stop = first if low is None else first + high - low + 1
        if low is not None:
            keyed = parsed.select((F.lit(first - low) + F.col("message_id")).alias("count_key"), "entity", "timestamp", "frequency")
            if not running:  # the batch may have been written, wholly or in part, before a stop
                keyed = keyed.join(_stored_keys(spark, table_path, first, stop), "count_key", "left_anti")
            keyed.write.mode("append").parquet(table_path)
        _note(spark, stop, f"{notes}/{epoch_id}")
        running = True

    return (lines.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=trigger)
                 .foreachBatch(write).start())


def _note(spark: SparkSession, number: int, folder: str) -> None:
    spark.range(1).select(F.lit(str(number)).alias("value")).coalesce(1).write.mode("append").text(folder)


def run_count_replacer(lines: DataFrame, table: str, staging: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Continuously replace the stored rows of each published count line in the catalog table ``table``.

    Only the days that a batch touches are rewritten, by way of a new folder
    under ``staging``.  Replacing is idempotent, so a batch that runs again
    after a stop leaves the same rows.  Messages received, rows deleted and
    rows inserted are logged per batch.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.where(F.col("topic") == "counts")
        updates = latest_per_key(parse_count_lines(counts), "message_id").persist()
        report = replace_counts(spark, table, updates, f"{staging}/{uuid.uuid4().hex}", received=counts.count())
        updates.unpersist()
        log.info("count batch %d: received %d, deleted %d, inserted %d", epoch_id, report.received, report.deleted,
                 report.inserted)

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(**trigger) if trigger else w).start()


def run_forwarder(records: DataFrame, track: TermList, topic: str, checkpoint: str, brokers: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """First stage of the broker job: pass the tracked posts of a raw feed on to a topic, values unchanged."""
    posts = feed_posts(records).withColumn("_ents", entity_array(F.col("post"), True))
    return publish_records(filter_tracked(posts, "_ents", track).select("arrival_time", "value"), topic, checkpoint, brokers, trigger)


def run_early_counts(records: DataFrame, topic: str, checkpoint: str, brokers: str | None = None, disorder: str = "10 seconds",
                     trigger: dict | None = None) -> StreamingQuery:
    """Second stage of the broker job: count a topic of posts with early firing and publish the count lines.

    ``disorder`` is by how much records may arrive out of the order of their
    arrival times; it delays firing but does not change any count.
    """
    timed = records.withWatermark("arrival_time", disorder)
    occurrences = extract_entities(feed_posts(timed), True, keep=("event_time", "arrival_time"))
    counts = stream_early_counts(occurrences)
    lines = counts.select(F.col("fired_at").alias("arrival_time"), format_counts(counts).alias("value"))
    return publish_records(lines, topic, checkpoint, brokers, trigger)


def run_ingest(records: DataFrame, track: TermList, target: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Ingest job: tracked posts of a record stream published as queue messages to ``target``.

    Each message carries the raw post as URL-safe base64 ``data`` and its
    event time as the ``timestamp_ms`` attribute.  The file sink is
    exactly-once with its checkpoint.
    """
    posts = feed_posts(records).withColumn("_ents", entity_array(F.col("post"), True))
    tracked = filter_tracked(posts, "_ents", track)
    messages = tracked.select(F.col("id").cast("string").alias("message_id"),
                              F.col("arrival_time").alias("publish_time"),
                              encode_payload(F.col("value")).alias("data"),
                              time_attributes(F.col("event_time")).alias("attributes"))
    w = (messages.writeStream.format("parquet").option("path", target)
                 .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


MESSAGE_ORDER = ["publish_time", "message_id"]


def archive_message_batch(spark: SparkSession, batch: DataFrame, table: str, track: TermList | None) -> tuple[int, int]:
    """Append the (tracked) posts of one batch of queue messages not archived yet; returns (received, inserted).

    The archive row's time is the post's own ``timestamp_ms``; ``json`` is the
    decoded payload.  With ``track=None`` every post is archived.
    """
    decoded = batch.withColumn("payload", decode_payload(F.col("data")))
    posts = (decoded.select("*", F.explode(post_if_valid(F.col("payload"))).alias("post"))
                    .withColumn("event_time", millis_to_time(F.col("post.timestamp_ms"))))
    if track is not None:
        posts = filter_tracked(posts.withColumn("_ents", entity_array(F.col("post"), True)), "_ents", track)
    rows = posts.select(*MESSAGE_ORDER, *archive_row(F.col("post"), F.col("event_time"), F.col("payload")))
    fresh = new_posts(rows, batch.sparkSession.table(table), MESSAGE_ORDER)
    inserted = fresh.count()
    _append(spark, batch, fresh, table)
    return batch.count(), inserted


def run_message_archiver(messages: DataFrame, table: str, checkpoint: str, track: TermList | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Continuously archive the posts of a queue message stream into the catalog table ``table``.

    Redelivered messages and posts already archived are skipped by the
    anti-join against the table itself, so a replayed micro-batch inserts
    nothing twice.  Received and inserted counts are logged per batch.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        received, inserted = archive_message_batch(spark, batch, table, track)
        log.info("message batch %d: received %d, inserted %d, all inserted: %s", epoch_id, received, inserted,
                 received == inserted)

    w = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
