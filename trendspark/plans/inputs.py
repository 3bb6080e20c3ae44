"""Shared inputs of the jobs: parsed archive posts, feed posts, messages and term lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import decode_payload, attribute_time
from ..functions.posts import millis_to_time, parse_posts, post_if_valid
from ..functions.terms import TermList, load_terms
from ..sources.tables import read_table

STREAM_ORDER = ["arrival_time", "stream_partition", "stream_offset"]
MESSAGE_ORDER = ["publish_time", "_message_num", "message_id"]


def archive_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive row whose ``json`` is a post: ``post``, ``id`` and ``event_time``.

    Only the ``json`` column is read.  Repeated rows stay.
    """
    raw = read_table(spark, folder, "post_archive").select("json")
    parsed = raw.select(F.explode(post_if_valid(F.col("json"))).alias("post"))
    return parsed.select("post", F.col("post.id").alias("id"),
                         millis_to_time(F.col("post.timestamp_ms")).alias("event_time"))


def stream_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_stream")


def stream_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that are posts, with ``post``, ``id``, ``event_time`` and ``screen_name``."""
    return parse_posts(stream_records(spark, folder), "value")


def unique_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded envelopes with redelivered copies removed and a numeric message order column.

    Copies of a message are equal rows, so removing them is a ``distinct``
    over the decoded columns: a hash aggregate combined map-side, so even a
    message redelivered a great many times is reduced before the shuffle.
    """
    env = read_table(spark, folder, "post_envelopes")
    decoded = env.select("message_id", "publish_time", decode_payload(F.col("data")).alias("payload"),
                         attribute_time(F.col("attributes")).alias("attr_time")).distinct()
    return decoded.withColumn("_message_num", F.col("message_id").try_cast("decimal(38,0)"))


def message_posts(messages: DataFrame) -> DataFrame:
    """Messages whose payload is a post: ``payload``, ``post``, ``attr_time`` and ``event_time``.

    ``event_time`` is the post's own time; ``attr_time`` the attribute's.
    Raw envelopes are decoded first; decoded ones pass as they are.
    """
    if "payload" not in messages.columns:
        messages = messages.withColumn("payload", decode_payload(F.col("data"))) \
                           .withColumn("attr_time", attribute_time(F.col("attributes")))
    decoded = messages.select("*", F.explode(post_if_valid(F.col("payload"))).alias("post"))
    return (decoded.withColumn("id", F.col("post.id"))
                   .withColumn("event_time", millis_to_time(F.col("post.timestamp_ms"))))


def terms(spark: SparkSession, folder: str, name: str) -> TermList:
    return load_terms(read_table(spark, folder, "filter_lists"), name)
