"""Declared schemas: the post document as read, and the stored tables."""

from pyspark.sql import types as T

MENTION = T.StructType([T.StructField("screen_name", T.StringType())])
HASHTAG = T.StructType([T.StructField("text", T.StringType())])

ENTITIES = T.StructType([
    T.StructField("user_mentions", T.ArrayType(MENTION)),
    T.StructField("hashtags", T.ArrayType(HASHTAG)),
])

# Only the fields the jobs read.  timestamp_ms is a string because the source
# sends it quoted or bare; in_reply_to_status_id is a string so that both a
# number and a quoted id keep their value; retweeted_status is a map so that an
# empty object can be told apart from a missing one.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
    T.StructField("in_reply_to_status_id", T.StringType()),
    T.StructField("retweeted_status", T.MapType(T.StringType(), T.StringType())),
    T.StructField("entities", ENTITIES),
    T.StructField("quoted_status", T.StructType([T.StructField("entities", ENTITIES)])),
    T.StructField("_corrupt_record", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("is_reply", T.BooleanType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("json", T.StringType()),
])

ARCHIVE_DDL = ("id BIGINT, created_at TIMESTAMP, author_name STRING, is_reply BOOLEAN, "
               "is_retweet BOOLEAN, text STRING, json STRING")

COUNT_TABLE_SCHEMA = T.StructType([
    T.StructField("count_key", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("frequency", T.LongType()),
])

STREAM_SCHEMA = T.StructType([
    T.StructField("stream_partition", T.IntegerType()),
    T.StructField("stream_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

LINES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TOP_PAIR = T.StructType([T.StructField("entity", T.StringType()), T.StructField("count", T.LongType())])
TOP_LIST = T.ArrayType(TOP_PAIR)
