"""Unbounded post sources: a broker topic, or a folder of message or record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ENVELOPE_SCHEMA, STREAM_SCHEMA


def read_kafka(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Broker records as ``stream_partition, stream_offset, arrival_time, value``.

    The record key is dropped and the value decoded as UTF-8.  Needs the
    Kafka connector on the class path.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("partition").alias("stream_partition"), F.col("offset").alias("stream_offset"),
                      F.col("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("value"))


def read_record_files(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Broker records landed as Parquet files, read as a stream with a declared schema."""
    reader = spark.readStream.schema(STREAM_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_messages(spark: SparkSession, path: str, max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Queue messages (``message_id, publish_time, data, attributes``) as a stream."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format(fmt).load(path)


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per text line (``value``); a stream of new files when ``streaming``."""
    if streaming:
        return spark.readStream.text(path)
    return spark.read.text(path)
