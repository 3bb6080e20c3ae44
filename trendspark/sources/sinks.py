"""Result sinks: text lines, message envelopes, broker topics and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.messages import encode_payload, time_attributes


def write_lines(lines: DataFrame, path: str, single_file: bool = False, column: str = "line") -> None:
    """Write one text line per row to a new folder.

    ``single_file`` asks for one unsharded file: the lines are moved to one
    partition by a shuffle only at the very end, so the work before it stays
    parallel.
    """
    out = lines.select(F.col(column).alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").text(path)


def to_messages(df: DataFrame, payload: str, event_time: str, url_safe: bool = True) -> DataFrame:
    """Envelope columns ``data`` and ``attributes`` for a payload and its event time."""
    return df.select(encode_payload(F.col(payload), url_safe).alias("data"),
                     time_attributes(F.col(event_time)).alias("attributes"))


def write_messages(df: DataFrame, target: str, checkpoint: str | None = None, fmt: str = "json"):
    """Publish envelopes (``data``, ``attributes``) to a folder, as a batch or a stream."""
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming sink needs a checkpoint folder")
        return (df.writeStream.format(fmt).option("path", target)
                  .option("checkpointLocation", checkpoint).outputMode("append").start())
    df.write.mode("append").format(fmt).save(target)
    return None


def kafka_options(brokers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": brokers, "topic": topic}


def write_kafka(lines: DataFrame, brokers: str, topic: str, checkpoint: str | None = None,
                column: str = "line") -> StreamingQuery | None:
    """Publish lines as unkeyed UTF-8 records to a broker topic (needs the Kafka connector)."""
    records = lines.select(F.encode(F.col(column), "UTF-8").alias("value"))
    if records.isStreaming:
        return (records.writeStream.format("kafka").options(**kafka_options(brokers, topic))
                       .option("checkpointLocation", checkpoint).start())
    records.write.format("kafka").options(**kafka_options(brokers, topic)).save()
    return None


def publish_records(records: DataFrame, topic: str, checkpoint: str, brokers: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Publish the ``value`` of a stream's rows as unkeyed UTF-8 records to a topic.

    With ``brokers`` the topic is a broker's (needs the Kafka connector), which
    stamps the records itself and may get some again after a stop.  Otherwise
    it is a folder that ``read_record_files`` reads, which keeps
    ``arrival_time`` and gets every record once.
    """
    if brokers:
        writer = records.select(F.encode("value", "UTF-8").alias("value")).writeStream.format("kafka").options(
            **kafka_options(brokers, topic))
    else:
        writer = records.select("arrival_time", "value").writeStream.format("parquet").option("path", topic)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(**trigger) if trigger else writer).start()


class PrintedLines:
    """Prints the lines of one task where it runs."""

    def process(self, row: Row) -> None:
        print(row[0], flush=True)


def write_console(stream: DataFrame, checkpoint: str, column: str = "line", trigger: dict | None = None) -> StreamingQuery:
    """Log every result line of an append-mode stream, each in the log of the task that made it."""
    w = stream.select(column).writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreach(PrintedLines())
    return (w.trigger(**trigger) if trigger else w).start()
