"""Jobs over published result lines and the stored count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formats import document_time, line_time, parse_count_lines as parse_counts, \
    parse_top_lines as parse_tops
from ..operators.loads import audit_loads, with_loads
from ..operators.ranking import latest_top, top_names as names_of
from ..sources.store import latest_per_key, new_keys, upsert_counts
from ..sources.tables import read_table


def topic_lines(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return read_table(spark, folder, "published_lines").where(F.col("topic") == topic)


def format_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored count rows rendered as ``time,entity,frequency`` lines."""
    counts = read_table(spark, folder, "entity_counts")
    return counts.select("count_key", F.concat_ws(",", line_time(F.col("timestamp")), F.col("entity"),
                                                  F.col("frequency").cast("string")).alias("line"))


def parse_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Published count lines parsed with the loaders' rules (bad lines skipped)."""
    return parse_counts(topic_lines(spark, folder, "counts"))


def count_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The count lines that parsing skips, with the reason."""
    return parse_counts(topic_lines(spark, folder, "counts"), rejects=True)


def parse_top_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Published top lines as a window end and its ordered (entity, count) pairs."""
    return parse_tops(topic_lines(spark, folder, "tops"))


def top_snapshot_receiver(spark: SparkSession, folder: str) -> DataFrame:
    """The serving snapshot: the top list with the greatest window end, first arrival on ties."""
    return latest_top(parse_top_lines(spark, folder))


def top_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the snapshot in rank order, with its time."""
    return names_of(top_snapshot_receiver(spark, folder))


def top_document(snapshot: DataFrame) -> DataFrame:
    """A snapshot as the dashboard's JSON document (``{"entities": []}`` when there is none)."""
    best = snapshot.agg(F.first(F.struct("window_end", "top")).alias("s"))
    names = F.transform(F.col("s.top"), lambda p: p["entity"])
    doc = F.when(F.col("s").isNull() | (F.size(F.col("s.top")) == 0), F.lit('{"entities":[]}')).otherwise(
        F.to_json(F.struct(names.alias("entities"), document_time(F.col("s.window_end")).alias("time"))))
    return best.select(doc.alias("document"))


def top_api(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot as the document that the dashboard reads."""
    return top_document(top_snapshot_receiver(spark, folder))


def serving_loader(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of loading all published lines, 10 seconds at a time, into the count table and the top snapshot."""
    return audit_loads(with_loads(read_table(spark, folder, "published_lines")), read_table(spark, folder, "entity_counts"))


def stream_latest_top(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the latest-top stream: the held list and its window end."""
    return top_snapshot_receiver(spark, folder)


def dedupe_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entity and window end with the greatest stored frequency and the row count."""
    counts = read_table(spark, folder, "entity_counts")
    return counts.groupBy("entity", "timestamp").agg(
        F.max("frequency").alias("frequency"), F.count(F.lit(1)).cast("int").alias("rows"))


def count_loader_append(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed count lines as rows appended under fresh keys (duplicates kept)."""
    parsed = parse_count_lines(spark, folder)
    keyed = new_keys(parsed, read_table(spark, folder, "entity_counts"), "message_id")
    return keyed.select("count_key", "entity", "timestamp", "frequency")


def count_loader_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The count table after each parsed line replaced every stored row of its key."""
    updates = latest_per_key(parse_count_lines(spark, folder), "message_id")
    return upsert_counts(read_table(spark, folder, "entity_counts"), updates)
