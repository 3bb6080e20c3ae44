"""Jobs that write: replay files, recovery, loaders, quarantine, snapshots and documents.

Each takes its input and output locations as arguments, writes only into new
folders (or appends to catalog tables) and returns what it reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import words as W
from ..functions.formats import format_counts, format_top, format_word_count, parse_count_lines
from ..functions.posts import post_rejects
from ..operators import counts as C
from ..operators.filters import filter_entities
from ..operators.ranking import top_entities, top_names
from ..sources import archive as A
from ..sources.sinks import write_lines
from ..sources.snapshots import replace_snapshot, served_snapshot
from ..sources.streams import read_lines
from ..sources.store import UpsertReport, latest_per_key, replace_counts
from ..session import checkpoint_dir, materialize
from . import settings as S
from .archive_jobs import range_entities
from .feed_jobs import loader_rows, missing_posts, repaired_counts
from .inputs import MESSAGE_ORDER, terms
from .line_jobs import top_document, top_snapshot_receiver


def replay_archive(spark: SparkSession, folder: str, out: str, start=S.REPLAY_START, stop=S.REPLAY_STOP) -> None:
    """Recount an archive range and write ``out/counts`` and ``out/top``, one unsharded text file each."""
    counts = C.sliding_counts(range_entities(spark, folder, start, stop), S.WINDOW_SIZE, S.WINDOW_SLIDE)
    write_lines(counts.select(format_counts(counts).alias("line")), f"{out}/counts", single_file=True)
    tops = top_entities(filter_entities(counts, terms(spark, folder, S.DENY_LIST)), S.TOP_K)
    write_lines(format_top(tops), f"{out}/top", single_file=True)


def recover_counts(spark: SparkSession, folder: str, table: str, lines_out: str, staging: str,
                   start=S.RECOVERY_START, stop=S.RECOVERY_STOP, cutoff=S.RECOVERY_CUTOFF,
                   complete_only: bool = False) -> UpsertReport:
    """Recount a range from a cut-off, publish the lines, and replace the matching stored rows of ``table``.

    Windows ending at or after ``cutoff`` are kept, including the partial ones
    at the end of the range; ``complete_only`` keeps only windows lying wholly
    inside ``(start, stop]``, so a partial recount never replaces a full one.
    """
    counts = C.windows_from(
        C.sliding_counts(range_entities(spark, folder, start, stop), S.WINDOW_SIZE, S.WINDOW_SLIDE), cutoff)
    if complete_only:
        counts = C.complete_windows(counts, start, stop, S.WINDOW_SIZE)
    # Row ids are fixed once in a reliable checkpoint, so the keys derived from them stay the
    # same even if an executor is lost and part of the plan is recomputed.
    checkpoint_dir(spark)
    updates = counts.select("entity", F.col("window_end").alias("timestamp"), F.col("count").alias("frequency"),
                            F.monotonically_increasing_id().alias("row_id")).checkpoint(eager=True)
    write_lines(updates.select(format_counts(updates, "timestamp", count="frequency").alias("line")), lines_out)
    return replace_counts(spark, table, updates, staging, order="row_id")


@dataclass
class LoadReport:
    received: int
    inserted: int

    @property
    def ok(self) -> bool:
        return self.received == self.inserted


def load_messages(spark: SparkSession, folder: str, table: str) -> LoadReport:
    """Load queue messages into the archive table: create it if absent, append new post ids, report."""
    A.create_archive(spark, table)
    rows = loader_rows(spark, folder)
    fresh = A.new_posts(rows, spark.table(table), MESSAGE_ORDER)
    received = spark.read.parquet(f"{folder}/post_envelopes.parquet").count()
    fresh = fresh.persist()
    inserted = fresh.count()
    A.append_archive(fresh, table)
    fresh.unpersist()
    return LoadReport(received, inserted)


def repair_outages(spark: SparkSession, folder: str, archive_table: str, count_table: str, staging: str) -> UpsertReport:
    """Add the posts that the archive missed and replace the stored counts they touch.

    The report has the posts added as ``received``.  A second run finds
    nothing to add and changes nothing.
    """
    archive = spark.table(archive_table)
    added = missing_posts(spark, folder, archive)
    updates = materialize(repaired_counts(archive, spark.table(count_table), added)
                          .withColumn("row_id", F.monotonically_increasing_id()))
    report = replace_counts(spark, count_table, updates.select("entity", "timestamp", "frequency", "row_id"), staging,
                            order="row_id", received=added.count())
    A.append_archive(added, archive_table)
    return report


def quarantine_rejects(spark: SparkSession, folder: str, out: str) -> int:
    """Write the feed records that are not posts, with their reason, to a quarantine folder; returns their number."""
    seen = Observation("rejects")
    rejects = post_rejects(spark.read.parquet(f"{folder}/post_stream.parquet"), "value")
    rejects.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(out)
    return seen.get["n"]


def store_snapshot(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Replace the snapshot in ``out`` if a newer top list was published, and return the one now served."""
    replace_snapshot(top_snapshot_receiver(spark, folder), out)
    return served_snapshot(spark, out)


def served_names(spark: SparkSession, path: str) -> DataFrame:
    """Names of the stored snapshot in rank order, with its time."""
    return top_names(served_snapshot(spark, path))


def served_document(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshot as the document that the dashboard reads."""
    return top_document(served_snapshot(spark, path))


def word_count(spark: SparkSession, text_path: str, out: str) -> int:
    """Word count over text files: reads them as lines, writes ``word: count`` lines, returns the blank-line count."""
    lines = read_lines(spark, text_path).withColumnRenamed("value", "line")
    blanks = Observation("blank_lines")
    observed = lines.observe(blanks, F.count_if(W.is_blank(F.col("line"))).alias("n"))
    counts = W.count_words(observed)
    write_lines(counts.select(format_word_count(F.col("word"), F.col("count")).alias("line")), out)
    return blanks.get["n"]


def write_documents(docs: DataFrame, out: str, key: str = "group_name") -> None:
    """Write one JSON document per group as text, in a folder per group."""
    docs.select(key, F.col("document").alias("value")).write.mode("errorifexists").partitionBy(key).text(out)


def load_count_lines(spark: SparkSession, folder: str, table: str, staging: str) -> UpsertReport:
    """Replace stored rows of ``table`` by the published count lines (latest line per key wins)."""
    lines = spark.read.parquet(f"{folder}/published_lines.parquet").where(F.col("topic") == "counts")
    updates = latest_per_key(parse_count_lines(lines), "message_id")
    return replace_counts(spark, table, updates, staging, received=lines.count())
