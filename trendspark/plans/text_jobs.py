"""Word counting over post texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import words as W
from ..functions.formats import format_word_count
from ..sources.tables import read_table


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_archive").select("id", "text")


def extract_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of every archived post text."""
    return W.extract_text_words(_texts(spark, folder), "text", keep=("id",))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word, case-sensitive."""
    return extract_words(spark, folder).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def blank_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of blank lines among the post text lines."""
    texts = _texts(spark, folder)
    return texts.agg(F.sum(W.blank_lines_in_text(F.col("text"))).cast("bigint").alias("blank_lines")) \
                .select(F.coalesce("blank_lines", F.lit(0).cast("bigint")).alias("blank_lines"))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with their ``word: count`` lines."""
    counts = word_counts(spark, folder)
    return counts.select("word", "count", format_word_count(F.col("word"), F.col("count")).alias("line"))
