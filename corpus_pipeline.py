"""Corpus pipeline: from raw documents to token ids, one written table after the other.

Each stage takes the session, the documents that the stage before it kept and
the folder of the stored tables, and returns the documents that it keeps.  The
last stage returns token ids.  ``run`` chains the stages over the stored
documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.byte_pairs import encode_texts, read_rank_file
from trendspark.llm.jobs import rank_file_path
from trendspark.llm.mixing import mix
from trendspark.llm.near_duplicates import near_duplicates
from trendspark.llm.repeated_passages import remove_repeats
from trendspark.llm.toxicity import fit_toxicity, score_toxicity
from trendspark.session import checkpoint_dir
from trendspark.sources.tables import read_table

#: Shortest repeated passage that is cut out, in bytes: less than 50 words take.
PASSAGE_BYTES = 200


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns an operator needs beside the whole row, so that no other column can clash with its own."""
    return docs.select(*needed, F.struct(*docs.columns).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(_packed(docs, "text"), model).where("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = near_duplicates(docs, shingle_words=5, percent=80)
    gone = groups.where("not kept").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    again = left.join(repeated, "doc_id").select(docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur more than once; ``n_chars`` follows the new text."""
    others = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"],
                                                    F.col("text").isNull().alias("no_text")).alias("document"))
    cut = remove_repeats(others, length=PASSAGE_BYTES, whole_characters=True)
    text = F.when(~F.col("document.no_text"), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(text).cast("long")).otherwise(
        F.col("document.n_chars"))}
    return cut.select([changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have flatter shares of the words."""
    return mix(_packed(docs, "doc_id", "source", "lang", "text")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    encoded = encode_texts(docs.select("doc_id", "source", "lang", "text"), read_rank_file(rank_file_path()))
    return encoded.select("doc_id", "source", "lang", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the stored documents, each written as Parquet and read again by the next."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
