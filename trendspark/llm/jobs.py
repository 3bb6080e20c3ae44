"""Jobs over the stored corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.byte_pairs import encode_texts, read_rank_file, token_digests
from trendspark.llm.exact_search import largest_inner_products
from trendspark.llm.languages import fit_languages, predict_languages
from trendspark.llm.mixing import mix
from trendspark.llm.near_duplicates import near_duplicates
from trendspark.llm.quality_rules import judge_quality
from trendspark.llm.repeated_passages import remove_repeats
from trendspark.llm.set_join import similar_sets
from trendspark.llm.toxicity import fit_toxicity, score_toxicity
from trendspark.llm.url_filters import judge_urls
from trendspark.llm.vector_codes import compress_vectors
from trendspark.llm.whitening import whiten
from trendspark.operators.site_labels import label_pages
from trendspark.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose word-pair sets are at least 80 % alike."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def rank_file_path(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = read_rank_file(rank_file_path())
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(encode_texts(docs, ranks).drop("text"), ranks)


def _fold(folds: int) -> Column:
    """Fixed fold of a document by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(_fold(4) != 2).select("text", "lang"))
    return predict_languages(docs.select("doc_id", (_fold(4) == 2).alias("held_out"), "text"), model)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(_fold(5) != 0))
    return score_toxicity(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"), model)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents every byte of a 400-byte string that occurs twice or more.

    ``text`` is what remains; characters cut in half are replaced in it, but not in the digest.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return largest_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024.0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample half of the corpus's words with flatter shares of sources, languages and topics."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_words", "weight", "probability")


#: Sites blocked or allowed by hand; the longest fitting entry decides.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by the site list, else by rules mined from the sites that readers report."""
    pages = label_pages(read_table(spark, folder, "pages").select("page_id", "url"), read_table(spark, folder, "site_reports"))
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether limits and robust outliers let it stay."""
    return judge_quality(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the four largest principal components, at unit variance."""
    return whiten(read_table(spark, folder, "embeddings"), components=4, scale=256.0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of five-word shingles are at least 80 % alike."""
    return similar_sets(read_table(spark, folder, "documents"), shingle_words=5, percent=80)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, one for each quarter, with the squared error of that."""
    return compress_vectors(read_table(spark, folder, "embeddings"), parts=4, entries=256, rounds=4, scale=1024.0)
