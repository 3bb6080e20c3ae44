"""The stages of the corpus pipeline on a small corpus with odd rows and columns that clash with the operators' own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.corpus import documents, edited, words

CLASHING = ["score", "predicted", "kept", "row", "topic", "weight", "ids", "component_id", "cell", "document", "spans"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents and labels; "dimwit" stands for toxic words in the made-up texts."""
    rng = random.Random(21)
    plain = [" ".join(words(rng, 80)) for _ in range(80)]
    toxic = [t + " dimwit dimwits dimwit" for t in (" ".join(words(rng, 40)) for _ in range(40))]
    passage = " ".join(words(rng, 70))
    shared = [" ".join(words(rng, 60)) + " " + passage + " " + " ".join(words(rng, 60)) for _ in range(3)]
    copies = [plain[0], edited(rng, plain[1], 1)]
    values = plain + toxic + shared + copies + [None, "", "ß" * 300, " \n "]
    folder = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, values)
    docs.write.parquet(str(folder / "documents.parquet"))
    docs.where("doc_id < 120").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") >= 80).cast("int").alias("toxic")) \
        .write.parquet(str(folder / "labels.parquet"))
    return str(folder), values, passage


def test_stages_keep_columns_and_clean_documents(spark, tables):
    folder, values, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit("mine") for c in CLASHING})
    ids = lambda df: {r.doc_id for r in df.collect()}
    toxic, near, passages, mixed, tokens = [stage for _, stage in pipeline.STAGES]
    everything = set(range(len(values)))

    kept = toxic(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == everything - set(range(80, 120))
    assert kept.where("score <> 'mine'").count() == 0
    kept = near(spark, docs.union(docs.where("doc_id = 5")), folder)
    assert kept.columns == docs.columns and kept.count() == len(values) - 2
    assert ids(kept) == everything - {123, 124}

    cut = passages(spark, docs.where("doc_id not in (123, 124)"), folder)
    assert cut.columns == docs.columns
    found = {r.doc_id: r for r in cut.collect()}
    for i in everything - {123, 124}:
        if 120 <= i < 123:
            assert passage not in found[i].text and found[i].n_chars == len(found[i].text) < len(values[i]) - 200
        elif i != 127 and i != 126:
            assert found[i].text == values[i]

    sample = mixed(spark, docs, folder)
    assert sample.columns == docs.columns and 0 < sample.count() < len(values)
    assert tokens(spark, docs, folder).count() == len(values)


def test_empty_documents(spark, tables):
    folder = tables[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_run_chains_the_stages(spark, tables):
    found = pipeline.run(spark, tables[0])
    assert found.columns == ["doc_id", "source", "lang", "n_tokens", "ids"]
    assert found.where("doc_id between 80 and 119 or doc_id in (123, 124)").count() == 0
    assert found.where("length(ids) <> 4 * n_tokens").count() == 0
