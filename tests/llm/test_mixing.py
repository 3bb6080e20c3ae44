import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, words
from trendspark.llm.mixing import add_topics, fit_topics, mix, rake, unmet_targets


def test_raking_meets_all_shares(spark):
    rng = random.Random(11)
    rows = [(s, g, t, rng.randint(1, 1000)) for s in "abcdef" for g in "xyz" for t in range(4)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    wanted = {"source": dict(zip("abcdef", (0.3, 0.1, 0.1, 0.2, 0.25, 0.05))), "lang": {"x": 0.5, "y": 0.25, "z": 0.25},
              "topic": {0: 0.4, 1: 0.2, 2: 0.2, 3: 0.2}}
    targets = {d: spark.createDataFrame(list(v.items()), cells.select(d).schema.add("share", "double")) for d, v in wanted.items()}
    found = rake(cells, targets)
    for dimension, shares in wanted.items():
        sums = {r[0]: r[1] for r in found.groupBy(dimension).agg(F.sum("weight")).collect()}
        assert sums == pytest.approx(shares, rel=0.01)


def test_full_cells_leave_their_share_to_others(spark):
    cells = spark.createDataFrame([("a", "x", 0, 100), ("a", "y", 0, 900), ("b", "x", 0, 500), ("b", "y", 0, 500)],
                                  "source string, lang string, topic int, tokens long")

    def wanted(a, x):
        return {"source": spark.createDataFrame([("a", a), ("b", 1 - a)], "source string, share double"),
                "lang": spark.createDataFrame([("x", x), ("y", 1 - x)], "lang string, share double")}

    targets = wanted(0.5, 0.55)  # half of 2,000 tokens are kept, so (a, x) can give at most a tenth of the mix
    found = rake(cells, targets, keep_share=0.5, tolerance=1e-4, sweeps=64)
    weights = {(r.source, r.lang): r.weight for r in found.collect()}
    assert weights["a", "x"] <= 0.1 + 1e-9 and weights["b", "x"] == pytest.approx(0.45, abs=0.002)
    assert unmet_targets(found, targets).collect() == []
    assert unmet_targets(rake(cells, wanted(0.5, 0.8), keep_share=0.5), wanted(0.5, 0.8)).count() > 0  # x has too few tokens


def test_sample_follows_the_targets_and_repeats(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(words(rng, 50)), "en", "big" if i % 4 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("weight", F.lit("x"))
    half = spark.createDataFrame([("=big", 0.5), ("=small", 0.5)], "source string, share double")
    found = mix(docs, powers={"topic": 1.0}, targets={"source": half}, keep_share=0.3)
    sizes = {r[0]: r[1] for r in found.groupBy("source").count().collect()}
    assert sizes["big"] == pytest.approx(300, rel=0.25) and sizes["small"] == pytest.approx(300, rel=0.25)
    assert set(found.columns) == {"doc_id", "text", "lang", "source", "topic", "n_words", "weight", "probability"}


def test_rare_languages_get_topics_by_subject(spark):
    rng = random.Random(13)
    subjects = [[f"{x}{i}" for i in range(12)] for x in ("sea", "law")]
    rows = [(" ".join(words(rng, 30) + rng.choices(subjects[i % 2], k=30)), "en", i % 2) for i in range(6000)]
    rows += [(" ".join(words(rng, 30, "fr") + rng.choices(subjects[i % 2], k=30)), "fr", i % 2) for i in range(4)]
    docs = spark.createDataFrame(rows, "text string, lang string, subject int")
    model = fit_topics(docs, topics=2)
    assert set(model.means) == {"en", "fr"}
    found = {(r.lang, r.subject, r.topic) for r in add_topics(docs.where("lang = 'fr'"), model).collect()}
    assert len(found) == 2 and len({topic for _, _, topic in found}) == 2


def test_odd_rows(spark):
    docs = documents(spark)
    docs = docs.union(docs.where("doc_id < 5")).withColumn("text", F.when(F.col("doc_id") != 7, F.col("text")))
    found = mix(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.min("n_words").alias("words")).collect()
    assert {r.n for r in found if r.doc_id < 5} <= {2} and {r.n for r in found if r.doc_id >= 5} == {1}
    empty = {r.doc_id for r in docs.where("text is null or trim(text) = ''").collect()}
    assert empty <= {r.doc_id for r in found}
    assert mix(docs.limit(0)).count() == 0
