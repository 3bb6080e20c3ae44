"""Held-out accuracy and odd rows of the language and toxicity models."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import SYLLABLES, words
from trendspark.llm.languages import fit_languages, predict_languages
from trendspark.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["blockhead", "dimwit", "nincompoop"]  # mild words that stand for toxic ones in the made-up texts


def labelled_texts(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        lang = list(SYLLABLES)[i % 4]
        found = words(rng, rng.randint(15, 80), lang)
        toxic = int(i % 5 == 0)
        for _ in range(2 * toxic):
            found.insert(rng.randrange(len(found)), rng.choice(INSULTS) + rng.choice(["", "s", "ery"]))
        yield i, " ".join(found), lang, toxic


ODD = [(-1, None), (-2, ""), (-3, "123 !?"), (-4, "漢字 漢字"), (-5, "the the ing " * 20_000)]


def test_languages(spark):
    rows = spark.createDataFrame(list(labelled_texts(400, 1)), "doc_id long, text string, lang string, toxic int")
    model = fit_languages(rows.where("doc_id % 4 < 3 or doc_id < 200"), rows_per_language=40)
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    fresh = spark.createDataFrame([r[:3] for r in labelled_texts(200, 2)], "doc_id long, text string, score string")
    found = predict_languages(fresh.withColumnRenamed("score", "truth"), model).collect()
    assert sum(r.lang_pred == r.truth for r in found) >= 196
    odd = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(
        spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("x")), model).collect()}
    assert [odd[i] for i in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert odd[-4][0] in SYLLABLES and odd[-5][0] == "en" and 0.5 < odd[-5][1] <= 1


def test_languages_of_few_labels(spark):
    rows = spark.createDataFrame([("abc", "xx"), (None, "yy"), ("abc", None)], "text string, lang string")
    one = predict_languages(rows, fit_languages(rows)).collect()
    assert [r.lang_pred for r in one] == ["xx", "und", "xx"]
    none = predict_languages(rows, fit_languages(rows.limit(0))).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_toxicity(spark):
    rows = spark.createDataFrame(list(labelled_texts(600, 3)), "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    fresh = spark.createDataFrame([(i, t, x) for i, t, _, x in labelled_texts(300, 4)], "doc_id long, text string, truth int")
    found = score_toxicity(fresh.withColumn("values", F.lit(1)), model).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert sum(r.predicted == r.truth for r in found) >= 294
    odd = score_toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == 5 and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_of_one_class(spark):
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, None, 1), (4, "c", None)], "doc_id long, text string, toxic int")
    found = score_toxicity(rows, fit_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic"))).collect()
    assert {(r.score, r.predicted) for r in found} == {(0.0, 0)}
    assert score_toxicity(rows.limit(0), fit_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic").limit(0))).count() == 0
