import random
import re
from collections import Counter

from tests.llm.corpus import documents, texts, words
from trendspark.llm.quality_rules import judge_quality


def counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    repeated = {i + k for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for k in range(5)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_statistics_match_brute_force(spark):
    line = "a b c d e f g"
    values = texts() + ["\n".join([line, "x", line, " ", " ", "\x1f", "x", "x"]), "# * $ | <> &%", "a\x85b\xa0c d", "e e e e e e e",
                        " lead and trail "]
    found = {r.doc_id: r for r in judge_quality(documents(spark, values)).collect()}
    for i, text in enumerate(values):
        row, expected = found[i], counts(text)
        assert tuple(row[1:6]) == expected, text
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.kept and row.base_failed)


def test_outliers_go_and_plain_texts_stay(spark):
    rng = random.Random(8)
    plain = [" ".join(words(rng, rng.randint(20, 200), "en")).capitalize() + "." for _ in range(400)]
    junk = [" ".join(w + rng.choice("%%$$&*") * 3 for w in words(rng, 60)) for _ in range(20)]
    junk += [" ".join(words(rng, 60)).upper().replace(" ", "!! ") for _ in range(20)]
    rows = [(i, t, "en", f"s{i % 2}") for i, t in enumerate(plain + junk)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), min_rows=100)
    kept = {r.doc_id for r in found.collect() if r.kept}
    assert kept == set(range(400))


def test_rare_sources_are_judged_by_their_whole_language_or_the_corpus(spark):
    rng = random.Random(9)
    plain = [" ".join(words(rng, rng.randint(20, 200))).capitalize() + "." for _ in range(306)]
    junk = [" ".join(w + rng.choice("%$&*") * 3 for w in words(rng, 60)) for _ in range(5)]
    places = [("en", "big")] * 300 + [("en", "rare"), ("en", None), ("xx", "big"), (None, "rare"), (None, None), ("yy", "new")]
    places += [("en", "odd"), ("en", "odd"), ("en", "odd"), ("zz", "big"), (None, "odd")]
    rows = [(i, t, *place) for i, (t, place) in enumerate(zip(plain + junk, places))]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.collect() if r.kept} == set(range(306))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, "a b " * 6, None, "x"), (2, "", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as distance")
    found = judge_quality(docs)
    assert sorted(((r.doc_id, r.n_words, r.kept) for r in found.collect()), key=str) == sorted(
        [(1, 0, False), (1, 0, False), (None, 12, False), (2, 0, False)], key=str)
    assert judge_quality(docs.limit(0)).count() == 0
