import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edited, texts, words
from trendspark.llm import linking
from trendspark.llm.components import connected_components
from trendspark.llm.near_duplicates import near_duplicates


def shingles(text, size):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1)))


def brute_force(values, size, percent):
    """Set size and smallest reachable id of each text, by comparing all pairs."""
    sets = [shingles(v, size) for v in values]
    least = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                common = len(a & sets[j])
                if common and 100 * common >= percent * len(a | sets[j]) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return {i: (len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, least))}


def result(df):
    return {r[0]: tuple(r[1:4]) for r in df.collect()}


@pytest.mark.parametrize("size,block", [(2, 2000), (5, 2000), (2, 3)])
def test_components_match_brute_force(spark, monkeypatch, size, block):
    monkeypatch.setattr(linking, "BLOCK_ROWS", block)  # 3: buckets and clusters are compared in many blocks
    rng = random.Random(3)
    base = " ".join(words(rng, 150))
    values = texts() + [edited(rng, base, 6) for _ in range(25)]
    assert result(near_duplicates(documents(spark, values), size, 80)) == brute_force(values, size, 80)


def test_odd_rows(spark):
    rows = [(5, "a b c", "x"), (5, "a b c", "x"), (None, "a b c", "y"), (7, None, "z"), (3, "A B C", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted(near_duplicates(docs, 2).collect(), key=str)
    assert found == sorted([(5, 2, 3, False), (5, 2, 3, False), (None, 2, None, True), (7, 0, 7, True), (3, 2, 3, True),
                            (None, 0, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, i) for i in range(101, 130)]
    edges = spark.createDataFrame(chain + hub + [(500, 500)], "src long, dst long").orderBy(F.rand(1))
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
