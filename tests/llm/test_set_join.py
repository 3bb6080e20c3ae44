import random

import numpy as np
import pytest

from tests.llm.corpus import documents, edited, texts, words
from tests.llm.test_near_duplicates import brute_force, result
from trendspark.llm import linking
from trendspark.llm.bytes_text import PrimeHashes, text_slices
from trendspark.llm.count_trees import CountTree
from trendspark.llm.set_join import similar_sets


@pytest.mark.parametrize("size,block", [(5, 2000), (2, 4)])
def test_components_match_brute_force(spark, monkeypatch, size, block):
    monkeypatch.setattr(linking, "BLOCK_ROWS", block)  # 4: groups are compared in many blocks
    rng = random.Random(3)
    base = " ".join(words(rng, 150))
    values = texts() + [edited(rng, base, e) for e in [2] * 20 + [9] * 20]
    expected = {i: x[:2] for i, x in brute_force(values, size, 80).items()}
    assert result(similar_sets(documents(spark, values), size, 80)) == expected


def test_long_texts_of_different_size_classes(spark):
    rng = random.Random(8)
    base = words(rng, 1900)
    values = [" ".join(base), " ".join(base[:1590]), " ".join(base[200:1800]), " ".join(words(rng, 1700)), " ".join(base * 5)]
    assert result(similar_sets(documents(spark, values))) == {i: x[:2] for i, x in brute_force(values, 5, 80).items()}


def test_odd_rows(spark):
    rows = [(5, "a b c", "x"), (5, "a b c", "x"), (None, "a b c", "y"), (7, None, "z"), (3, "A B C", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted(map(tuple, similar_sets(docs, 2).collect()), key=str)
    assert found == sorted([(5, 2, 3), (5, 2, 3), (None, 2, None), (7, 0, 7), (3, 2, 3), (None, 0, None)], key=str)
    assert similar_sets(docs.limit(0)).count() == 0


def test_tree_finds_all_that_may_be_near():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 9, (5, 128))
    counts = np.concatenate([np.maximum(0, b + rng.integers(-1, 2, (90, 128)) * (rng.random((90, 128)) < 0.3)) for b in base])
    sizes = counts.sum(axis=1)
    tree, alive = CountTree(counts, sizes, 80), rng.random(len(counts)) < 0.8
    for i in range(0, len(counts), 7):
        shared = np.minimum(counts, counts[i]).sum(axis=1)
        right = np.flatnonzero(alive & (180 * shared >= 80 * (sizes + sizes[i])))
        assert sorted(tree.near(i, alive)) == right.tolist()


def test_words_that_collide_modulo_powers_of_two_stay_apart():
    signs = "a"
    for _ in range(11):
        signs += signs.translate(str.maketrans("ab", "ba"))
    import pyarrow as pa

    part = next(text_slices(pa.array([signs, signs.translate(str.maketrans("ab", "ba")), signs.upper(), "xx" + signs])))
    starts, ends = part.offsets[:-1].copy(), part.offsets[1:].copy()
    starts[3] += 2
    one, other, upper, later = PrimeHashes(part.data).of(starts, ends)
    assert one == upper == later != other
    assert len(set(PrimeHashes(part.data, exact=True).of(starts, ends).tolist())) == 3
