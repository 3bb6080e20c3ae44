import math
import random

import pytest
from pyspark.sql import functions as F

from trendspark.llm import exact_search as module
from trendspark.llm.exact_search import largest_inner_products


def brute_force(rows, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None
             and all(x is not None and math.isfinite(x) for x in v)}
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            yield from ((q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k]))


@pytest.mark.parametrize("scale,shard", [(1.0, 4096), (1.0, 37), (1e5, 50)])
def test_matches_brute_force(spark, monkeypatch, scale, shard):
    monkeypatch.setattr(module, "SHARD_ROWS", shard)
    monkeypatch.setattr(module, "QUERY_ROWS", 7)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, scale) for _ in range(20)]) for i in range(300)]
    rows += [(i, rows[i - 300][1]) for i in range(300, 330)]  # ties
    rows += [(330, None), (331, [float("nan")] * 20), (340, [None] * 20), (341, [float("inf")] + [0.0] * 19), (350, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("other"))
    found = largest_inner_products(vectors, F.col("vec_id") % 10 == 0, k=10)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 10))


def test_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    asks = F.col("vec_id") == 0
    assert largest_inner_products(vectors, asks).collect() == [(0, 1, 1, 2 * 1024**2)]
    assert largest_inner_products(vectors.limit(1), asks).collect() == []
    assert largest_inner_products(vectors.limit(0), asks).collect() == []
