import hashlib
import math
import random

import numpy as np
import pytest

from trendspark.llm import vector_codes as module
from trendspark.llm.ball_trees import build_tree, nearest_entries, owned_balls, squared_distances, sums_by_entry
from trendspark.llm.vector_codes import compress_vectors


def brute_force(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and the codebook digest in plain Python."""
    kept = [(i, label, [math.floor(1024 * x) for x in v]) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][2]) // parts
    cut = [[v[p * size : p * size + size] for _, _, v in kept] for p in range(parts)]
    first = sorted(range(len(kept)), key=lambda j: kept[j][0])[:entries]
    books = [[cut[p][j] for j in first] for p in range(parts)]

    def away(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(p):
        return [min(range(len(books[p])), key=lambda e: (away(v, books[p][e]), e)) for v in cut[p]]

    for _ in range(rounds):
        for p in range(parts):
            own = nearest(p)
            for e in range(len(books[p])):
                mine = [v for v, o in zip(cut[p], own) if o == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    codes = [nearest(p) for p in range(parts)]
    errors = [sum(away(cut[p][j], books[p][codes[p][j]]) for p in range(parts)) for j in range(len(kept))]
    by_label = {}
    for (_, label, _), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return sorted((i, "".join(f"{codes[p][j]:02x}" for p in range(parts)), errors[j], by_label[label], digest)
                  for j, (i, label, _) in enumerate(kept))


def made_up(count, width=8, seed=2):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(9)]
    return [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)], rng.choice([None, 1, 2, 3])) for i in range(count)]


SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("entries,shard", [(20, 2048), (256, 61)])
def test_matches_brute_force(spark, monkeypatch, entries, shard):
    monkeypatch.setattr(module, "SHARD_ROWS", shard)
    rows = made_up(300)
    rows += [(i, rows[3][1], 2) for i in range(300, 400)]  # one vector very often, also among the first entries
    rows[5] = (5, rows[3][1], None)
    rows += [(400, None, 1), (401, [None] * 8, 1), (402, [float("nan")] * 8, 2), (403, [float("inf")] * 8, 2)]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=entries)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, entries=entries)


def test_odd_tables(spark):
    few = [(2, [0.1, 0.2, 0.3, 0.4], None), (1, [0.1, 0.2, 0.3, 0.4], 7)]
    table = spark.createDataFrame(few, SCHEMA).selectExpr("*", "'x' as code", "1 as error")
    assert sorted(map(tuple, compress_vectors(table).collect())) == brute_force(few)
    assert compress_vectors(table.limit(0)).collect() == []
    ragged = spark.createDataFrame([(None, [0.5], 1), (1, [0.5, 0.0, 0.0, 0.0, 0.0], 1)], SCHEMA)
    assert [(r.vec_id, r.code, r.error) for r in compress_vectors(ragged).orderBy("vec_id").collect()] == [
        (None, "00000000", 0), (1, "00000000", 0)]


@pytest.mark.parametrize("scale", [1000, 10**8])
def test_balls_agree_with_all_distances(scale):
    rng = np.random.default_rng(1)
    points = (np.concatenate([rng.normal(c, 0.05, (400, 3)) for c in range(5)]) * scale).astype(np.int64)
    points[:300] = points[0]
    entries = points[rng.integers(0, 2000, 40)]
    entries[7] = entries[2]
    tree = build_tree(points)
    assert sorted(tree.order) == list(range(2000)) and (tree.sums[0] == points.sum(axis=0)).all()
    right = squared_distances(points, entries).argmin(axis=1)
    assert (nearest_entries(tree, points, entries) == right).all()
    sums = sums_by_entry(tree, points, entries)
    assert (sums[:, -1] == np.bincount(right, minlength=40)).all()
    assert all((sums[e, :-1] == points[right == e].sum(axis=0)).all() for e in range(40))
    balls, *_ = owned_balls(tree, entries[:3])
    assert (tree.ends - tree.starts)[balls].max() > 100  # whole balls are settled at once
