import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, texts
from trendspark.llm import repeated_passages as module
from trendspark.llm.jobs import repeated_passages
from trendspark.llm.repeated_passages import remove_repeats
from trendspark.llm.suffix_arrays import byte_words, common_prefixes, found_in, suffix_array


def brute_force(values, length):
    raws = [(v or "").encode() for v in values]
    seen = Counter(r[s : s + length] for r in raws for s in range(len(r) - length + 1))
    for i, raw in enumerate(raws):
        covered = np.zeros(len(raw) + 1, dtype=bool)
        for s in range(len(raw) - length + 1):
            if seen[raw[s : s + length]] > 1:
                covered[s : s + length] = True
        spans = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        yield i, len(raw), int(covered.sum()), spans, bytes(b for b, c in zip(raw, covered) if not c)


@pytest.mark.parametrize("length,block", [(400, 1000), (60, 1000), (60, 2)])
def test_removal_matches_brute_force(spark, monkeypatch, length, block):
    monkeypatch.setattr(module, "BLOCK_STRETCHES", block)  # 2: shards of one landmark are merged by binary search
    values = texts()
    found = remove_repeats(documents(spark, values), length).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert sorted((*r[:4], bytes(r[4])) for r in found.collect()) == list(brute_force(values, length))


def test_whole_characters_leave_valid_text(spark):
    rng = random.Random(2)
    passage = "é" * 40
    values = [f"{'ab'[i % 2]}{rng.random()}ü{passage}à{rng.random()}" for i in range(4)] + ["x" + "éè" * 50, "èé" * 50]
    found = remove_repeats(documents(spark, values), 61, whole_characters=True).collect()
    for row in found:
        bytes(row.kept).decode()
        assert len(row.kept) == row.n_bytes - row.n_removed
        assert row.n_removed > 0


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "abc" * 50, 1), (1, "abc" * 50, 2), (None, "xyz" * 5, 3), (None, None, 4)],
                                 "doc_id long, text string, kept int")
    found = {(r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeats(docs, 100).collect()}
    assert found == {(1, 150, 150), (None, 15, 0), (None, 0, 0)}
    assert remove_repeats(docs.limit(0), 100).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.text("a\0b", min_size=1, max_size=200), st.integers(1, 9))
def test_suffix_arrays(text, length):
    raw = text.encode()
    words = byte_words(np.frombuffer(raw, dtype=np.uint8))
    order, rank = suffix_array(words)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    assert (rank[order] == np.arange(len(raw))).all()

    def shared(i, j):
        return next((k for k in range(length) if raw[i + k : i + k + 1] != raw[j + k : j + k + 1] or i + k == len(raw)), length)

    expected = [0] + [shared(a, b) for a, b in zip(order[1:], order[:-1])]
    assert common_prefixes(words, order, rank, length).tolist() == expected
    queries = np.arange(len(raw) - length + 1)
    if len(queries):
        low, high = found_in(words, order, queries, length)
        assert (high - low).tolist() == [sum(raw[i : i + length] == raw[q : q + length] for i in range(len(raw))) for q in queries]


def test_stored_documents_come_back_without_their_repeats(spark, tmp_path):
    shared = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))  # made-up text of over 400 bytes
    docs = [(1, f"first {shared} one"), (2, f"then {shared} two"), (3, "alone é"), (4, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r["text"] for i, r in rows.items()} == {1: "firstone", 2: "thentwo", 3: "alone é", 4: ""}
    assert rows[1]["kept_sha256"] == hashlib.sha256(b"firstone").hexdigest()
