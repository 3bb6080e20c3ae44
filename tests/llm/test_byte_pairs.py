import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.corpus import documents, texts
from trendspark.llm import byte_pairs as module
from trendspark.llm.byte_pairs import Encoder, RankBitmap, decode_ids, encode_texts, read_rank_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def published(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_random_texts_match(ranks, published):
    rng, encoder = random.Random(5), Encoder(ranks)
    signs = "ab c\n\t\r\x0b\x1c\x85\xa0 ​'stredAé漢字ñ½²٣🎉́.,!#\0"
    values = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    values += ["a" * 5000, "abcab" * 900, "漢字" * 999, "=-" * 500 + "=" * 700, " " * 3000, "<|endoftext|>"]
    for text, packed in zip(values, encoder.encode(values)):
        assert np.frombuffer(packed, dtype="<u4").tolist() == published.encode_ordinary(text)
        assert encoder.decode(packed) == text.encode()


def test_both_ways_of_merging_agree(ranks):
    encoder = Encoder(ranks)
    pieces = [w.encode() for t in texts() if t for w in t.split(" ") if w][:2000] + [b"aaaaaaaaab", b"x"]
    assert encoder.merge_many(pieces) == [encoder.merge_long(p) for p in pieces]


def test_round_trip_of_a_table(spark, ranks, monkeypatch):
    monkeypatch.setattr(module, "TEXT_CHARS", 500)
    docs = documents(spark).withColumnRenamed("source", "ids")
    found = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert len(found) == docs.count()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in found)
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_bitmap_gives_ranks_in_order():
    rng, bitmap = random.Random(6), RankBitmap(50_000)
    held = set()
    for _ in range(3000):
        rank = rng.randrange(50_000)
        held.add(rank)
        bitmap.add(rank)
        if rng.random() < 0.6:
            assert bitmap.first() == min(held)
            bitmap.discard(min(held))
            held.remove(min(held))
    assert bitmap.first() == min(held)
