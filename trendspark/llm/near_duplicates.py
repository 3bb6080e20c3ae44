"""Near-duplicate documents by MinHash signatures, banding and exact confirmation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.bytes_text import mix, shingle_sets, text_slices
from trendspark.llm.grouping import byte_rows, key_groups
from trendspark.llm.linking import edge_batch, linked_components, shared_groups, spanning_forest, verified_components
from trendspark.session import materialize

#: Minima per band and bands: a pair of similarity 0.8 shares no band once in 190,000 times.
BAND_ROWS, BANDS = 6, 40
MINIMA = BAND_ROWS * BANDS

_rng = np.random.default_rng(7)
_FACTORS = (_rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)[:, None]


def signature(hashes: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash function over a set of 64-bit hashes."""
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for a in range(0, len(keys), 2048):
        np.minimum(least, (_FACTORS * keys[a : a + 2048] + _SHIFTS).min(axis=1), out=least)
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per row and band."""
    parts = signatures.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(parts), 1))
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, offsets = shingle_sets(part, size)
                sets = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                signatures = np.array([signature(s) for s in sets], dtype=np.uint32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, part.rows),
                    pa.array(np.diff(offsets)),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, part.rows * BANDS + 1, BANDS, dtype=np.int32),
                                             pa.array(_band_keys(signatures).view(np.int64).ravel())),
                    pa.array([s.tobytes() for s in signatures.astype(np.uint8)], pa.binary()), pa.array(np.diff(part.offsets)),
                ], ["id", "n_shingles", "set_key", "bands", "sketch", "bytes"])
    return run


def _likely_links(least_equal: int):
    """Links between rows of a bucket whose sketches agree in at least so many minima."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "cell"):
            if group.num_rows < 2:
                continue
            sketches = byte_rows(group["sketch"], MINIMA)

            def near(i: int, alive: np.ndarray) -> np.ndarray:
                rows = np.flatnonzero(alive)
                return rows[(sketches[rows] == sketches[i]).sum(axis=1) >= least_equal]

            edges = list(spanning_forest(len(sketches), near))
            if edges:
                yield edge_batch(group["id"].to_numpy(), edges)
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (true for that smallest id).  Words are runs of bytes other than
    ASCII white space, compared without ASCII case.

    Equal sets are first reduced to one representative.  Banded MinHash
    buckets propose pairs, sketches of the minima discard the unlikely ones,
    and full shingle sets confirm the rest.  Buckets and clusters of any size
    are compared in bounded blocks and give spanning forests, never all pairs.

    Documents without words (null and empty texts included) have no shingles
    and stay alone.  Repeated rows get equal results; different texts under one
    id are linked as one document.  A row without an id is never linked: its
    component is null and it is kept.  Further columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = materialize(docs.mapInArrow(
        _describe(shingle_words), "id long, n_shingles long, set_key binary, bands array<long>, sketch binary, bytes long"))
    classes = materialize(described.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("bands", "sketch", "bytes")]))
    spread = 4.5 * (percent / 100 * (1 - percent / 100) / MINIMA) ** 0.5
    clusters = linked_components(shared_groups(classes, "bands", MINIMA), classes.select("id", "sketch"),
                                 _likely_links(int(MINIMA * (percent / 100 - spread))))
    found = verified_components(described, classes, clusters, docs, shingle_words, percent)
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
