"""Jaccard self-join of word n-gram sets: count-vector R-trees find the pairs, full sets verify them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.bytes_text import mix, shingle_sets, text_slices
from trendspark.llm.count_trees import GROUPS, CountTree, packed_counts, size_class, unpacked_counts
from trendspark.llm.grouping import key_groups
from trendspark.llm.linking import edge_batch, linked_components, shared_groups, spanning_forest, verified_components
from trendspark.session import materialize

#: Counters over all shingles of a corpus; they tell frequent shingles from rare ones.
COUNTERS = 1 << 16


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_counters(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles fall on each counter, over all texts.

    Each task adds up its own texts, then some tasks those of others, so the
    driver gets a few arrays of fixed length.
    """
    def packed(counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                held += np.bincount(_counter(shingle_sets(part, size)[0]), minlength=COUNTERS)
        yield packed(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for row in batch.column(0):
                held += np.frombuffer(row.as_py(), dtype=np.int64)
        yield packed(held)

    parts = texts.mapInArrow(count, "counts binary").repartition(16).mapInArrow(add, "counts binary").collect()
    return sum(np.frombuffer(r[0], dtype=np.int64) for r in parts)


def _describe(size: int, percent: int, counters: np.ndarray):
    """Per text: set size, digest of the set, group counts, and keys of its rarest shingles.

    Of two similar sets, each has a shared shingle among its rarest n -
    ceil(n * percent / 100) + 1, whatever the order of rarity, if it is the same for all.
    A key stands for a shingle and one of the size classes that a similar set may have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, offsets = shingle_sets(part, size)
                sizes = np.diff(offsets)
                row_of = np.repeat(np.arange(part.rows), sizes)
                order = np.lexsort((hashes, counters[_counter(hashes)], row_of))
                rare = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
                chosen = hashes[order][np.arange(len(hashes)) - offsets[:-1][row_of] < rare[row_of]]
                least = size_class(-(-sizes * percent // 100))
                classes = size_class(sizes) - least + 1
                of = np.repeat(np.repeat(np.arange(part.rows), rare), np.repeat(classes, rare))
                chosen = np.repeat(chosen, np.repeat(classes, rare))
                ends = np.append(0, np.cumsum(rare * classes))
                number = least[of] + (np.arange(len(chosen)) - ends[:-1][of]) % classes[of]
                keys = mix(chosen + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                counts, units = packed_counts(hashes, offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, part.rows), pa.array(sizes),
                    pa.array([hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest()
                              for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64))),
                    pa.array(counts, pa.binary()), pa.array(units), pa.array(np.diff(part.offsets))],
                    ["id", "n_shingles", "set_key", "rare", "counts", "unit", "bytes"])
    return run


def _near_counts(percent: int):
    """Links between sets of a cell that an R-tree over their counts cannot tell apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "cell"):
            if group.num_rows < 2:
                continue
            counts = unpacked_counts(group["counts"].to_pylist(), group["unit"].to_numpy())
            tree = CountTree(counts, group["n_shingles"].to_numpy(), percent)
            edges = list(spanning_forest(len(counts), tree.near))
            if edges:
                yield edge_batch(group["id"].to_numpy(), edges)
    return run


def similar_sets(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Join documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id reachable over links, itself included).
    Words are runs of bytes other than ASCII white space, compared without
    ASCII case; a text with fewer words than a shingle has its whole word
    sequence as the only one.

    Equal sets are joined first, and one row stands for them.  Similar sets
    share one of their rarest shingles, so each set is dealt to these.  There
    an R-tree over group counts finds the pairs that may be similar, and the
    full sets of what is linked so far confirm or part them.  No step has a
    cap, and no link is lost.

    Documents without words (null and empty texts included) stay alone.
    Repeated rows get equal results; different texts under one id are linked
    as one document.  A row without an id is never linked and has no
    component.  Further columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counters = shingle_counters(docs.select("text"), shingle_words)
    described = materialize(docs.mapInArrow(
        _describe(shingle_words, percent, counters),
        "id long, n_shingles long, set_key binary, rare array<long>, counts binary, unit long, bytes long"))
    classes = materialize(described.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "rare", "counts", "unit", "bytes")]))

    clusters = linked_components(shared_groups(classes, "rare", GROUPS), classes.select("id", "n_shingles", "counts", "unit"),
                                 _near_counts(percent))
    found = verified_components(described, classes, clusters, docs, shingle_words, percent)
    return found.withColumnRenamed("id", id_col)
