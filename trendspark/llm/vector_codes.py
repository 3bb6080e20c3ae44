"""Compressed vector codes: every part of a vector as the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from trendspark.llm.ball_trees import BallTree, build_tree, nearest_entries, sums_by_entry
from trendspark.llm.vectors import floored, matrix, stored, summed, usable

#: Vectors whose parts share one tree each.
SHARD_ROWS = 2_048
#: Labels up to which their errors are sent to every task; more are joined by a shuffle.
BROADCAST_LABELS = 100_000

_PARTS = [f.name for f in fields(BallTree)]
_TREES = ArrayType(StructType([StructField(name, BinaryType()) for name in _PARTS]))
_ARROW_TREES = pa.list_(pa.struct([(name, pa.binary()) for name in _PARTS]))


def _shards(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """Rows in shards of bounded size, one row per shard, with a tree over each part of its vectors.

    Shards are cut from each partition as it is read, so no row is shuffled
    and no value can gather in one shard.
    """
    schema = (StructType().add("ids", ArrayType(rows.schema["id"].dataType)).add("labels", ArrayType(rows.schema["label"].dataType))
              .add("points", "binary").add("trees", _TREES))

    def shard(held: pa.Table) -> pa.RecordBatch:
        points = matrix(held["x"].combine_chunks(), width).astype(np.int64)
        trees = [build_tree(p).pack() for p in np.split(points, parts, axis=1)]

        def one(name: str) -> pa.Array:
            values = held[name].combine_chunks()
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        return pa.RecordBatch.from_arrays([one("id"), one("label"), pa.array([points.tobytes()], pa.binary()), pa.array([trees], _ARROW_TREES)],
                                          ["ids", "labels", "points", "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                room = SHARD_ROWS - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == SHARD_ROWS:
                    yield shard(pa.Table.from_batches(held))
                    held = []
        if held:
            yield shard(pa.Table.from_batches(held))

    return stored(rows.mapInArrow(run, schema))


def _read_shards(batches: Iterator[pa.RecordBatch], width: int, parts: int):
    """Each shard's row with the points and the tree of every part."""
    for batch in batches:
        for i in range(batch.num_rows):
            points = np.frombuffer(batch["points"][i].as_py(), dtype=np.int64).reshape(-1, width)
            trees = [BallTree.unpack(t, width // parts) for t in batch["trees"][i].as_py()]
            yield batch.slice(i, 1), list(zip(np.split(points, parts, axis=1), trees))


def fit_codebooks(shards: DataFrame, start: np.ndarray, parts: int, rounds: int) -> np.ndarray:
    """Codebooks (parts x entries x positions) after some rounds of assigning parts and moving entries to their means.

    Means are rounded down; entries that no part is nearest to stay.  Tasks
    send sums and numbers of parts by entry, so the driver holds codebooks only.
    """
    entries, width = start.shape
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            held = np.zeros((parts, entries, width // parts + 1), dtype=np.int64)
            for _, cut in _read_shards(batches, width, parts):
                held += np.stack([sums_by_entry(tree, points, book) for (points, tree), book in zip(cut, books)])
            yield pa.RecordBatch.from_arrays([pa.array([held.ravel()])], ["held"])

        totals = summed(shards.mapInArrow(run, "held array<long>")).reshape(parts, entries, -1)
        sums, counts = totals[:, :, :-1], totals[:, :, -1:]
        books = np.where(counts > 0, sums // np.maximum(1, counts), books)
    return books


def _coded(shards: DataFrame, books: np.ndarray) -> DataFrame:
    """Id, label, code and squared error of every vector."""
    parts, _, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, cut in _read_shards(batches, parts * size, parts):
            nearest = [nearest_entries(tree, points, book) for (points, tree), book in zip(cut, books)]
            error = sum(((points - book[n]) ** 2).sum(axis=1) for (points, _), book, n in zip(cut, books, nearest))
            codes = np.column_stack(nearest).astype(np.uint8).tobytes().hex()
            step = 2 * parts
            yield pa.RecordBatch.from_arrays([
                row["ids"].flatten(), row["labels"].flatten(),
                pa.array([codes[i : i + step] for i in range(0, len(codes), step)]), pa.array(error)],
                ["id", "label", "code", "error"])

    schema = StructType().add("id", shards.schema["ids"].dataType.elementType).add(
        "label", shards.schema["labels"].dataType.elementType).add("code", "string").add("error", "long")
    return shards.mapInArrow(run, schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: float = 1024.0,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Code every vector by the nearest codebook entry of each of its parts (product quantization).

    Components become the integers floor(``scale`` * x), and vectors are cut
    into ``parts`` equal consecutive parts.  The codebook of a part position
    starts as that part of the vectors with the smallest ids, at most
    ``entries`` (up to 256), and is fitted to all vectors in ``rounds`` steps.
    Squared distances, which must fit 64 bits, are exact; ties go to the lower
    entry.  Returns one row per vector: the id, ``code`` (two hex digits per
    part), ``error`` (squared distance to the coded vector), ``label_error``
    (errors summed over equal labels, null labels together) and
    ``codebooks_sha256``.

    Entries are compared with whole balls of a metric tree at a time, and a
    ball that has one nearest entry adds its cached sum.

    Rows whose vector is null or holds null or non-finite components are left
    out.  A shorter vector counts as ending in zeros.  Rows with equal ids all
    stay and rank by their vectors; null ids rank last.  Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), floored(F.col(vector_col), scale).alias("x"))
    width = -(-max(1, rows.agg(F.max(F.size("x"))).first()[0] or 0) // parts) * parts
    least = rows.select("x", "id").orderBy(F.asc_nulls_last("id"), "x").limit(min(entries, 256)).collect()  # the first codebook
    start = np.array([r["x"] + [0] * (width - len(r["x"])) for r in least], dtype=np.int64).reshape(-1, width)
    shards = _shards(rows, width, parts)
    books = fit_codebooks(shards, start, parts, rounds if len(start) else 0)
    coded = stored(_coded(shards, books))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    errors = stored(errors)
    if errors.count() <= BROADCAST_LABELS:
        errors = F.broadcast(errors)
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
