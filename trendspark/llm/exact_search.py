"""Exact search for the largest inner products by columnar branch and bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.grouping import key_groups

#: Candidates and queries that meet in one cell, and dimensions added up between two prunings.
SHARD_ROWS, QUERY_ROWS, BLOCK_DIMENSIONS = 4_096, 1_024, 8


def _columns(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as a matrix with one row per dimension; missing components are 0."""
    rows = rows.combine_chunks()
    offsets = rows.offsets.to_numpy()
    values = rows.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    matrix = np.zeros((width, len(sizes)), dtype=np.int64)
    row_of = np.repeat(np.arange(len(sizes)), sizes)
    matrix[np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes), row_of] = values
    return matrix


def _remaining_mass(columns: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector from each dimension block on; the last row is 0."""
    squares = columns.astype(np.float64) ** 2
    ahead = np.concatenate([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, columns.shape[1]))])
    return np.sqrt(ahead)


def best_in_shard(columns: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
                  mass: np.ndarray, query_mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` largest inner products with ``query`` (ties: smaller id), without the row ``own``.

    Scores grow by one block of dimensions at a time.  What a candidate can
    still gain or lose is at most the product of the remaining lengths, so
    candidates whose best case is below the k-th worst case are dropped.
    """
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), dtype=columns.dtype)
    for start in range(0, len(query), BLOCK_DIMENSIONS):
        stop = min(start + BLOCK_DIMENSIONS, len(query))
        block = columns[start:stop]
        scores = scores + query[start:stop] @ (block if len(alive) == block.shape[1] else block[:, alive])
        if len(alive) > k and stop < len(query):
            reach = mass[stop][alive] * (query_mass[stop] * (1 + 1e-9)) + np.abs(scores) * 1e-12 + 1e-6  # and rounding
            worst = scores - reach
            bar = np.partition(worst, len(worst) - k)[len(worst) - k]
            stay = scores + reach >= bar
            alive, scores = alive[stay], scores[stay]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best].astype(np.int64)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in key_groups(batches, "cell"):
            asks = cell["asks"].to_numpy(zero_copy_only=False)
            sizes = np.concatenate([np.diff(c.offsets.to_numpy()) for c in cell["vector"].chunks])
            columns = _columns(cell["vector"], int(sizes.max(initial=0)))
            largest = float(np.abs(columns).max(initial=0))
            if largest * largest * max(1, len(columns)) < 2.0**52:
                columns = columns.astype(np.float64)  # still exact, and faster
            ids = cell["id"].to_numpy()
            own, queries = columns[:, ~asks], columns[:, asks]
            mass, query_mass = _remaining_mass(own), _remaining_mass(queries)
            found = [best_in_shard(own, ids[~asks], queries[:, i], query, k, mass, query_mass[:, i])
                     for i, query in enumerate(ids[asks])]
            if found:
                counts = [len(x) for x, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids[asks], counts)), pa.array(np.concatenate([x for x, _ in found])),
                    pa.array(np.concatenate([s for _, s in found]))], ["query_id", "id", "score"])
    return run


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner product.

    Components become the integers floor(``scale`` * x), so scores are exact
    (they must fit 64 bits).
    Returns ``query_id, rank`` (from 1), ``id_col, score``; ties go to the
    smaller id, and there are fewer rows if there are fewer candidates.

    Rows with a null id or vector, or with null or non-finite components, take
    no part.  A shorter vector counts as ending in zeros.  Rows under a
    repeated id are all candidates, none of them for its own id; as a query
    the id is asked once, with its smallest vector.

    Queries and candidates meet in cells of bounded size, each pair of a query
    block and a candidate shard once, and each cell returns ``k`` rows a query.
    """
    usable = F.col(vector_col).isNotNull() & ~F.coalesce(F.exists(
        vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    rows = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = count // SHARD_ROWS + 1, asking // QUERY_ROWS + 1

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    candidates = rows.select("id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
                             numbers(blocks).alias("block"))
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).select(
        "id", "vector", F.lit(True).alias("asks"), numbers(shards).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    best = (candidates.union(queries).withColumn("cell", F.col("shard") * blocks + F.col("block"))
            .repartition(min(shards * blocks, 100_000), "cell").sortWithinPartitions("cell").select("cell", "id", "asks", "vector")
            .mapInArrow(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
