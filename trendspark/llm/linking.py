"""Components of groups of rows, found by comparing rows in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.bytes_text import shingle_sets, text_slices
from trendspark.llm.components import connected_components
from trendspark.llm.grouping import key_groups
from trendspark.session import materialize

#: Rows, and their bytes, that are compared in one block.
BLOCK_ROWS, BLOCK_BYTES = 2_000, 32_000_000

EDGES = "src long, dst long"
Near = Callable[[int, np.ndarray], np.ndarray]


def spanning_forest(count: int, near: Near) -> Iterator[tuple[int, int]]:
    """Edges that join all rows which the relation ``near`` joins.

    ``near(i, alive)`` gives the rows marked in ``alive`` that are near row i.
    Rows already reached are not looked for again, so a group of copies costs
    one look at each row and not one at each pair.
    """
    alive = np.ones(count, dtype=bool)
    left = count
    for first in range(count):
        if not alive[first]:
            continue
        alive[first], left = False, left - 1
        reached = [first]
        while reached and left:
            at = reached.pop()
            found = near(at, alive)
            alive[found], left = False, left - len(found)
            for other in found.tolist():
                yield at, other
            reached.extend(found.tolist())


def edge_batch(ids: np.ndarray, edges: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["src", "dst"])


def linked_components(members: DataFrame, payload: DataFrame, link) -> DataFrame:
    """Smallest reachable id (``node, component``) over the links that ``link`` finds within groups.

    ``members`` has ``group``, ``id`` and ``bytes``; ``payload`` has what
    ``link`` compares, by ``id``.  ``link`` turns batches sorted by ``cell``
    into edges between rows of one cell.

    A group of up to one block is one cell.  The rows of a larger one are dealt
    to blocks, twice and differently, which joins copies however many they
    are.  Only rows outside the group's largest component then meet all its
    blocks, so every pair is either compared or already joined.
    """
    members = materialize(members)
    blocks = F.ceil(F.greatest(F.count("*") / F.lit(BLOCK_ROWS), F.sum("bytes") / F.lit(BLOCK_BYTES))).cast("int")
    large = materialize(members.groupBy("group").agg(blocks.alias("blocks")).where("blocks > 1"))

    def compared(dealt: DataFrame) -> DataFrame:
        return (dealt.join(payload, "id").repartition("cell").sortWithinPartitions("cell").mapInArrow(link, EDGES))

    def block(seed: int) -> F.Column:
        return F.pmod(F.xxhash64("id", "group", F.lit(seed)), F.col("blocks")).cast("int")

    if large.isEmpty():
        return connected_components(compared(members.select(F.xxhash64("group").alias("cell"), "id")))
    cells = F.when(F.col("blocks").isNull(), F.array(F.xxhash64("group"))).otherwise(
        F.array(*[F.xxhash64("group", F.lit(seed), block(seed)) for seed in (1, 2)]))
    dealt = members.join(large, "group", "left").select(F.explode(cells).alias("cell"), "id")
    found = materialize(connected_components(compared(dealt)))

    placed = members.join(large, "group").join(found, F.col("id") == F.col("node"), "left").select(
        "group", "id", "blocks", F.coalesce("component", "id").alias("part"))
    sizes = placed.groupBy("group", "part").agg(F.count("*").alias("size"), F.first("blocks").alias("blocks"))
    outside = F.sum("size") - F.max("size")
    apart = materialize(sizes.groupBy("group").agg(
        F.max_by("part", F.struct("size", "part")).alias("largest"),
        F.ceil(outside * F.first("blocks") / F.sum("size")).cast("int").alias("outer")).where("outer > 0"))
    if apart.isEmpty():
        return found
    outer = F.pmod(F.xxhash64("id", "group", F.lit(4)), F.col("outer")).cast("int")

    def numbers(column: str) -> F.Column:
        return F.sequence(F.lit(0), F.col(column) - 1)

    met = F.transform(numbers("outer"), lambda c: F.xxhash64("group", block(1), c))
    meets = F.when(F.col("part") == F.col("largest"), F.array().cast("array<bigint>")).otherwise(
        F.transform(numbers("blocks"), lambda b: F.xxhash64("group", b, outer)))
    crossed = placed.join(apart, "group").select(F.explode(F.array_union(met, meets)).alias("cell"), "id")
    joined = found.select(F.col("node").alias("src"), F.col("component").alias("dst"))
    return connected_components(joined.union(compared(crossed)))


def shared_groups(sets: DataFrame, keys: str, row_bytes: int) -> DataFrame:
    """Sets dealt to the keys that they share with others (``group, id, bytes``).

    ``sets`` has an ``id`` and an array of keys.  Of keys held by the same sets one serves.
    """
    placed = sets.select(F.explode(keys).alias("group"), "id")
    held = placed.groupBy("group").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("sum"),
                                       F.min("id").alias("least")).where("size > 1")
    serving = materialize(held.groupBy("size", "sum", "least").agg(F.min("group").alias("group")).select("group"))
    return placed.join(serving, "group").select("group", "id", F.lit(row_bytes).alias("bytes"))


def verified_components(described: DataFrame, classes: DataFrame, clusters: DataFrame, texts: DataFrame, size: int,
                        percent: int) -> DataFrame:
    """``id, n_shingles, component_id`` of every described row, with the links in ``clusters`` verified on full sets.

    ``classes`` names the row that stands for each set (``set_key, id``, and ``bytes`` of its text).
    """
    weights = classes.groupBy("id").agg(F.max("bytes").alias("bytes"))
    waiting = clusters.join(weights, F.col("node") == F.col("id")).select(F.col("component").alias("group"), "id", "bytes")
    labels = linked_components(waiting, texts, _alike(size, percent))
    rows = (described.select("id", "n_shingles", "set_key")
            .join(classes.select("set_key", F.col("id").alias("first")), "set_key", "left")
            .join(labels, F.col("first") == F.col("node"), "left"))
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.coalesce("component", "first"))
    return rows.select("id", "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))


def _alike(size: int, percent: int):
    """Links between texts (column ``text``) whose full sets of ``size``-word shingles are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "cell"):
            if group.num_rows < 2:
                continue
            sets = []
            for part in text_slices(group["text"]):
                hashes, offsets = shingle_sets(part, size)
                sets += [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            sizes = np.array([len(x) for x in sets])

            def near(i: int, alive: np.ndarray) -> np.ndarray:
                low, high = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
                close = np.flatnonzero(alive & (100 * low >= percent * high))
                found = [close[:0]]
                for some in np.split(close, range(256, len(close), 256)) if len(close) else ():
                    joined = np.concatenate([sets[j] for j in some])
                    place = np.searchsorted(sets[i], joined)
                    place[place == sizes[i]] = 0
                    hits = np.concatenate([[0], np.cumsum(sets[i][place] == joined)])
                    ends = np.cumsum(sizes[some])
                    common = hits[ends] - hits[ends - sizes[some]]
                    found.append(some[100 * common >= percent * (sizes[i] + sizes[some] - common)])
                return np.concatenate(found)

            edges = list(spanning_forest(len(sets), near))
            if edges:
                yield edge_batch(group["id"].to_numpy(), edges)
    return run
