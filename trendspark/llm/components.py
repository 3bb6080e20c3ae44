"""Connected components of an edge table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.session import materialize


def _dealt(minima: DataFrame) -> DataFrame:
    """The rows dealt out evenly, so that a join must shuffle them by itself.

    Adaptive execution splits a hub's rows only between two such shuffles, not
    beside an aggregate that the same key has placed already.
    """
    return minima.repartition(int(minima.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = _dealt(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least")))
    return (both.join(least, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = _dealt(down.groupBy("src").agg(F.min("dst").alias("least")))
    moved = down.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.union(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node id for every node of ``edges`` (src, dst).

    Returns ``node, component``; nodes are the ends of edges between two
    different nodes.  Each pass is two aggregates with map-side minima and two
    joins, whose tasks adaptive execution can split at a hub.  The number of
    passes grows with the logarithm of the longest chain.
    """
    edges = materialize(edges.where("src <> dst").select("src", "dst").distinct())
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                edges.select("dst", "dst").distinct())
        state = now
