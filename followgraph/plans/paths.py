"""Single-source shortest paths with one canonical path per user.

The canonical predecessor of a user at distance d is its smallest in-neighbour
at distance d - 1; its path lists predecessors nearest first and ends at the
source (the source's own path is ``[source]``). The search keeps each user's
chain (itself, then its path), so a path is the parent's chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.operators.adjacency import adjacency_list
from followgraph.plans.bfs import bfs_levels, union_levels


def shortest_path_tree(edges: DataFrame, source: int) -> DataFrame:
    """``(id, distance, path)`` for every user reached from ``source``."""
    spark = edges.sparkSession
    src = spark.range(1).select(F.lit(source).cast("bigint").alias("source"))
    return union_levels(bfs_levels(edges, src, with_chain=True)).select("id", "distance", "path")


def path_state(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """``(id, neighbors, distance, path)`` for users with an out-edge or reached.

    ``neighbors`` is null for users without out-edges; ``distance`` and ``path``
    are null for unreached users.
    """
    adj = adjacency_list(edges)
    return adj.join(tree, "id", "full_outer").select("id", "neighbors", "distance", "path")


def shortest_paths_from_source(edges: DataFrame, source: int) -> DataFrame:
    return path_state(edges, shortest_path_tree(edges, source))


def follow_path_between(edges: DataFrame, source: int, target: int) -> DataFrame:
    """One row ``(source, target, distance, route)``; route walks from source to target.

    The search stops at the level that reaches the target; the route is the
    reverse of the target's chain (itself, then its canonical predecessors).
    """
    spark = edges.sparkSession
    src = spark.range(1).select(F.lit(source).cast("bigint").alias("source"))
    goal = spark.range(1).select(
        F.lit(source).cast("bigint").alias("source"), F.lit(target).cast("bigint").alias("id")
    )
    levels = bfs_levels(edges, src, with_chain=True, stop_when=goal)
    found = union_levels(levels).where(F.col("id") == F.lit(target))
    row = spark.range(1).select(
        F.lit(source).cast("bigint").alias("source"), F.lit(target).cast("bigint").alias("target")
    )
    return row.join(
        found.select(
            F.col("id").alias("target"),
            "distance",
            F.when(F.col("distance") == 0, F.array("id")).otherwise(F.reverse("chain")).alias("route"),
        ),
        "target",
        "left",
    ).select("source", "target", "distance", "route")
