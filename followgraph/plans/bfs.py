"""Breadth-first search along follow edges from many sources at once.

All sources travel together in one DataFrame keyed by ``(source, id)``. Each
round joins the frontier to the out-edges, drops pairs already visited and
checkpoints the new frontier, so plans never grow with the depth.

Physical layout, chosen once and reused by every round:

* the distinct edge pairs are salted on hot followers (a user following a large
  share of the graph is split over several buckets), hash-partitioned by
  ``(src, salt)`` and checkpointed; a round then shuffles only the frontier;
* the visited set is hash-partitioned by ``(source, id)`` and checkpointed, and
  each round's candidates are shuffled to the same layout, so the anti join
  never reshuffles the visited set. Its tables are merged as they pile up, so
  a round reads few of them however deep the search is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark import StorageLevel
from pyspark.sql import functions as F

from followgraph.functions.skew import hot_keys
from followgraph.session import cut_lineage, next_round, shuffle_partitions, static_planning


@dataclass
class SearchGraph:
    """Distinct edge pairs laid out for repeated frontier joins."""

    edges: DataFrame  # (src, salt, dst) and what edges carry, hash-partitioned by (src, salt)
    hot: DataFrame  # (src, __buckets) of salted followers; small by construction
    partitions: int


def prepare_search_graph(edges: DataFrame, partitions: int | None = None, carry: tuple[str, ...] = ()) -> SearchGraph:
    parts = partitions or shuffle_partitions(edges.sparkSession)
    pairs = edges.select("src", "dst", *carry).distinct()
    hot = cut_lineage(hot_keys(pairs, "src", parts))
    salted = (
        pairs.join(F.broadcast(hot.withColumnRenamed("src", "__h")), F.col("src") == F.col("__h"), "left")
        .select(
            "src",
            F.when(F.col("__buckets").isNotNull(), F.pmod(F.xxhash64("src", "dst"), F.col("__buckets")))
            .otherwise(F.lit(0))
            .cast("int")
            .alias("salt"),
            "dst",
            *carry,
        )
        .repartition(parts, "src", "salt")
        .sortWithinPartitions("src", "salt")
    )
    # a loop invariant with a short lineage: kept in memory and on disk with its
    # partitioning and order (so round joins merge instead of sorting it again),
    # and recomputed from the source if an executor is lost
    return SearchGraph(salted.persist(StorageLevel.MEMORY_AND_DISK), hot, parts)


def spread(frontier: DataFrame, graph: SearchGraph, *carry: str) -> DataFrame:
    """``(source, src, salt, *carry)``: frontier rows, those of a salted follower once per bucket."""
    hot = F.broadcast(graph.hot.withColumnRenamed("src", "__h"))
    buckets = F.when(F.col("__buckets").isNotNull(), F.sequence(F.lit(0), F.col("__buckets") - 1))
    return frontier.join(hot, F.col("id") == F.col("__h"), "left").select(
        "source", F.col("id").alias("src"), *carry, F.explode(buckets.otherwise(F.array(F.lit(0)))).alias("salt")
    )


def expand(frontier: DataFrame, graph: SearchGraph) -> DataFrame:
    """``(source, id, parent, salt)``: out-neighbours of frontier rows ``(source, id)``.

    Frontier rows of a salted follower meet every bucket of its edges; ``salt``
    is the bucket that held the edge.
    """
    f = spread(frontier, graph).repartition(graph.partitions, "src", "salt")
    return f.join(graph.edges, ["src", "salt"]).select("source", F.col("dst").alias("id"), F.col("src").alias("parent"), "salt")


#: So many visited tables of one generation are merged into one of the next.
MERGED_AT_ONCE = 4


class Visited:
    """The ``(source, id)`` pairs reached so far, in a few tables laid out alike.

    Every level adds a table. ``MERGED_AT_ONCE`` tables of the same generation
    become one of the next, so their number grows with the logarithm of the
    depth, and so does how often a pair is written again.
    """

    def __init__(self, partitions: int):
        self.partitions = partitions
        self.tables: list[tuple[int, DataFrame]] = []

    def add(self, level: DataFrame) -> None:
        self.tables.append((0, level.select("source", "id")))
        while len(last := self.tables[-MERGED_AT_ONCE:]) == MERGED_AT_ONCE and last[0][0] == last[-1][0]:
            merged = union_levels([t for _, t in last]).repartition(self.partitions, "source", "id")
            merged = cut_lineage(merged.sortWithinPartitions("source", "id"))
            self.tables[-MERGED_AT_ONCE:] = [(last[0][0] + 1, merged)]

    def leave_out(self, candidates: DataFrame) -> DataFrame:
        for _, table in self.tables:
            candidates = candidates.join(table, ["source", "id"], "left_anti")
        return candidates


def bfs_levels(
    edges: DataFrame,
    sources: DataFrame,
    max_depth: int | None = None,
    with_chain: bool = False,
    stop_when: DataFrame | None = None,
) -> list[DataFrame]:
    """Search from every ``source`` row; return the checkpointed levels 0, 1, 2, ...

    Level ``d`` holds ``(source, id, distance)`` for the users first reached at
    distance ``d``. With ``with_chain`` it also holds ``path``, the predecessors
    nearest first (the smallest in-neighbour at ``d - 1``, then its own path;
    ``[source]`` for the source) and ``chain`` (the user followed by its path).
    Every source has its level-0 row even without edges. The search ends when a
    level is empty, after ``max_depth`` levels if given, or once every
    ``(source, id)`` row of ``stop_when`` was reached.

    New candidates are anti-joined against the visited tables by merging, so a
    round shuffles only its candidates. Edges carry only the parent's id; its
    chain is fetched once for each user newly reached.
    """
    spark = edges.sparkSession
    with static_planning(spark):
        graph = prepare_search_graph(edges)
        parts = graph.partitions
        level0 = (
            sources.select(F.col("source").cast("bigint"), F.col("source").cast("bigint").alias("id"))
            .distinct()
            .withColumn("distance", F.lit(0).cast("bigint"))
        )
        if with_chain:
            level0 = level0.withColumn("path", F.array("id")).withColumn("chain", F.array("id"))
        frontier = cut_lineage(level0.repartition(parts, "source", "id").sortWithinPartitions("source", "id"))
        levels = [frontier]
        visited = Visited(parts)
        visited.add(frontier)
        missing = stop_when
        while max_depth is None or len(levels) <= max_depth:
            if missing is not None:
                missing = cut_lineage(missing.join(frontier.select("source", "id"), ["source", "id"], "left_anti"))
                if missing.isEmpty():
                    break
            found = expand(frontier, graph)
            if with_chain:
                found = found.groupBy("source", "id").agg(F.min(F.struct("parent", "salt")).alias("p"))
                found = with_paths(visited.leave_out(found), frontier, graph).repartition(parts, "source", "id")
            else:
                found = visited.leave_out(found.select("source", "id").distinct())
            found = found.withColumn("distance", F.lit(len(levels)).cast("bigint"))
            frontier = next_round(found.select(*frontier.columns).sortWithinPartitions("source", "id"))
            if frontier.isEmpty():
                break
            levels.append(frontier)
            visited.add(frontier)
    graph.edges.unpersist()
    return levels


def with_paths(reached: DataFrame, frontier: DataFrame, graph: SearchGraph) -> DataFrame:
    """``reached`` ``(source, id, p)`` with ``path``, its parent's chain, and ``chain``.

    The bucket of the chosen edge finds the parent, so the many users first
    reached through one hub are split as the hub's edges are.
    """
    parents = spread(frontier, graph, "chain").select(
        F.col("source").alias("__source"), "src", "salt", F.col("chain").alias("path")
    )
    same = (F.col("source") == F.col("__source")) & (F.col("p.parent") == F.col("src")) & (F.col("p.salt") == F.col("salt"))
    return reached.join(parents, same).select("source", "id", "path", F.concat(F.array("id"), "path").alias("chain"))


def union_levels(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def bfs_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``(source, id, distance)`` for every source and every user it reaches.

    ``sources`` has a ``source`` column. No depth cap.
    """
    return union_levels(bfs_levels(edges, sources)).select("source", "id", "distance")


def source_eccentricity(distances: DataFrame) -> DataFrame:
    """``(source, reached, eccentricity)`` from BFS distances."""
    return distances.groupBy("source").agg(
        F.count(F.lit(1)).alias("reached"), F.max("distance").alias("eccentricity")
    )


def distance_histogram(distances: DataFrame) -> DataFrame:
    """``(source, distance, users)``: users at each distance from each source."""
    return distances.groupBy("source", "distance").agg(F.count(F.lit(1)).alias("users"))


def sample_sources(edges: DataFrame, k: int, seed: int | None = None) -> DataFrame:
    """``(rank, source)``: the first ``k`` followers in seeded MD5 order, then by id.

    The order key is the lowercase hex MD5 of ``"<seed>:<id>"``; it depends on
    neither row order nor partitioning. The top-k runs per task before merging.
    """
    seed = k + 4 if seed is None else seed
    cands = edges.select(F.col("src").alias("source")).distinct()
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("source").cast("string")))
    top = cands.withColumn("__k", key).orderBy("__k", "source").limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy("__k", "source")).cast("int").alias("rank"), "source"
    )


def estimate_diameter(edges: DataFrame, k: int = 4, seed: int | None = None) -> DataFrame:
    """``(source, eccentricity, diameter_lower_bound)`` from ``k`` sampled sources."""
    srcs = sample_sources(edges, k, seed).select("source")
    ecc = source_eccentricity(bfs_distances(edges, srcs)).select("source", "eccentricity")
    bound = ecc.agg(F.max("eccentricity")).scalar()
    return ecc.withColumn("diameter_lower_bound", bound)


def round_progress(distances: DataFrame) -> DataFrame:
    """``(round, improved)`` for rounds 1 to eccentricity + 1 of a single-source search."""
    counts = distances.where(F.col("distance") > 0).groupBy("distance").agg(
        F.count(F.lit(1)).alias("improved")
    )
    last = distances.agg(F.max("distance").alias("ecc"))
    rounds = last.select(F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("ecc") + 1)).alias("distance"))
    return rounds.join(counts, "distance", "left").select(
        F.col("distance").cast("int").alias("round"),
        F.coalesce("improved", F.lit(0)).cast("bigint").alias("improved"),
    )


# Reference SQL (DuckDB dialect): distances by a recursive search over distinct
# pairs, bounded by depth 64 (far beyond the graphs' eccentricities), keeping
# the smallest distance per (source, id).
BFS_DISTANCES_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT follower AS src, followee AS dst FROM follows WHERE followee IS NOT NULL),
r(source, id, distance) AS (
  SELECT source_id, source_id, 0 FROM bfs_sources
  UNION
  SELECT r.source, p.dst, r.distance + 1 FROM r JOIN p ON r.id = p.src WHERE r.distance < 64
)
SELECT source, id, CAST(min(distance) AS BIGINT) AS distance FROM r GROUP BY source, id
"""

SOURCE_ECCENTRICITY_SQL = f"""
SELECT source, count(*) AS reached, max(distance) AS eccentricity FROM ({BFS_DISTANCES_SQL}) GROUP BY source
"""

DISTANCE_HISTOGRAM_SQL = f"""
SELECT source, distance, count(*) AS users FROM ({BFS_DISTANCES_SQL}) GROUP BY source, distance
"""

SAMPLE_BFS_SOURCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('12:' || CAST(src AS VARCHAR)), src) AS INTEGER) AS rank, src AS source
FROM (SELECT DISTINCT follower AS src FROM follows WHERE followee IS NOT NULL)
ORDER BY md5('12:' || CAST(src AS VARCHAR)), src LIMIT 8
"""
