"""Connected components of an edge table, with and without regard to direction.

Without it the number of rounds is logarithmic: every round hooks each vertex's larger neighbours, then its smaller ones, onto
the smallest vertex it knows (alternating large and small stars). Only minima
and joins on the vertex are involved, so a hub's neighbours are never gathered
in one row. The minima are checkpointed before the join: joined straight from
their aggregate, they would bind all links of a hub to the task that made its
minimum, while adaptive execution can split a join of two plain tables.

With direction, every vertex learns the smallest vertex that reaches it and the
smallest one that it reaches. Vertices for which both are the same form that
one's component. What is left can only be connected along edges whose ends agree
in both answers, and goes through the same step again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.session import cut_lineage, next_round


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    low = cut_lineage(low)
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    low = cut_lineage(edges.groupBy("a").agg(F.min("b").alias("low")))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every vertex with an edge; the component is its smallest id.

    Edges may repeat and point either way; self-loops count as a vertex of its
    own, edges with a null end are ignored. Ids may be of any orderable type.
    """
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    pairs = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    loops, stars = pairs.where("a = b"), pairs.where("a <> b")
    state = _state(stars)
    while state[0]:
        stars = next_round(_small_star(next_round(_large_star(stars))))
        state, before = _state(stars), state
        if state == before:
            break
    roots = stars.select(F.col("b").alias("a"), "b")
    return (
        stars.union(roots).union(loops)
        .groupBy(F.col("a").alias("id"))
        .agg(F.min("b").alias("component"))
    )


def _state(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal states mean an unchanged edge set."""
    return tuple(
        stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
    )


def _smallest_before(edges: DataFrame) -> DataFrame:
    """``(id, low)``: the smallest vertex from which a path leads to each vertex, itself included.

    Each round looks one edge back and then takes over what the vertex found so
    far has found itself, so the distance covered can double.
    """
    both = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    lows, total, before = both.select("id", F.col("id").alias("low")), None, ()
    while total != before:
        sent = edges.join(lows, F.col("a") == F.col("id")).select(F.col("b").alias("id"), "low")
        near = next_round(sent.union(lows).groupBy("id").agg(F.min("low").alias("low")))
        # only vertices that are not their own smallest have something to pass on
        further = near.where("low < id").toDF("via", "lower")
        lows = next_round(
            near.join(further, F.col("low") == F.col("via"), "left").select("id", F.coalesce("lower", "low").alias("low"))
        )
        total, before = lows.agg(F.sum(F.col("low").cast("decimal(38,0)"))).collect()[0][0], total
    return lows


def strong_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex on a cycle of several vertices.

    ``edges`` is ``(src, dst)``; two vertices share a component if each reaches
    the other, and its name is the smallest id in it. All other vertices are
    components of their own and get no row.
    """
    left = cut_lineage(edges.where("src <> dst").select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct())
    found = left.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    while not left.isEmpty():
        # a vertex without an edge in or out is on no cycle
        left = next_round(
            left.join(left.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
            .join(left.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
            .select("a", "b")
        )
        back = _smallest_before(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = next_round(
            _smallest_before(left).join(back.withColumnRenamed("low", "high"), "id").select(
                "id", F.struct("low", "high").alias("reach")
            )
        )
        closed = F.col("reach.low") == F.col("reach.high")
        found = found.union(ends.where(closed).select("id", F.col("reach.low").alias("component")))
        open_ends = ends.where(~closed)
        left = next_round(
            left.join(open_ends.toDF("a", "reach_a"), "a")
            .join(open_ends.toDF("b", "reach_b"), "b")
            .where("reach_a = reach_b")
            .select("a", "b")
        )
    return found


def graph_components(edges: DataFrame) -> DataFrame:
    """``(id, weak_component, strong_component)`` of every vertex of ``(src, dst)`` edges."""
    weak = connected_components(edges, "src", "dst")
    strong = strong_components(edges).withColumnRenamed("component", "strong")
    return weak.join(strong, "id", "left").select(
        "id", F.col("component").alias("weak_component"), F.coalesce("strong", "id").alias("strong_component")
    )
