"""Degree statistics over the edge bag ``(src, dst)``.

All counts are over edge rows: a repeated row counts again and a self-follow
counts on both sides. Aggregations run as partial (map-side) plus final hash
aggregates, so a celebrity followee holding a large share of the rows costs
one partial count per task rather than a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def endpoints(edges: DataFrame, side: str = "dst") -> DataFrame:
    """``(id)``: one endpoint of every edge row, repeats kept."""
    return edges.select(F.col(side).alias("id"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """The edge bag with every edge turned around."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def follower_counts(edges: DataFrame) -> DataFrame:
    """``(id, followers)``: edge rows per followee; users without followers get no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))


def following_counts(edges: DataFrame) -> DataFrame:
    """``(id, following)``: edge rows per follower (out-degree)."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("following"))


def max_followers(counts: DataFrame, column: str = "followers") -> DataFrame:
    """One row ``max_followers double``; null when ``counts`` is empty."""
    return counts.agg(F.max(F.col(column)).cast("double").alias("max_followers"))


def top_followed(edges: DataFrame, n: int = 100) -> DataFrame:
    """``(rank, id, followers, share)`` for the ``n`` most followed users.

    Ties go to the smaller id. The top-n is a ``TakeOrderedAndProject``: each
    task keeps its own n best rows, so only ``n * tasks`` rows are merged.
    """
    counts = follower_counts(edges)
    top = counts.orderBy(F.desc("followers"), F.asc("id")).limit(n)
    total = edges.agg(F.count(F.lit(1))).scalar()
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("followers"), F.asc("id")))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "id",
        "followers",
        (F.col("followers") / total).alias("share"),
    )


def follower_count_histogram(edges: DataFrame) -> DataFrame:
    """``(followers, users)``: how many users have each follower count."""
    return (
        follower_counts(edges)
        .groupBy("followers")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def vertices_without_followers(edges: DataFrame) -> DataFrame:
    """Distinct followers that nobody follows."""
    followers = edges.select(F.col("src").alias("id")).distinct()
    followed = edges.select(F.col("dst").alias("id")).distinct()
    return followers.join(followed, "id", "left_anti")


def vertices_without_following(edges: DataFrame) -> DataFrame:
    """Distinct followees that follow nobody: the dangling vertices."""
    followers = edges.select(F.col("src").alias("id")).distinct()
    followed = edges.select(F.col("dst").alias("id")).distinct()
    return followed.join(followers, "id", "left_anti")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each ``(src, dst)`` pair once; the explicit cleaning step."""
    return edges.select("src", "dst").distinct()


def weighted_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, mult)``: each pair once with the number of rows naming it."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """``(follower, followee, copies)`` for pairs present in two or more rows."""
    return (
        weighted_edges(edges)
        .where(F.col("mult") > 1)
        .select(
            F.col("src").alias("follower"),
            F.col("dst").alias("followee"),
            F.col("mult").alias("copies"),
        )
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b)`` with ``a < b`` where each follows the other.

    Both directions are keyed on the ordered pair, so the semi join shuffles on
    a two-column key that no single celebrity can skew.
    """
    forward = (
        edges.where(F.col("src") < F.col("dst"))
        .select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))
        .distinct()
    )
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b")
    )
    return forward.join(backward, ["user_a", "user_b"], "left_semi")


def graph_summary(follows_df: DataFrame) -> DataFrame:
    """One profiling row over the raw follows table.

    ``total_rows``, ``null_followee``, ``edges``, ``distinct_edges``,
    ``self_follows``, ``vertices``, ``no_out_edge``, ``no_followers`` and
    ``max_followers``. In- and out-degree tables are aggregated by user and
    joined once (full outer) to classify every vertex; the row-level counts
    and the distinct-pair count enter as scalar subqueries.
    """
    rows = follows_df.agg(
        F.struct(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("followee").isNull()).alias("null_followee"),
            F.count(F.col("followee")).alias("edges"),
            F.count_if(F.col("follower") == F.col("followee")).alias("self_follows"),
        )
    ).scalar()
    e = follows_df.where(F.col("followee").isNotNull()).select(
        F.col("follower").alias("src"), F.col("followee").alias("dst")
    )
    pairs = e.groupBy("src", "dst").agg(F.lit(1).alias("one")).agg(F.count(F.lit(1))).scalar()
    outd = following_counts(e).withColumnRenamed("following", "out_deg")
    ind = follower_counts(e).withColumnRenamed("followers", "in_deg")
    verts = outd.join(ind, "id", "full_outer").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("out_deg").isNull()).alias("no_out_edge"),
        F.count_if(F.col("in_deg").isNull()).alias("no_followers"),
        F.max("in_deg").alias("max_followers"),
    )
    return verts.select(
        rows.getField("total_rows").cast("bigint").alias("total_rows"),
        rows.getField("null_followee").cast("bigint").alias("null_followee"),
        rows.getField("edges").cast("bigint").alias("edges"),
        pairs.cast("bigint").alias("distinct_edges"),
        rows.getField("self_follows").cast("bigint").alias("self_follows"),
        F.col("vertices").cast("bigint"),
        F.col("no_out_edge").cast("bigint"),
        F.col("no_followers").cast("bigint"),
        F.col("max_followers").cast("bigint"),
    )


# Reference SQL (DuckDB dialect) stating what the degree queries return, used by
# the tests as an independent oracle over the same tables.
EDGES_SQL = "(SELECT follower AS src, followee AS dst FROM follows WHERE followee IS NOT NULL)"

FOLLOWER_COUNTS_SQL = f"SELECT dst AS id, count(*) AS followers FROM {EDGES_SQL} e GROUP BY dst"

FOLLOWING_COUNTS_SQL = f"SELECT src AS id, count(*) AS following FROM {EDGES_SQL} e GROUP BY src"

MAX_FOLLOWER_COUNT_SQL = (
    f"SELECT CAST(max(c) AS DOUBLE) AS max_followers FROM "
    f"(SELECT count(*) AS c FROM {EDGES_SQL} e GROUP BY dst)"
)

TOP_FOLLOWED_SQL = f"""
WITH c AS (SELECT dst AS id, count(*) AS followers FROM {EDGES_SQL} e GROUP BY dst),
     t AS (SELECT count(*) AS n FROM {EDGES_SQL} e)
SELECT CAST(row_number() OVER (ORDER BY followers DESC, id) AS INTEGER) AS rank, id, followers,
       followers / t.n AS share
FROM c, t ORDER BY followers DESC, id LIMIT 100
"""

FOLLOWER_COUNT_HISTOGRAM_SQL = f"""
SELECT followers, count(*) AS users FROM
  (SELECT count(*) AS followers FROM {EDGES_SQL} e GROUP BY dst) GROUP BY followers
"""

VERTICES_WITHOUT_FOLLOWERS_SQL = f"""
SELECT DISTINCT src AS id FROM {EDGES_SQL} e
WHERE src NOT IN (SELECT dst FROM {EDGES_SQL} f)
"""

VERTICES_WITHOUT_FOLLOWING_SQL = f"""
SELECT DISTINCT dst AS id FROM {EDGES_SQL} e
WHERE dst NOT IN (SELECT src FROM {EDGES_SQL} f)
"""

MUTUAL_FOLLOW_PAIRS_SQL = f"""
SELECT DISTINCT a.src AS user_a, a.dst AS user_b FROM {EDGES_SQL} a JOIN {EDGES_SQL} b
  ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

DUPLICATE_EDGE_REPORT_SQL = f"""
SELECT src AS follower, dst AS followee, count(*) AS copies FROM {EDGES_SQL} e
GROUP BY src, dst HAVING count(*) > 1
"""

DISTINCT_FOLLOW_EDGES_SQL = f"SELECT DISTINCT src AS follower, dst AS followee FROM {EDGES_SQL} e"

GRAPH_SUMMARY_SQL = f"""
WITH e AS {EDGES_SQL},
     o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src),
     i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst),
     v AS (SELECT coalesce(o.id, i.id) AS id, o.n AS o_n, i.n AS i_n
           FROM o FULL OUTER JOIN i ON o.id = i.id)
SELECT (SELECT count(*) FROM follows) AS total_rows,
       (SELECT count(*) FROM follows WHERE followee IS NULL) AS null_followee,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_follows,
       (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM v WHERE o_n IS NULL) AS no_out_edge,
       (SELECT count(*) FROM v WHERE i_n IS NULL) AS no_followers,
       (SELECT max(n) FROM i) AS max_followers
"""


def users(edges: DataFrame) -> DataFrame:
    """``(id)``: every user of any edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def connections(pairs: DataFrame) -> DataFrame:
    """``(id, followers, following, mutual)`` from distinct pairs ``(src, dst)``.

    ``mutual`` counts the other users that follow back. Each unordered pair
    yields one row per end, so one more aggregate completes the profile.
    """
    either = pairs.groupBy(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).agg(
        F.max((F.col("src") <= F.col("dst")).cast("bigint")).alias("up"),
        F.max((F.col("src") >= F.col("dst")).cast("bigint")).alias("down"),
    )
    other = F.col("low") != F.col("high")
    both = (other & (F.col("up") + F.col("down") == 2)).cast("bigint")

    def end(user: str, followed: str, follows: str) -> Column:
        values = {"id": user, "followers": followed, "following": follows}
        return F.struct(*[F.col(c).alias(name) for name, c in values.items()], both.alias("mutual"))

    low, high = end("low", "down", "up"), end("high", "up", "down")
    ends = either.select(F.inline(F.when(other, F.array(low, high)).otherwise(F.array(low))))
    return ends.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("followers", "following", "mutual")])


def reciprocity(edges: DataFrame) -> DataFrame:
    """``(id, following, followed_back, share)`` for every user who follows another one.

    Both directions of a pair meet in one aggregate over the unordered pair, so
    no join is needed and repeated rows count once.
    """
    pair = [F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")]
    pairs = edges.where("src <> dst").groupBy(*pair).agg(
        F.max(F.col("src") < F.col("dst")).alias("up"), F.max(F.col("src") > F.col("dst")).alias("down")
    )
    back = (F.col("up") & F.col("down")).cast("bigint")
    ends = F.array(
        F.when(F.col("up"), F.struct(F.col("low").alias("id"), back.alias("back"))),
        F.when(F.col("down"), F.struct(F.col("high").alias("id"), back.alias("back"))),
    )
    sides = pairs.select(F.explode(F.array_compact(ends)).alias("side"))
    return sides.groupBy("side.id").agg(
        F.count(F.lit(1)).alias("following"),
        F.sum("side.back").alias("followed_back"),
        F.avg("side.back").alias("share"),
    )


RECIPROCITY_BY_USER_SQL = """
WITH e AS (SELECT DISTINCT follower, followee FROM follows WHERE followee IS NOT NULL AND follower <> followee)
SELECT a.follower AS id, count(*) AS following, count(b.follower) AS followed_back,
       count(b.follower)::DOUBLE / count(*) AS share
FROM e a LEFT JOIN e b ON b.follower = a.followee AND b.followee = a.follower
GROUP BY a.follower
"""
