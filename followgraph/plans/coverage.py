"""Accounts whose followers together cover the most users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.session import cut_lineage, release

RESULT = "rank int, id bigint, followers bigint, added bigint, covered bigint"


def widest_reach(edges: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, id, followers, added, covered)``: up to ``k`` accounts, each adding the most users to those before.

    ``added`` counts an account's followers who follow none of the accounts chosen before it, and
    ``covered`` those who follow any chosen so far. Smaller ids win ties. The choice ends early
    when nobody is left to add. Follows of covered users are dropped after each choice, so
    every round counts fewer rows than the one before.
    """
    pairs = cut_lineage(edges.select("src", "dst").distinct())
    chosen, left = [], pairs
    for _ in range(k):
        best = left.groupBy("dst").count().orderBy(F.desc("count"), "dst").limit(1).collect()
        if not best:
            break
        chosen.append((best[0]["dst"], best[0]["count"]))
        reached = left.where(F.col("dst") == best[0]["dst"]).select("src")
        before, left = left, cut_lineage(left.join(reached, "src", "left_anti"))
        if before is not pairs:
            release(before)
    followers = dict(pairs.where(F.col("dst").isin([c for c, _ in chosen])).groupBy("dst").count().collect()) if chosen else {}
    rows, covered = [], 0
    for rank, (account, added) in enumerate(chosen, start=1):
        covered += added
        rows.append((rank, account, followers[account], added, covered))
    return edges.sparkSession.createDataFrame(rows, RESULT)
