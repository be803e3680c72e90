"""Typed access to the project's Parquet tables.

``root`` is a folder holding ``<name>.parquet`` for each table. Edges are the
follows rows whose followee parsed; they are kept as a bag (repeats and
self-follows stay) because every count in the project is defined over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def follows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follows")


def edges_from_follows(follows_df: DataFrame) -> DataFrame:
    """The edge bag ``(src, dst)``: follows rows with a non-null followee.

    The null test reaches the Parquet scan as a pushed filter.
    """
    return follows_df.where(F.col("followee").isNotNull()).select(
        F.col("follower").alias("src"), F.col("followee").alias("dst")
    )


def edges(spark: SparkSession, root: str) -> DataFrame:
    return edges_from_follows(follows(spark, root))


def follow_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follow_events")


def follow_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follow_lines")


def adjacency_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "adjacency_lines")


def tally_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tally_lines")


def kmeans_seeds(spark: SparkSession, root: str, seed_set: str) -> list[float]:
    """The distinct starting centres of one named seed set, ascending.

    The seed table is a small parameter table; only the chosen set's distinct
    values reach the driver, and the count is checked before they do.
    """
    seeds = (
        read_table(spark, root, "kmeans_seeds")
        .where(F.col("seed_set") == seed_set)
        .select(F.col("centre").cast("double").alias("centre"))
        .distinct()
    )
    rows = seeds.orderBy("centre").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError(f"seed set {seed_set!r} holds more than 10000 centres")
    if not rows:
        raise ValueError(f"seed set {seed_set!r} has no centres")
    return [r.centre for r in rows]


def bfs_sources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bfs_sources")


def sample_source(spark: SparkSession, root: str, pick: str = "min") -> int:
    """The smallest (or largest) source id labelled ``sample``."""
    agg = F.min if pick == "min" else F.max
    row = (
        bfs_sources(spark, root)
        .where(F.col("label") == "sample")
        .agg(agg("source_id").alias("s"))
        .collect()[0]
    )
    if row.s is None:
        raise ValueError("bfs_sources holds no source labelled 'sample'")
    return int(row.s)
