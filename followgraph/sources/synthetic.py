"""The chain graph used to exercise PageRank on a known structure.

``k`` chains of ``k`` users with ids ``1..k*k``: each user follows the next one
in its chain, and the last user of every chain follows the sink vertex 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SINK = 0


def chain_graph(spark: SparkSession, k: int) -> DataFrame:
    """``(src, dst)`` edges of the ``k`` by ``k`` chain graph, generated in parallel."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ids = spark.range(1, k * k + 1).select(F.col("id").alias("src"))
    return ids.select(
        "src", F.when(F.col("src") % F.lit(k) == 0, F.lit(SINK)).otherwise(F.col("src") + 1).cast("bigint").alias("dst")
    )
