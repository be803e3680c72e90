"""Adjacency lists: the out-neighbours of each vertex as one sorted array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjacency_list(edges: DataFrame) -> DataFrame:
    """``(id, neighbors)``: out-neighbours ascending with repeats, per vertex with an out-edge.

    The array of one vertex is built in one task; that is the format's nature
    (one line per vertex). Iterative jobs in this package walk edge rows instead.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )
