"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the written table.

    Later steps read the files, so a lost executor never costs the work before them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of keys that may be broadcast; longer lists are joined by shuffle.
BROADCAST_KEYS = 1_000_000


def without(docs: DataFrame, dropped: DataFrame, **keys: Column) -> DataFrame:
    """``docs`` without the rows whose ``keys`` are listed in ``dropped``.

    ``keys`` says how each column of ``dropped`` is computed from ``docs``; nulls
    match nulls. The list is written first, so its length is known: a short one
    is broadcast and the documents stay where they are.
    """
    dropped = stored(dropped.select(*[F.col(k).alias(f"__drop_{k}") for k in keys]), "dropped")
    listed = F.broadcast(dropped) if dropped.count() <= BROADCAST_KEYS else dropped
    same = reduce(Column.__and__, [keys[k].eqNullSafe(F.col(f"__drop_{k}")) for k in keys])
    return docs.join(listed, same, "left_anti")
