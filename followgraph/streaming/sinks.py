"""Idempotent micro-batch sinks.

Each micro-batch writes into its own ``batch_id=<n>`` folder with overwrite, so
a batch replayed after a failure or restart replaces exactly what its first
attempt wrote. Together with the query's checkpoint (source offsets and
commits) this gives exactly-once tables on a plain file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.sources import formats


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def has_batches(spark: SparkSession, table: str) -> bool:
    return any(n.startswith("batch_id=") for n in formats.list_children(spark, table))


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batch folders of ``table`` (optionally only ``batch_id < before``)."""
    if not has_batches(spark, table):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    df = spark.read.schema(schema + ", batch_id bigint").parquet(table)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df
