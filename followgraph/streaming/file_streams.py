"""Streaming ingest of raw edge files.

Delivered lines arrive as ``(file_name, line_no, line)`` rows, the lines of a
file together. Each micro-batch is classified with the same rules as the batch
parser and written to ``<out>/edges`` and ``<out>/quarantine`` under its own
batch folder. The file source records which input files were consumed in the
checkpoint, so a restart never reads a finished file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.session import scratch_path
from followgraph.sources import lines
from followgraph.sources.formats import file_stream
from followgraph.streaming.event_streams import _run
from followgraph.streaming.sinks import read_batches, write_batch

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def ingest_edge_files(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    stream = file_stream(spark, LINE_SCHEMA, source, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = lines.classify_edge_lines(batch).persist()
        write_batch(
            classified.where(F.col("kind") == lines.EDGE).select("file_name", "line_no", "follower", "followee"),
            f"{out}/edges",
            batch_id,
        )
        write_batch(
            classified.where(F.col("kind") == lines.QUARANTINED).select("file_name", "line_no", "line", "reason"),
            f"{out}/quarantine",
            batch_id,
        )
        classified.unpersist()

    _run(stream.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return read_batches(
        spark, f"{out}/edges", "file_name string, line_no bigint, follower bigint, followee bigint"
    ).drop("batch_id")


def stream_edge_file_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest_edge_files(spark, f"{root}/follow_lines.parquet", out or scratch_path(spark, "edge-stream"))
