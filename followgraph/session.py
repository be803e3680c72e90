"""Session helpers: the shared checkpoint folder, lineage cuts and output folders."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage into it and jobs without an explicit output
    path write there. The folder must be visible to every executor, so it is read
    from the session and never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session: every executor shares this host's file system.
        configured = tempfile.mkdtemp(prefix="followgraph-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one job's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return the copy.

    The checkpointed plan keeps the output partitioning of ``df``, so a state
    table hash-partitioned by its key stays co-partitioned across rounds.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def next_round(df: DataFrame) -> DataFrame:
    """``cut_lineage`` for a table that every round of a job builds from the last round's.

    A checkpoint keeps the estimated size of ``df``. For a join that is the product of
    both sides, so a table that each round joins with itself soon has an estimate of
    millions of digits, which fills the driver's memory and stops planning. The rows are
    therefore cached while they are written: a cached table has its true size.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cut_lineage(cached)
    finally:
        cached.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def static_planning(spark: SparkSession):
    """Plan the rounds of an iterative job statically, then restore the settings.

    Adaptive execution re-plans each query and its checkpoints lose their hash
    partitioning, so every round would reshuffle tables that are already laid
    out by key. Inside this block adaptive execution is off, and broadcasts
    happen only where a join hints them for data of proven size (size estimates
    of checkpointed round tables compound and cannot be trusted).
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def release(df: DataFrame) -> None:
    """Delete the files behind a table that ``cut_lineage`` returned and no later step reads.

    Jobs of many rounds call it once the next round is written, so that the shared
    folder holds a few rounds instead of all of them.
    """
    spark = df.sparkSession
    file = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if file.isDefined():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
