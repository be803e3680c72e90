"""Text layouts exchanged with other tools, written and read with Spark.

No layout has a header. Writers default to ``errorifexists`` so that a job
never overwrites an earlier run's output.

=================  ==========================================
layout             example line
=================  ==========================================
csv                ``2,17``
tuples             ``(2,17)``
key/value (tsv)    ``2<TAB>17``
maximum            ``<TAB>17.0``
adjacency          ``1<TAB>2,3``
path state         ``4<TAB>5 2 2,1`` / ``5<TAB>null 3 4,2,1``
centres            ``7.6`` (one per line)
=================  ==========================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNREACHED = 9223372036854775807  # distance written for an unreached vertex
ERROR_IF_EXISTS = "errorifexists"


def _text(col: Column) -> Column:
    return col.cast("string")


def write_csv(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """Headerless comma-separated lines of all columns."""
    df.write.mode(mode).option("header", "false").csv(path)


def write_key_values(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """Headerless tab-separated lines of all columns."""
    df.write.mode(mode).option("header", "false").option("sep", "\t").csv(path)


def write_tuples(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """``(a,b)`` lines of the two columns of ``df``."""
    a, b = df.columns[:2]
    df.select(F.concat(F.lit("("), _text(F.col(a)), F.lit(","), _text(F.col(b)), F.lit(")")).alias("value")).write.mode(
        mode
    ).text(path)


def write_lines(df: DataFrame, line: Column, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    df.select(line.alias("value")).write.mode(mode).text(path)


def adjacency_line(id_col: str = "id", neighbors: str = "neighbors") -> Column:
    return F.concat(_text(F.col(id_col)), F.lit("\t"), F.array_join(F.col(neighbors).cast("array<string>"), ","))


def write_adjacency(adj: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """``id<TAB>n1,n2,...`` lines."""
    write_lines(adj, adjacency_line(), path, mode)


def path_state_line() -> Column:
    """``id<TAB>neighbors distance path`` with ``null`` and the unreached marker."""
    def joined(c: str) -> Column:
        return F.coalesce(F.array_join(F.col(c).cast("array<string>"), ","), F.lit("null"))

    return F.concat(
        _text(F.col("id")),
        F.lit("\t"),
        joined("neighbors"),
        F.lit(" "),
        _text(F.coalesce(F.col("distance"), F.lit(UNREACHED).cast("bigint"))),
        F.lit(" "),
        joined("path"),
    )


def write_path_state(state: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    write_lines(state, path_state_line(), path, mode)


def read_path_state(spark: SparkSession, path: str) -> DataFrame:
    """``(id, neighbors, distance, path)`` from path-state text; markers become null."""
    raw = spark.read.text(path)
    head = F.split(F.col("value"), "\t", 2)
    rest = F.split(head.getItem(1), " ")

    def ids(c: Column) -> Column:
        return F.when(c == F.lit("null"), F.lit(None)).otherwise(F.split(c, ",").cast("array<bigint>"))

    dist = rest.getItem(1).cast("bigint")
    return raw.select(
        head.getItem(0).cast("bigint").alias("id"),
        ids(rest.getItem(0)).alias("neighbors"),
        F.when(dist == F.lit(UNREACHED), F.lit(None).cast("bigint")).otherwise(dist).alias("distance"),
        ids(rest.getItem(2)).alias("path"),
    )


def write_centres(spark: SparkSession, centres: list[float], path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """One centre per line, in one file."""
    df = spark.createDataFrame([(float(c),) for c in centres], "centroid double")
    df.coalesce(1).select(_text(F.col("centroid")).alias("value")).write.mode(mode).text(path)


def read_centres(spark: SparkSession, path: str) -> list[float]:
    """The centres of one folder, ascending (at most a few thousand lines)."""
    rows = spark.read.schema("centroid double").csv(path).orderBy("centroid").limit(100_001).collect()
    if len(rows) > 100_000:
        raise ValueError("a centre folder holds more than 100000 centres")
    return [r.centroid for r in rows if r.centroid is not None]


def write_max_line(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """The single line ``<TAB><max>`` of a one-row ``max_followers`` frame."""
    write_lines(
        df.coalesce(1),
        F.concat(F.lit("\t"), F.coalesce(_text(F.col("max_followers")), F.lit("null"))),
        path,
        mode,
    )


# ------------------------------------------------------------------ file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its ``_SUCCESS`` marker)."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def committed_folder(spark: SparkSession, path: str) -> str | None:
    """The committed output at ``path`` or at one of its retries, if there is any."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    tries = [c for c in list_children(spark, parent) if c == name or c.startswith(f"{name}.retry-")]
    done = [f"{parent}/{c}" for c in sorted(tries) if is_complete(spark, f"{parent}/{c}")]
    return done[0] if done else None


def free_folder(spark: SparkSession, path: str) -> str:
    """``path``, or its next retry if a stopped run has left something there."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    taken = set(list_children(spark, parent))
    retries = (f"{name}.retry-{k}" for k in range(1, len(taken) + 2))
    return f"{parent}/{name if name not in taken else next(r for r in retries if r not in taken)}"


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


#: Batches that a stream over waiting files takes at most, however many files there are.
MOST_BATCHES = 4


def file_stream(
    spark: SparkSession, schema: str, path: str, files_per_batch: int | None = None, most_batches: int = MOST_BATCHES
) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder of files, or one file).

    Every batch has its own start-up cost and looks through what earlier ones wrote.
    Unless ``files_per_batch`` is given, the files there are therefore dealt over
    ``most_batches`` batches, so a backlog ten times as long takes larger batches, not more.
    """
    if is_file(spark, path):
        # the file source takes a plain path as the partition base folder, so a
        # single file is named through a glob that matches only itself
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    if files_per_batch is None:
        fs, p = _fs(spark, path)
        waiting = len(spark.read.schema(schema).parquet(path).inputFiles()) if fs.globStatus(p) else 0
        files_per_batch = max(1, -(-waiting // most_batches))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


# ------------------------------------------------------------------ text readers


def read_edges(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """``(src, dst)`` from headerless ``follower,followee`` files (a file or a folder).

    Both fields must be numeric: ``FAILFAST`` (the default) raises on the first
    malformed line when the data is read; ``DROPMALFORMED`` or ``PERMISSIVE``
    are passed through to the CSV reader. The check is lazy, so select both
    columns when validating.
    """
    return spark.read.schema("src bigint, dst bigint").option("mode", mode).csv(path)


def read_values(spark: SparkSession, path: str) -> DataFrame:
    """``(id, value)`` from whitespace-separated ``user count`` files; invalid lines are skipped."""
    from followgraph.sources.lines import parse_tally_lines

    raw = spark.read.text(path).select(
        F.lit(path).alias("file_name"), F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )
    return parse_tally_lines(raw).select("id", "value")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(id, neighbors)`` from ``vertex<TAB>n1,n2,...`` files; lists of a repeated vertex combine."""
    from followgraph.sources.lines import parse_adjacency_lines

    raw = spark.read.text(path).select(
        F.lit(path).alias("file_name"), F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )
    return parse_adjacency_lines(raw)
