"""End-to-end batch jobs: read inputs, run operators, write text outputs.

Each job writes into a folder it is given and refuses to overwrite an existing
one. Jobs return a DataFrame read back from what they wrote, so the result a
caller sees is exactly the committed output.

Raw lines are parsed anew for each output: that costs less than a stored copy of
the whole input, of which every output needs only a part.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import degrees
from followgraph.operators.adjacency import adjacency_list
from followgraph.operators.events import valid_events
from followgraph.plans import bfs, reach
from followgraph.plans import kmeans as km
from followgraph.plans.pagerank import pagerank
from followgraph.session import next_round, release, static_planning
from followgraph.sources import formats, lines

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "id bigint, followers bigint"


def follower_count_job(edges: DataFrame, out: str, layout: str = "csv") -> DataFrame:
    """Count followers and write them as ``csv`` (``id,n``), ``tuples`` or ``tsv`` lines."""
    spark = edges.sparkSession
    counts = degrees.follower_counts(edges)
    if layout == "csv":
        formats.write_csv(counts, out)
        return spark.read.schema(COUNTS_SCHEMA).csv(out)
    if layout == "tsv":
        formats.write_key_values(counts, out)
        return spark.read.schema(COUNTS_SCHEMA).option("sep", "\t").csv(out)
    if layout == "tuples":
        formats.write_tuples(counts, out)
        text = F.regexp_extract("value", "^\\(([0-9]+),([0-9]+)\\)$", 1)
        num = F.regexp_extract("value", "^\\(([0-9]+),([0-9]+)\\)$", 2)
        return spark.read.text(out).select(text.cast("bigint").alias("id"), num.cast("bigint").alias("followers"))
    raise ValueError(f"unknown layout {layout!r}")


def write_quarantine(bad: DataFrame, out: str, resumed: bool = False) -> None:
    """Write the rejected lines; a resumed job keeps what an earlier run has committed."""
    spark = bad.sparkSession
    if resumed and formats.committed_folder(spark, out):
        return
    bad.write.mode(formats.ERROR_IF_EXISTS).parquet(formats.free_folder(spark, out) if resumed else out)


def written_table(df: DataFrame, out: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``out`` and return the written table."""
    df.write.mode(formats.ERROR_IF_EXISTS).parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def merge_exports_job(edges: DataFrame, edge_lines: DataFrame, adjacency_lines: DataFrame, out: str) -> DataFrame:
    """How often the snapshot, the edge files and the adjacency files name each pair.

    The merged table goes to ``<out>/edges``, malformed lines to
    ``<out>/quarantine/edge_lines`` and ``<out>/quarantine/adjacency_lines``.
    """
    write_quarantine(lines.quarantined_edge_lines(edge_lines), f"{out}/quarantine/edge_lines")
    write_quarantine(lines.quarantined_adjacency_lines(adjacency_lines), f"{out}/quarantine/adjacency_lines")
    deliveries = {
        "snapshot_rows": edges.select("src", "dst"),
        "edge_lines": lines.parse_edge_lines(edge_lines).select("follower", "followee"),
        "list_entries": lines.adjacency_edges(adjacency_lines).select("src", "dst"),
    }
    named = None
    for name, pairs in deliveries.items():
        rows = pairs.toDF("follower", "followee").withColumn("delivery", F.lit(name))
        named = rows if named is None else named.union(rows)
    counts = [F.count_if(F.col("delivery") == name).alias(name) for name in deliveries]
    return written_table(named.groupBy("follower", "followee").agg(*counts), f"{out}/edges")


def user_profile_job(pairs: DataFrame, out: str, rounds: int = 10) -> DataFrame:
    """Followers, following, mutual follows and PageRank of every user in ``(follower, followee)`` pairs.

    The pairs are written to ``<out>/pairs`` first and the profiles to ``<out>/profiles``.
    """
    pairs = written_table(pairs, f"{out}/pairs").toDF("src", "dst")
    ranks = pagerank(pairs, rounds).ranks
    return written_table(degrees.connections(pairs).join(ranks, "id"), f"{out}/profiles")


def distance_profile_job(edges: DataFrame, out: str) -> DataFrame:
    """How far every user reaches, written to ``<out>/profiles``.

    ``<out>/within`` holds how many users lie within each distance of each user, and
    ``<out>/graph`` one row with the mean distance and effective diameter of the whole graph.
    """
    users, graph = reach.distance_profile(reach.users_within(edges, f"{out}/within"))
    written_table(graph, f"{out}/graph")
    return written_table(users, f"{out}/profiles")


def suggestion_backtest_job(suggestions: DataFrame, log: DataFrame, out: str) -> DataFrame:
    """``(rank, suggestions, taken_up, share)``: how many suggestions of each rank the event log shows as followed.

    ``suggestions`` ``(id, candidate, rank)`` are written to ``<out>/suggestions`` with ``taken_up``.
    """
    follows = valid_events(log).where("action = 'follow'")
    follows = follows.select(F.col("follower").alias("id"), F.col("followee").alias("candidate"), F.lit(True).alias("followed"))
    marked = suggestions.join(follows.distinct(), ["id", "candidate"], "left")
    made = written_table(marked.withColumn("taken_up", F.coalesce("followed", F.lit(False))).drop("followed"), f"{out}/suggestions")
    counts = made.groupBy("rank").agg(F.count(F.lit(1)).alias("suggestions"), F.count_if("taken_up").alias("taken_up"))
    return counts.withColumn("share", F.col("taken_up") / F.col("suggestions"))


def max_followers_job(tally: DataFrame, out: str) -> DataFrame:
    """Largest count of valid tally lines, written as one ``<TAB><max>`` line.

    Invalid lines go to ``<out>/quarantine``; the maximum line to ``<out>/max``.
    """
    spark = tally.sparkSession
    classified = lines.classify_tally_lines(tally)
    write_quarantine(
        classified.where(F.col("kind") == lines.QUARANTINED).select("file_name", "line_no", "line", "reason"),
        f"{out}/quarantine",
    )
    mx = classified.where(F.col("kind") == lines.EDGE).agg(F.max("value").cast("double").alias("max_followers"))
    formats.write_max_line(mx, f"{out}/max")
    text = spark.read.text(f"{out}/max")
    return text.select(
        F.when(F.col("value") == "\tnull", F.lit(None)).otherwise(F.substring("value", 2, 1000)).cast("double").alias(
            "max_followers"
        )
    )


def ingest_edge_lines_job(raw: DataFrame, out: str) -> DataFrame:
    """Typed edges to ``<out>/edges``, rejects to ``<out>/quarantine``.

    The per-file counts of edge, skipped and quarantined lines go to
    ``<out>/report`` and the totals to the log.
    """
    spark = raw.sparkSession
    classified = lines.classify_edge_lines(raw)
    classified.where(F.col("kind") == lines.EDGE).select("file_name", "line_no", "follower", "followee").write.mode(
        formats.ERROR_IF_EXISTS
    ).parquet(f"{out}/edges")
    write_quarantine(
        classified.where(F.col("kind") == lines.QUARANTINED).select("file_name", "line_no", "line", "reason"),
        f"{out}/quarantine",
    )
    report = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == lines.EDGE).alias("edges"),
        F.count_if(F.col("kind") == lines.SKIPPED).alias("skipped"),
        F.count_if(F.col("kind") == lines.QUARANTINED).alias("quarantined"),
    )
    report.write.mode(formats.ERROR_IF_EXISTS).parquet(f"{out}/report")
    totals = spark.read.parquet(f"{out}/report").agg(*[F.sum(c).alias(c) for c in ("edges", "skipped", "quarantined")])
    log.info("edge lines: %s", totals.collect()[0].asDict())
    return spark.read.parquet(f"{out}/edges")


def ingest_tally_lines_job(raw: DataFrame, out: str) -> DataFrame:
    spark = raw.sparkSession
    classified = lines.classify_tally_lines(raw)
    classified.where(F.col("kind") == lines.EDGE).select("file_name", "line_no", "id", "value").write.mode(
        formats.ERROR_IF_EXISTS
    ).parquet(f"{out}/points")
    write_quarantine(
        classified.where(F.col("kind") == lines.QUARANTINED).select("file_name", "line_no", "line", "reason"),
        f"{out}/quarantine",
    )
    return spark.read.parquet(f"{out}/points")


def ingest_adjacency_lines_job(raw: DataFrame, out: str) -> DataFrame:
    spark = raw.sparkSession
    classified = lines.classify_adjacency_lines(raw)
    valid = classified.where(F.col("kind") == lines.EDGE).select(F.col("id").alias("src"), F.explode("ids").alias("dst"))
    adjacency_list(valid).write.mode(formats.ERROR_IF_EXISTS).parquet(f"{out}/adjacency")
    write_quarantine(
        classified.where(F.col("kind") == lines.QUARANTINED).select("file_name", "line_no", "line", "reason"),
        f"{out}/quarantine",
    )
    return spark.read.parquet(f"{out}/adjacency")


def follower_count_from_files_job(raw: DataFrame, out: str) -> DataFrame:
    """Validate raw edge lines (rejects to ``<out>/quarantine``), count followers to ``<out>/counts``."""
    spark = raw.sparkSession
    classified = lines.classify_edge_lines(raw)
    write_quarantine(
        classified.where(F.col("kind") == lines.QUARANTINED).select("file_name", "line_no", "line", "reason"),
        f"{out}/quarantine",
    )
    edges = classified.where(F.col("kind") == lines.EDGE).select(F.col("follower").alias("src"), F.col("followee").alias("dst"))
    formats.write_csv(degrees.follower_counts(edges), f"{out}/counts")
    return spark.read.schema(COUNTS_SCHEMA).csv(f"{out}/counts")


def filter_max_id_job(edges: DataFrame, out: str, max_id: int, inclusive: bool = False) -> DataFrame:
    from followgraph.operators.walks import filter_max_id

    spark = edges.sparkSession
    formats.write_csv(filter_max_id(edges, max_id, inclusive), out)
    return spark.read.schema("follower bigint, followee bigint").csv(out)


def two_hop_endpoints_job(edges: DataFrame, out: str, max_id: int) -> DataFrame:
    """Endpoints of capped two-step walks without round trips to ``<out>/walks``.

    The total is written to ``<out>/total`` as one line and logged.
    """
    from followgraph.operators.walks import filter_max_id, two_hop_walks

    spark = edges.sparkSession
    walks = two_hop_walks(filter_max_id(edges, max_id), round_trips=False).select("src", "dst")
    formats.write_key_values(walks, f"{out}/walks")
    result = spark.read.schema("src bigint, dst bigint").option("sep", "\t").csv(f"{out}/walks")
    total = result.agg(F.count(F.lit(1)).alias("walks"))
    formats.write_lines(total, F.col("walks").cast("string"), f"{out}/total")
    log.info("two-step walks without round trips: %s", total.collect()[0].walks)
    return result


def adjacency_export_job(edges: DataFrame, out: str) -> DataFrame:
    spark = edges.sparkSession
    formats.write_adjacency(adjacency_list(edges), out)
    return lines.parse_adjacency_lines(
        spark.read.text(out).select(F.lit(out).alias("file_name"), F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    )


# ------------------------------------------------------------ round-by-round shortest paths


def _round_folder(out: str, r: int) -> str:
    return f"{out.rstrip('/')}/round={r}"


def last_complete_round(spark: SparkSession, out: str) -> int | None:
    """The highest ``round=<r>`` folder under ``out`` whose write was committed."""
    rounds = []
    for name in formats.list_children(spark, out):
        number = name.removeprefix("round=").split(".")[0]
        if name.startswith("round=") and number.isdigit() and formats.is_complete(spark, f"{out}/{name}"):
            rounds.append(int(number))
    return max(rounds) if rounds else None


def improved_count(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row ``improved``: users whose distance fell from ``before`` to ``after``.

    Both are path states keyed by ``id``; a missing or null distance is infinite.
    """
    old = before.select("id", F.col("distance").alias("old"))
    return after.join(old, "id", "left").agg(
        F.count_if(F.col("distance").isNotNull() & (F.col("old").isNull() | (F.col("distance") < F.col("old")))).alias(
            "improved"
        )
    )


def shortest_paths_rounds(
    edges: DataFrame,
    source: int,
    out: str,
    start_state: DataFrame | None = None,
    start_round: int = 0,
    max_rounds: int | None = None,
) -> tuple[DataFrame, list[int]]:
    """Run the search round by round, writing each round's full state text.

    Round 0 is the initial state (source at 0, everything else unreached). Round
    r sets the users at distance r; the run stops after the first round that
    improves nobody. Returns the final state and the improved count per round.
    With ``start_state`` the search continues from a written round.
    """
    spark = edges.sparkSession
    improved: list[int] = []
    r = start_round
    with static_planning(spark):
        graph = bfs.prepare_search_graph(edges)

        def by_id(df: DataFrame) -> DataFrame:
            return next_round(df.repartition(graph.partitions, "id").sortWithinPartitions("id"))

        adj = by_id(adjacency_list(edges))

        def write_state(tree: DataFrame) -> DataFrame:
            state = adj.join(tree, "id", "full_outer").select("id", "neighbors", "distance", "path")
            formats.write_path_state(state, formats.free_folder(spark, _round_folder(out, r)))
            return state

        if start_state is None:
            src = spark.range(1).select(F.lit(source).cast("bigint").alias("id"))
            tree = by_id(src.select("id", F.lit(0).cast("bigint").alias("distance"), F.array("id").alias("path")))
            state = write_state(tree)
        else:
            tree = by_id(start_state.where("distance is not null").select("id", "distance", "path"))
            state = adj.join(tree, "id", "full_outer").select("id", "neighbors", "distance", "path")
        while max_rounds is None or r < max_rounds:
            r += 1
            new = next_round(next_reached(tree, graph, r))
            improved.append(new.count())
            before, tree = tree, by_id(tree.union(new))
            release(before)
            release(new)
            state = write_state(tree)
            if improved[-1] == 0:
                break
    graph.edges.unpersist()
    return state, improved


def next_reached(tree: DataFrame, graph: bfs.SearchGraph, distance: int) -> DataFrame:
    """``(id, distance, path)`` of the users one step beyond ``tree``, which holds all nearer ones.

    The edges stay where they are laid out; only the last users reached, what they
    find and their paths are shuffled.
    """
    chain = F.when(F.col("distance") == 0, F.col("path")).otherwise(F.concat(F.array("id"), "path")).alias("chain")
    source = F.lit(0).cast("bigint").alias("source")
    last = tree.where(F.col("distance") == distance - 1).select(source, "id", chain)
    found = bfs.expand(last, graph).groupBy("id").agg(F.min(F.struct("parent", "salt")).alias("p"))
    new = found.join(tree.select("id"), "id", "left_anti").select(source, "id", "p")
    return bfs.with_paths(new, last, graph).select("id", F.lit(distance).cast("bigint").alias("distance"), "path")


def shortest_paths_driver_job(
    raw_adjacency: DataFrame, source: int, out: str, max_rounds: int | None = None, resumed: bool = False
) -> DataFrame:
    """Shortest paths over adjacency files, one written state folder per round.

    Malformed adjacency lines go to ``<out>/quarantine``; states to
    ``<out>/state/round=<r>``; per-round improved counts to ``<out>/progress``.
    """
    spark = raw_adjacency.sparkSession
    classified = lines.classify_adjacency_lines(raw_adjacency)
    write_quarantine(
        classified.where(F.col("kind") == lines.QUARANTINED).select("file_name", "line_no", "line", "reason"),
        f"{out}/quarantine",
        resumed=resumed,
    )
    edges = classified.where(F.col("kind") == lines.EDGE).select(F.col("id").alias("src"), F.explode("ids").alias("dst"))
    state, improved = shortest_paths_rounds(edges, source, f"{out}/state", max_rounds=max_rounds)
    spark.createDataFrame(list(enumerate(improved, start=1)), "round int, improved bigint").coalesce(1).write.mode(
        "append"
    ).parquet(f"{out}/progress")
    last = last_complete_round(spark, f"{out}/state")
    return formats.read_path_state(spark, formats.committed_folder(spark, _round_folder(f"{out}/state", last)))


def shortest_paths_resume_job(raw_adjacency: DataFrame, source: int, out: str) -> DataFrame:
    """Continue a stopped :func:`shortest_paths_driver_job` from its last complete round."""
    spark = raw_adjacency.sparkSession
    last = last_complete_round(spark, f"{out}/state")
    if last is None:
        return shortest_paths_driver_job(raw_adjacency, source, out, resumed=True)
    edges = lines.adjacency_edges(raw_adjacency)
    start = formats.read_path_state(spark, formats.committed_folder(spark, _round_folder(f"{out}/state", last)))
    state, improved = shortest_paths_rounds(edges, source, f"{out}/state", start_state=start, start_round=last)
    spark.createDataFrame(list(enumerate(improved, start=last + 1)), "round int, improved bigint").coalesce(1).write.mode(
        "append"
    ).parquet(f"{out}/progress")
    final = last_complete_round(spark, f"{out}/state")
    return formats.read_path_state(spark, formats.committed_folder(spark, _round_folder(f"{out}/state", final)))


def farthest_vertices_job(state_path: str, out: str, spark: SparkSession) -> DataFrame:
    """Reached vertices of a written state, farthest first, written as ``id<TAB>distance``."""
    state = formats.read_path_state(spark, state_path)
    farthest_first = (F.desc("distance"), F.asc("id"))
    ranked = state.where(F.col("distance").isNotNull()).select("id", "distance").orderBy(*farthest_first)
    formats.write_key_values(ranked, out)
    written = spark.read.schema("id bigint, distance bigint").option("sep", "\t").csv(out)
    return written.orderBy(*farthest_first)  # files are read back in any order


# ------------------------------------------------------------ k-means with written rounds


def _centre_folder(out: str, it: int) -> str:
    return f"{out.rstrip('/')}/iteration={it}"


def _summary_folder(out: str, it: int) -> str:
    return f"{out.rstrip('/')}/summary={it}"


def kmeans_written(points: DataFrame, centres: list[float], out: str, iterations: int = 11, column: str = "value", start_iteration: int = 0) -> km.KMeansRun:
    """k-means rounds, each round's centres written to ``<out>/iteration=<i>``.

    ``<out>/summary=<i>`` is written before and has the clusters' sizes and the
    round's error, so a committed round can always be reported in full.
    """
    spark = points.sparkSession

    def persist(rnd: km.KMeansRound) -> None:
        summary = km.KMeansRun([rnd]).to_df(spark).coalesce(1)
        summary.write.parquet(formats.free_folder(spark, _summary_folder(out, rnd.iteration)))
        place = formats.free_folder(spark, _centre_folder(out, rnd.iteration))
        formats.write_centres(spark, [c for c, _ in rnd.clusters], place)

    return km.kmeans_1d(points, centres, iterations=iterations, column=column, start_iteration=start_iteration, on_round=persist)


def last_complete_iteration(spark: SparkSession, out: str) -> int | None:
    its = []
    for name in formats.list_children(spark, out):
        number = name.removeprefix("iteration=").split(".")[0]
        if name.startswith("iteration=") and number.isdigit() and formats.is_complete(spark, f"{out}/{name}"):
            its.append(int(number))
    return max(its) if its else None


def written_rounds(spark: SparkSession, out: str) -> km.KMeansRun:
    """All committed rounds of a job, whichever of its runs wrote them."""
    last = last_complete_iteration(spark, out)
    run = km.KMeansRun()
    for it in range(0 if last is None else last + 1):
        summary = spark.read.parquet(formats.committed_folder(spark, _summary_folder(out, it)))
        rows = summary.orderBy("centroid").collect()
        run.rounds.append(km.KMeansRound(it, [(r.centroid, r.size) for r in rows], rows[0].sse if rows else 0.0))
    return run


def kmeans_resume(points: DataFrame, seeds: list[float], out: str, iterations: int = 11, column: str = "value") -> km.KMeansRun:
    """Continue from the centres of the last committed round and return the rounds run now.

    What a stopped run left of an uncommitted round stays beside its retry.
    Without any committed round the run starts from ``seeds``.
    """
    spark = points.sparkSession
    last = last_complete_iteration(spark, out)
    if last is None:
        return kmeans_written(points, seeds, out, iterations, column)
    if last + 1 >= iterations:
        return km.KMeansRun()
    centres = formats.read_centres(spark, formats.committed_folder(spark, _centre_folder(out, last)))
    return kmeans_written(points, centres, out, iterations, column, start_iteration=last + 1)
