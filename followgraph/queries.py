"""Ready-to-run queries over a folder of the project's Parquet tables.

Every function takes ``(spark, root)`` (``root`` holds ``<table>.parquet``) plus
optional parameters, and returns a DataFrame. Jobs that write text outputs take
an ``out`` folder; when none is given they write to a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import degrees, events
from followgraph.plans import bfs, components, coverage, jobs, kmeans
from followgraph.plans import  paths
from followgraph.session import scratch_path
from followgraph.sources import formats, lines, tables

DEFAULT_CAP = 6442450944
DEFAULT_CAPS = [4294967296, 5368709120, 6442450944, 8589934592, 9223372036854775807]
DEFAULT_AS_OF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def _edges(spark, root):
    return tables.edges(spark, root)


# ------------------------------------------------------------------ degrees

def follower_count_job(spark, root, out=None) -> DataFrame:
    """Followers per user (edge rows per followee), written as headerless ``id,followers`` CSV."""
    return jobs.follower_count_job(_edges(spark, root), _out(spark, out, "follower-counts"), "csv")


def follower_count_tuple_job(spark, root, out=None) -> DataFrame:
    """Followers per user, written as ``(id,followers)`` text lines."""
    return jobs.follower_count_job(_edges(spark, root), _out(spark, out, "follower-tuples"), "tuples")


def follower_count_tsv_job(spark, root, out=None) -> DataFrame:
    """Followers per user, written as ``id<TAB>followers`` lines for the maximum and clustering jobs."""
    return jobs.follower_count_job(_edges(spark, root), _out(spark, out, "follower-tsv"), "tsv")


def max_followers_job(spark, root, out=None) -> DataFrame:
    """Largest count among valid count-file lines, written as one ``<TAB><max>`` line; bad lines quarantined."""
    return jobs.max_followers_job(tables.tally_lines(spark, root), _out(spark, out, "max-followers"))


def max_follower_count(spark, root) -> DataFrame:
    """Largest follower count of any user, straight from the edge bag (one row, null without edges)."""
    return degrees.max_followers(degrees.follower_counts(_edges(spark, root)))


def following_counts(spark, root) -> DataFrame:
    """Users followed per user (out-degree over edge rows)."""
    return degrees.following_counts(_edges(spark, root))


def top_followed_users(spark, root, n: int = 100) -> DataFrame:
    """The ``n`` most followed users with their counts and share of all edges, ties to the smaller id."""
    return degrees.top_followed(_edges(spark, root), n)


def follower_count_histogram(spark, root) -> DataFrame:
    """How many users have each follower count."""
    return degrees.follower_count_histogram(_edges(spark, root))


def vertices_without_followers(spark, root) -> DataFrame:
    """Users who follow someone but whom nobody follows."""
    return degrees.vertices_without_followers(_edges(spark, root))


def vertices_without_following(spark, root) -> DataFrame:
    """Users who are followed but follow nobody (dangling vertices)."""
    return degrees.vertices_without_following(_edges(spark, root))


def mutual_follow_pairs(spark, root) -> DataFrame:
    """Unordered pairs of distinct users who follow each other."""
    return degrees.mutual_pairs(_edges(spark, root))


def reciprocity_by_user(spark, root) -> DataFrame:
    """For each user who follows others: how many of them follow back, and the share that is."""
    return degrees.reciprocity(_edges(spark, root))


def duplicate_edge_report(spark, root) -> DataFrame:
    """Follow pairs present in more than one row, with their multiplicity."""
    return degrees.duplicate_edges(_edges(spark, root))


def distinct_follow_edges(spark, root, out=None) -> DataFrame:
    """Write the cleaned edge table (Parquet) and return it."""
    target = _out(spark, out, "distinct-edges")
    degrees.distinct_edges(_edges(spark, root)).select(
        F.col("src").alias("follower"), F.col("dst").alias("followee")
    ).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def graph_summary(spark, root) -> DataFrame:
    """One profiling row of the edge bag: sizes, repeats, self-follows, unusable rows, degree extremes."""
    return degrees.graph_summary(tables.follows(spark, root))


# ------------------------------------------------------------------ raw files

def ingest_edge_lines(spark, root, out=None) -> DataFrame:
    """Parse raw edge lines into typed edges; quarantine malformed lines and report counts per file."""
    return jobs.ingest_edge_lines_job(tables.follow_lines(spark, root), _out(spark, out, "edge-ingest"))


def quarantined_edge_lines(spark, root) -> DataFrame:
    """Raw edge lines the parser rejects, as stored, with a short reason."""
    return lines.quarantined_edge_lines(tables.follow_lines(spark, root))


def read_edges_failfast(spark, root) -> DataFrame:
    """Every edge when all raw lines are valid; raises on the first malformed line."""
    return lines.read_edges_strict(tables.follow_lines(spark, root))


def edge_file_validation_report(spark, root) -> DataFrame:
    """Per raw edge file: lines, edges, skipped and quarantined lines."""
    return lines.edge_file_report(tables.follow_lines(spark, root))


def ingest_tally_lines(spark, root, out=None) -> DataFrame:
    """Parse raw count lines into ``(id, value)`` points; quarantine malformed lines."""
    return jobs.ingest_tally_lines_job(tables.tally_lines(spark, root), _out(spark, out, "tally-ingest"))


def ingest_adjacency_lines(spark, root, out=None) -> DataFrame:
    """Parse raw adjacency lines into one sorted out-list per vertex; quarantine malformed lines."""
    return jobs.ingest_adjacency_lines_job(tables.adjacency_lines(spark, root), _out(spark, out, "adjacency-ingest"))


def adjacency_edges(spark, root) -> DataFrame:
    """One edge per listed neighbour of every valid adjacency line."""
    return lines.adjacency_edges(tables.adjacency_lines(spark, root))


def follower_count_from_files_job(spark, root, out=None) -> DataFrame:
    """Followers per user counted straight from validated raw edge lines, written as CSV."""
    return jobs.follower_count_from_files_job(tables.follow_lines(spark, root), _out(spark, out, "file-counts"))


def reconcile_tally_counts(spark, root) -> DataFrame:
    """Earlier per-user counts (largest valid tally value per id) against current counts."""
    tally = (
        lines.parse_tally_lines(tables.tally_lines(spark, root))
        .groupBy("id")
        .agg(F.max("value").alias("tally"))
    )
    current = degrees.follower_counts(_edges(spark, root)).withColumnRenamed("followers", "current")
    return tally.join(current, "id", "full_outer").select(
        "id",
        "tally",
        "current",
        (F.coalesce(F.col("current").cast("double"), F.lit(0.0)) - F.coalesce("tally", F.lit(0.0))).alias("difference"),
    )


# ------------------------------------------------------------------ walks and triangles

def filter_max_id_job(spark, root, out=None, max_id: int = DEFAULT_CAP) -> DataFrame:
    """Edges with both ids below a cap, written as headerless CSV."""
    return jobs.filter_max_id_job(_edges(spark, root), _out(spark, out, "capped-edges"), max_id)


def two_hop_endpoints_job(spark, root, out=None, max_id: int = DEFAULT_CAP) -> DataFrame:
    """Endpoints of capped two-step walks that do not return, written as TSV with their total."""
    return jobs.two_hop_endpoints_job(_edges(spark, root), _out(spark, out, "two-hop"), max_id)


# ------------------------------------------------------------------ search

def _sources(spark, root) -> DataFrame:
    return tables.bfs_sources(spark, root).select(F.col("source_id").alias("source"))


def bfs_distances(spark, root) -> DataFrame:
    """Shortest follow distance from each listed source to every user it reaches."""
    return bfs.bfs_distances(_edges(spark, root), _sources(spark, root))


def source_eccentricity(spark, root) -> DataFrame:
    """Per listed source: users reached and the largest distance."""
    return bfs.source_eccentricity(bfs_distances(spark, root))


def distance_histogram(spark, root) -> DataFrame:
    """Per listed source: users at each follow distance."""
    return bfs.distance_histogram(bfs_distances(spark, root))


def shortest_paths_from_source(spark, root, source: int | None = None) -> DataFrame:
    """Distance, out-list and one canonical shortest path for every user with an out-edge or reached."""
    s = tables.sample_source(spark, root) if source is None else source
    return paths.shortest_paths_from_source(_edges(spark, root), s)


def follow_path_between(spark, root, source: int | None = None, target: int | None = None) -> DataFrame:
    """The shortest follow chain from one user to another, with the canonical tie rule."""
    s = tables.sample_source(spark, root, "min") if source is None else source
    t = tables.sample_source(spark, root, "max") if target is None else target
    return paths.follow_path_between(_edges(spark, root), s, t)


def sample_bfs_sources(spark, root, k: int = 8, seed: int | None = None) -> DataFrame:
    """``k`` users with out-edges in seeded MD5 order."""
    return bfs.sample_sources(_edges(spark, root), k, seed)


def shortest_path_round_progress(spark, root, source: int | None = None) -> DataFrame:
    """Users newly reached in each round of a single-source search, ending with a zero round."""
    s = tables.sample_source(spark, root) if source is None else source
    src = spark.range(1).select(F.lit(s).cast("bigint").alias("source"))
    return bfs.round_progress(bfs.bfs_distances(_edges(spark, root), src))


def diameter_sample_job(spark, root, k: int = 4, seed: int | None = None) -> DataFrame:
    """Eccentricities of ``k`` sampled sources and their maximum, a diameter lower bound."""
    return bfs.estimate_diameter(_edges(spark, root), k, seed)


def adjacency_export_job(spark, root, out=None) -> DataFrame:
    """One sorted out-list per follower, written as ``id<TAB>n1,n2,...`` text."""
    return jobs.adjacency_export_job(_edges(spark, root), _out(spark, out, "adjacency"))


def default_adjacency_source(spark, root) -> int:
    """The default search source: the vertex listing the most neighbours (smaller id on a tie)."""
    top = (
        lines.adjacency_edges(tables.adjacency_lines(spark, root))
        .groupBy("src")
        .count()
        .orderBy(F.desc("count"), F.asc("src"))
        .limit(1)
        .collect()
    )
    if not top:
        raise ValueError("no valid adjacency line")
    return int(top[0].src)


def shortest_paths_driver_job(spark, root, source: int | None = None, out=None) -> DataFrame:
    """Round-by-round shortest paths over adjacency files, writing each round's state text."""
    s = default_adjacency_source(spark, root) if source is None else source
    return jobs.shortest_paths_driver_job(tables.adjacency_lines(spark, root), s, _out(spark, out, "paths"))


def farthest_vertices_job(spark, root, source: int | None = None, out=None) -> DataFrame:
    """Run the round-by-round search, then rank its final written state."""
    target = _out(spark, out, "farthest")
    s = default_adjacency_source(spark, root) if source is None else source
    jobs.shortest_paths_driver_job(tables.adjacency_lines(spark, root), s, f"{target}/search")
    last = jobs.last_complete_round(spark, f"{target}/search/state")
    return jobs.farthest_vertices_job(f"{target}/search/state/round={last}", f"{target}/ranking", spark)


# ------------------------------------------------------------------ PageRank


# ------------------------------------------------------------------ k-means

def _counts(spark, root) -> DataFrame:
    return degrees.follower_counts(_edges(spark, root))


def kmeans_follower_counts(spark, root, seed_set: str = "dup3") -> DataFrame:
    """Eleven k-means rounds over follower counts from a named seed set."""
    seeds = tables.kmeans_seeds(spark, root, seed_set)
    return kmeans.kmeans_1d(_counts(spark, root), seeds, column="followers").to_df(spark)


def kmeans_early_stop(spark, root, seed_set: str = "fine6", tol: float = 0.1) -> DataFrame:
    """Follower-count k-means that stops once no centre moves more than ``tol``."""
    seeds = tables.kmeans_seeds(spark, root, seed_set)
    return kmeans.kmeans_1d(_counts(spark, root), seeds, column="followers", tol=tol).to_df(spark)


def assign_follower_clusters(spark, root, seed_set: str = "fine6") -> DataFrame:
    """Each followed user with its count and the nearest final k-means centre."""
    counts = _counts(spark, root)
    seeds = tables.kmeans_seeds(spark, root, seed_set)
    final = kmeans.kmeans_1d(counts, seeds, column="followers").final_centres()
    return kmeans.assign_clusters(counts, final, "followers").select("id", "followers", "centroid")


def follower_kmeans_chain(spark, root, out=None) -> DataFrame:
    """Counts (written as TSV), their maximum, four centres at its quarters, 11 rounds."""
    target = _out(spark, out, "kmeans-chain")
    counts = jobs.follower_count_job(_edges(spark, root), f"{target}/counts", "tsv")
    mx = degrees.max_followers(counts).collect()[0].max_followers
    if mx is None:
        return spark.createDataFrame([], "iteration int, centroid double, size bigint, sse double")
    seeds = [mx * i / 4 for i in range(1, 5)]
    return jobs.kmeans_written(counts, seeds, f"{target}/centres", column="followers").to_df(spark)


def follower_tiers_job(spark, root, k: int = 4, seed: int = 0, out=None) -> DataFrame:
    """Tiers of followed users by follower count, from starting centres chosen among the counts.

    The chosen centres are written to ``<out>/start``, each round's to ``<out>/centres``.
    """
    target = _out(spark, out, "follower-tiers")
    counts = _counts(spark, root)
    centres = kmeans.choose_centres(counts, k, "followers", seed)
    formats.write_centres(spark, centres, f"{target}/start")
    if not centres:
        return kmeans.KMeansRun().to_df(spark)
    return jobs.kmeans_written(counts, centres, f"{target}/centres", column="followers").to_df(spark)


def _tally_points(spark, root) -> DataFrame:
    return lines.parse_tally_lines(tables.tally_lines(spark, root))


def kmeans_followers_job(spark, root, seed_set: str = "spread4", out=None) -> DataFrame:
    """k-means over valid tally values; rejects quarantined; each round's centres written.

    Called again with the ``out`` of a stopped run, it goes on after the last
    committed round and still returns all rounds.
    """
    target = _out(spark, out, "kmeans")
    raw = tables.tally_lines(spark, root)
    jobs.write_quarantine(lines.quarantined_tally_lines(raw), f"{target}/quarantine", resumed=True)
    seeds = tables.kmeans_seeds(spark, root, seed_set)
    jobs.kmeans_resume(_tally_points(spark, root), seeds, f"{target}/centres")
    return jobs.written_rounds(spark, f"{target}/centres").to_df(spark)


# ------------------------------------------------------------------ events

def apply_follow_events(spark, root) -> DataFrame:
    """Follow pairs after applying every valid event to the snapshot (latest event decides)."""
    return events.follow_state(_edges(spark, root), tables.follow_events(spark, root))


def follow_state_as_of(spark, root, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Follow pairs as they stood at instant ``as_of``."""
    return events.follow_state(_edges(spark, root), tables.follow_events(spark, root), as_of)


def dedup_follow_events(spark, root, out=None) -> DataFrame:
    """Write the exactly-once event log (earliest arrival per event id) and return it."""
    target = _out(spark, out, "events-once")
    events.dedup_events(tables.follow_events(spark, root)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def late_follow_events(spark, root) -> DataFrame:
    """Events whose first arrival came more than an hour after they happened."""
    return events.late_events(tables.follow_events(spark, root))


def daily_follow_churn(spark, root) -> DataFrame:
    """Per UTC day: valid follows, unfollows and active users."""
    return events.daily_churn(tables.follow_events(spark, root))


def follower_growth_by_day(spark, root) -> DataFrame:
    """Per UTC day and followee: valid follows, unfollows and their net."""
    return events.follower_growth_by_day(tables.follow_events(spark, root))


def user_profile_job(spark, root, out=None) -> DataFrame:
    """Followers, following, mutual follows and PageRank per user once all events are applied."""
    return jobs.user_profile_job(apply_follow_events(spark, root), _out(spark, out, "profiles"))


# ------------------------------------------------------------------ merged deliveries and groups

def merge_exports_job(spark, root, out=None) -> DataFrame:
    """One row per follow pair with how often each delivery names it; bad lines quarantined."""
    raw = tables.follow_lines(spark, root), tables.adjacency_lines(spark, root)
    return jobs.merge_exports_job(_edges(spark, root), *raw, _out(spark, out, "merged-exports"))


def graph_components_job(spark, root, out=None) -> DataFrame:
    """The connected parts of the graph, with and without regard to direction, written as a table."""
    return jobs.written_table(components.graph_components(_edges(spark, root)), _out(spark, out, "components"))


# ------------------------------------------------------------------ distances between all users

def distance_profile_job(spark, root, out=None) -> DataFrame:
    """How far each user reaches: how many users, at what mean distance, and within how many steps nearly all of them."""
    return jobs.distance_profile_job(_edges(spark, root), _out(spark, out, "distance-profile"))


# ------------------------------------------------------------------ spread over time


# ------------------------------------------------------------------ patterns among three users


# ------------------------------------------------------------------ reach and suggestions

def widest_reach_accounts(spark, root, k: int = 20) -> DataFrame:
    """The few accounts whose followers together cover the most users, in the order of choice."""
    return coverage.widest_reach(_edges(spark, root), k)
