"""Small hand-made graphs with known answers: duplicates, round trips,
self-follows, shared triangle edges, tied paths and unreached users."""

import pytest

from followgraph.operators import degrees
from followgraph.plans import bfs, kmeans, paths

X1 = [(1, 2), (2, 3), (3, 1), (7, 8), (8, 9), (10, 11), (0, 7)]
X2 = [(1, 2), (1, 2), (2, 3), (3, 1), (2, 1), (4, 4)]
X3 = [(1, 2), (2, 3), (3, 1), (2, 4), (4, 1)]
X4 = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (6, 1), (6, 7)]
X5 = [(1, 2), (2, 500), (500, 1)]


def edges(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def test_follower_counts(spark):
    got = {r.id: r.followers for r in degrees.follower_counts(edges(spark, X2)).collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 1}


def test_bfs_and_eccentricity(spark):
    e = edges(spark, X4)
    src = spark.createDataFrame([(1,), (6,), (99,)], "source bigint")
    d = {(r.source, r.id): r.distance for r in bfs.bfs_distances(e, src).collect()}
    assert d[(1, 5)] == 3 and d[(6, 5)] == 4 and d[(99, 99)] == 0
    assert (1, 6) not in d
    ecc = {r.source: (r.reached, r.eccentricity) for r in bfs.source_eccentricity(bfs.bfs_distances(e, src)).collect()}
    assert ecc == {1: (5, 3), 6: (7, 4), 99: (1, 0)}


def test_shortest_paths_tie_rule(spark):
    rows = {r.id: (r.neighbors, r.distance, r.path) for r in paths.shortest_paths_from_source(edges(spark, X4), 1).collect()}
    assert rows == {
        1: ([2, 3], 0, [1]),
        2: ([4], 1, [1]),
        3: ([4], 1, [1]),
        4: ([5], 2, [2, 1]),
        5: (None, 3, [4, 2, 1]),
        6: ([1, 7], None, None),
    }


def test_follow_path_between(spark):
    r = paths.follow_path_between(edges(spark, X4), 1, 5).collect()[0]
    assert (r.distance, r.route) == (3, [1, 2, 4, 5])
    r = paths.follow_path_between(edges(spark, X4), 1, 6).collect()[0]
    assert (r.distance, r.route) == (None, None)


@pytest.mark.parametrize(
    "values, start, rounds",
    [
        ([1, 2, 3, 10, 11, 12], [1, 2], {0: ([1, 7.6], 246), 1: ([2, 11], 41.68), 10: ([2, 11], 4)}),
        ([1, 2, 3, 10, 11, 12], [2, 2, 1000], {0: ([6.5], 247), 1: ([6.5], 125.5), 10: ([6.5], 125.5)}),
        ([1, 2, 3], [1, 3], {0: ([1.5, 3], 1), 1: ([1.5, 3], 0.5), 10: ([1.5, 3], 0.5)}),
    ],
)
def test_kmeans_rounds(spark, values, start, rounds):
    pts = spark.createDataFrame([(float(v),) for v in values], "value double")
    run = kmeans.kmeans_1d(pts, start)
    assert len(run.rounds) == 11
    for it, (centres, sse) in rounds.items():
        got = run.rounds[it]
        assert [c for c, _ in got.clusters] == pytest.approx(centres)
        assert got.sse == pytest.approx(sse)


def test_kmeans_early_stop_is_a_prefix(spark):
    pts = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10, 11, 12]], "value double")
    full = kmeans.kmeans_1d(pts, [1, 2]).rows()
    early = kmeans.kmeans_1d(pts, [1, 2], tol=0.1).rows()
    assert early == full[: len(early)] and len(early) < len(full)


def test_read_edge_files(spark, tmp_path):
    from followgraph.sources import formats

    # made-up edge file with malformed lines: an extra field, one field, letters, a blank line
    path = tmp_path / "edges.csv"
    path.write_text("1,2\n3,4,extra\n5\nx,6\n\n007,8\n")
    with pytest.raises(Exception):
        formats.read_edges(spark, str(path)).collect()
    kept = formats.read_edges(spark, str(path), mode="DROPMALFORMED").collect()
    assert sorted(tuple(r) for r in kept) == [(1, 2), (7, 8)]
    counts = tmp_path / "counts.tsv"
    counts.write_text("2\t17\n3 4.5\nbad\n")
    assert sorted(tuple(r) for r in formats.read_values(spark, str(counts)).collect()) == [(2, 17.0), (3, 4.5)]
    adj = tmp_path / "adj.txt"
    adj.write_text("1\t3,2\n1\t2\n4\n5\t6,\n")
    got = {r.id: r.neighbors for r in formats.read_adjacency(spark, str(adj)).collect()}
    assert got == {1: [2, 2, 3]}


def test_endpoints_and_reverse(spark):
    e = edges(spark, X2)
    assert sorted(r.id for r in degrees.endpoints(e).collect()) == sorted(b for _, b in X2)
    assert sorted(tuple(r) for r in degrees.reverse_edges(e).collect()) == sorted((b, a) for a, b in X2)
