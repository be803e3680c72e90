"""Properties on seeded random graphs, checked against plain Python brute force.

Each graph has repeated rows, self-follows, a hub followed by many users and
users with no out-edges.
"""

import random
from collections import Counter, defaultdict, deque

import pytest

from followgraph.operators import degrees
from followgraph.plans import bfs, paths


def random_graph(seed, n=40, m=160):
    rng = random.Random(seed)
    rows = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    rows += [(rng.randrange(n), 0) for _ in range(m // 4)]  # user 0 is a hub
    rows += rows[:10]  # repeated rows
    rows += [(5, 5), (7, 7)]  # self-follows
    return rows


def brute_closed_walks(rows):
    out = defaultdict(list)
    for a, b in rows:
        out[a].append(b)
    cnt = Counter(rows)
    return sum(cnt[(c, a)] for a, b in rows for c in out[b])


def brute_distances(rows, source):
    adj = defaultdict(set)
    for a, b in rows:
        adj[a].add(b)
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


@pytest.fixture(scope="module", params=[1, 2, 3])
def graph(request, spark):
    rows = random_graph(request.param)
    return rows, spark.createDataFrame(rows, "src bigint, dst bigint")


def test_counts_sum_to_edges(graph):
    rows, e = graph
    assert sum(r.followers for r in degrees.follower_counts(e).collect()) == len(rows)
    assert sum(r.following for r in degrees.following_counts(e).collect()) == len(rows)


def test_search_matches_brute_force(graph, spark):
    rows, e = graph
    src = spark.createDataFrame([(0,), (3,)], "source bigint")
    got = {(r.source, r.id): r.distance for r in bfs.bfs_distances(e, src).collect()}
    want = {(s, v): d for s in (0, 3) for v, d in brute_distances(rows, s).items()}
    assert got == want


def test_paths_follow_real_edges(graph):
    rows, e = graph
    pairs = set(rows)
    dist = brute_distances(rows, 3)
    for r in paths.shortest_paths_from_source(e, 3).collect():
        if r.distance is None:
            assert r.id not in dist
            continue
        assert r.distance == dist[r.id]
        if r.id == 3:
            assert r.path == [3]
            continue
        walk = [r.id] + r.path
        assert len(r.path) == r.distance and r.path[-1] == 3
        assert all((walk[i + 1], walk[i]) in pairs for i in range(len(walk) - 1))
        # the predecessor is the smallest in-neighbour one step nearer
        preds = [a for a, b in pairs if b == r.id and dist.get(a) == r.distance - 1]
        assert r.path[0] == min(preds)
