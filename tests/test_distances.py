"""Distances between all users against breadth-first searches in plain Python, on small made-up graphs."""

import random

import pytest

from followgraph.plans import  jobs
from followgraph.session import scratch_path
from followgraph.sources import tables


def random_graph(seed, users, count):
    rnd = random.Random(seed)
    ids = [rnd.randrange(1 << 40) for _ in range(users)]
    return [(rnd.choice(ids), rnd.choice(ids[: users // 2] if rnd.random() < 0.3 else ids)) for _ in range(count)]


GRAPHS = {
    "random": random_graph(1, 60, 130) + random_graph(2, 5, 12),
    "chain of circles": [(i, i + 1) for i in range(1, 9)] + [(9, 5), (3, 1), (20, 20), (4, 5), (4, 5), (30, 9)],
    "hub": [(i, 0) for i in range(1, 40)] + [(0, 1), (0, 2), (2, 50), (50, 51), (51, 3), (3, 2)],
    "no way back": [(5, 7), (7, 9), (5, 9)],
}


def distances(edges):
    """``{user: {reached user: distance}}``"""
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
        after.setdefault(b, set())
    found = {}
    for source in after:
        seen, level = {source: 0}, [source]
        while level:
            level = sorted({n for v in level for n in after[v]} - seen.keys())
            seen |= dict.fromkeys(level, max(seen.values()) + 1)
        found[source] = seen
    return found


@pytest.fixture(params=GRAPHS)
def graph(request, spark):
    rows = GRAPHS[request.param]
    return spark.createDataFrame(rows, "src bigint, dst bigint").repartition(3), distances(rows)


def test_distance_profile(spark, graph):
    edges, known = graph
    out = scratch_path(spark, "profile-test")
    got = {r.id: r for r in jobs.distance_profile_job(edges, out).collect()}
    assert got.keys() == known.keys()
    pairs = []
    for user, reached in known.items():  # sketches of few users are exact
        far = sorted(d for d in reached.values() if d)
        pairs += far
        assert got[user].reached == len(far)
        if far:
            assert got[user].mean_distance == pytest.approx(sum(far) / len(far))
            assert got[user].effective_diameter == far[-(-9 * len(far) // 10) - 1]
        else:
            assert got[user].mean_distance is None and got[user].effective_diameter is None
    whole = spark.read.parquet(f"{out}/graph").collect()
    assert [(r.users, r.connected_pairs) for r in whole] == [(len(known), len(pairs))]
    assert whole[0].mean_distance == pytest.approx(sum(pairs) / len(pairs))
    assert whole[0].effective_diameter == sorted(pairs)[-(-9 * len(pairs) // 10) - 1]


def test_sketches_of_many_users_stay_close(spark, sf001):
    edges = tables.edges(spark, sf001)
    known = distances([tuple(r) for r in edges.collect()])
    off = []
    for r in jobs.distance_profile_job(edges, scratch_path(spark, "profile-test")).collect():
        far = [d for d in known[r.id].values() if d]
        off.append(abs(r.reached - len(far)) > max(2, 0.1 * len(far)))
        assert not far or r.mean_distance == pytest.approx(sum(far) / len(far), rel=0.1)
    assert not any(off)
