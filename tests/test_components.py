"""Connected parts of the graph against reachability, and joins with hot keys against plain ones."""

import random
from collections import Counter

import pytest

from followgraph.functions.skew import grid_join
from followgraph.plans import components


def reach(edges):
    """The vertices that each vertex of ``edges`` reaches, itself included."""
    found = {u: {u} for e in edges for u in e}
    while True:
        grown = {u: s.union(*(found[b] for a, b in edges if a == u)) for u, s in found.items()}
        if grown == found:
            return found
        found = grown


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    # a made-up graph: sparse random parts, a long ring, a chain, a self-follow and repeated rows
    rnd = random.Random(seed)
    edges = [(rnd.randrange(1, 40), rnd.randrange(1, 40)) for _ in range(45)]
    ring = rnd.sample(range(100, 120), 20)
    edges += list(zip(ring, ring[1:] + ring[:1])) + [(200 + i, 201 + i) for i in range(9)] + [(300, 300)] + edges[:5]
    ahead, either = reach(edges), reach(edges + [(b, a) for a, b in edges])
    want = {(u, min(either[u]), min(v for v in ahead[u] if u in ahead[v])) for u in ahead}
    got = components.graph_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_components_of_no_edges(spark):
    assert components.graph_components(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_grid_join_splits_keys_by_their_yield(spark):
    left = [(1, i % 300) for i in range(400)] + [(k, k) for k in range(2, 60)]
    right = [(1, i) for i in range(300)] + [(k, -k) for k in range(30, 90)]
    rows = grid_join(spark.createDataFrame(left, "k int, x int"), spark.createDataFrame(right, "j int, y int"), "k", "j")
    want = Counter((k, x, j, y) for k, x in left for j, y in right if k == j)
    assert Counter(map(tuple, rows.collect())) == want
