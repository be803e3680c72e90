"""Starting centres chosen from the points lead close to the best division there is."""

import os
import random
from itertools import combinations

import pytest

from followgraph import queries as q
from followgraph.plans import kmeans
from followgraph.session import scratch_path
from followgraph.sources import tables


def squared_error(values):
    mean = sum(values) / len(values)
    return sum((v - mean) ** 2 for v in values)


def least_error(values, k):
    """The smallest error of any division of the sorted values into ``k`` neighbouring groups."""
    cuts = [i for i in range(1, len(values)) if values[i] != values[i - 1]]
    return min(sum(squared_error(values[a:b]) for a, b in zip((0, *c), (*c, len(values)))) for c in combinations(cuts, k - 1))


@pytest.mark.parametrize("seed", [1, 2])
def test_near_the_best_division(spark, seed):
    rnd = random.Random(seed)
    values = sorted([rnd.randrange(1, 12) for _ in range(60)] + [int(rnd.paretovariate(0.6)) for _ in range(12)] + [90_000, 100_000])
    points = spark.createDataFrame([(float(v),) for v in values], "value double")
    centres = kmeans.choose_centres(points, 4, seed=seed)
    assert set(centres) <= set(values) and len(centres) == 4
    assert centres == kmeans.choose_centres(points.repartition(3), 4, seed=seed)
    final = kmeans.kmeans_1d(points, centres).final_centres()
    groups = {}
    for v in values:
        groups.setdefault(min(final, key=lambda c: (abs(v - c), c)), []).append(v)
    assert sum(map(squared_error, groups.values())) <= 1.5 * least_error(values, 4)


def test_few_values_are_clusters_of_their_own(spark):
    points = spark.createDataFrame([(3.0,), (3.0,), (8.0,)], "value double")
    assert kmeans.choose_centres(points, 4) == [3.0, 8.0]
    assert kmeans.choose_centres(points, 2) == [3.0, 8.0]
    assert kmeans.choose_centres(points.limit(0), 4) == []


def test_follower_tiers(spark, sf001):
    out = scratch_path(spark, "tiers-test")
    rows = q.follower_tiers_job(spark, sf001, out=out).collect()
    followed = tables.edges(spark, sf001).select("dst").distinct().count()
    assert {r.iteration for r in rows} == set(range(11))
    assert all(sum(r.size for r in rows if r.iteration == i) == followed for i in range(11))
    assert len(spark.read.text(os.path.join(out, "start")).collect()) == 4
