"""Results of the written and sampled jobs, computed anew in plain Python from the same tables."""

import hashlib
from collections import Counter, defaultdict

import pytest

from followgraph import queries as q
from followgraph.sources import lines, tables


@pytest.fixture(scope="module")
def follows(spark, sf001):
    return [tuple(r) for r in tables.edges(spark, sf001).select("src", "dst").collect()]


def distances_from(follows, source):
    after = defaultdict(set)
    for a, b in follows:
        after[a].add(b)
    found, level = {source: 0}, {source}
    while level:
        level = {n for v in level for n in after[v]} - found.keys()
        found |= dict.fromkeys(level, max(found.values()) + 1)
    return found


def rounds_of_kmeans(values, centres, rounds=11):
    """``{(iteration, centroid): (size, sse)}`` and the last centres: nearest centre, the smaller on a tie."""
    told = {}
    centres = sorted(set(centres))
    for iteration in range(rounds):
        groups = defaultdict(list)
        for v in values:
            groups[min(centres, key=lambda c: (abs(v - c), c))].append(v)
        error = sum(int(100 * sum((v - c) ** 2 for v in group) + 0.5) for c, group in groups.items()) / 100
        centres = sorted(sum(g) / len(g) for g in groups.values())
        told |= {(iteration, round(sum(g) / len(g), 6)): (len(g), pytest.approx(error)) for g in groups.values()}
    return told, centres


def test_sampled_diameter(spark, sf001, follows):
    followers = {a for a, _ in follows}
    sources = sorted(followers, key=lambda a: (hashlib.md5(f"8:{a}".encode()).hexdigest(), a))[:4]
    farthest = {s: max(distances_from(follows, s).values()) for s in sources}
    got = q.diameter_sample_job(spark, sf001).collect()
    assert {r.source: r.eccentricity for r in got} == farthest
    assert {r.diameter_lower_bound for r in got} == {max(farthest.values())}


def test_round_progress(spark, sf001, follows):
    found = Counter(distances_from(follows, tables.sample_source(spark, sf001)).values())
    got = {r.round: r.improved for r in q.shortest_path_round_progress(spark, sf001).collect()}
    assert got == {d: found.get(d, 0) for d in range(1, max(found) + 2)}


def test_adjacency_export(spark, sf001, follows):
    lists = defaultdict(list)
    for a, b in follows:
        lists[a].append(b)
    got = q.adjacency_export_job(spark, sf001).collect()
    assert {r[0]: list(r[1]) for r in got} == {a: sorted(near) for a, near in lists.items()}


def same_rounds(df, told):
    assert {(r.iteration, round(r.centroid, 6)): (r.size, r.sse) for r in df.collect()} == told


def test_clusters_of_follower_counts(spark, sf001, follows):
    counts = Counter(b for _, b in follows)
    _, centres = rounds_of_kmeans(counts.values(), tables.kmeans_seeds(spark, sf001, "fine6"))
    for r in q.assign_follower_clusters(spark, sf001).collect():
        assert r.followers == counts.pop(r.id)
        assert r.centroid == pytest.approx(min(centres, key=lambda c: (abs(r.followers - c), c)))
    assert not counts


def test_kmeans_from_quarters_of_the_maximum(spark, sf001, follows):
    counts = Counter(b for _, b in follows).values()
    told, _ = rounds_of_kmeans(counts, [max(counts) * i / 4 for i in range(1, 5)])
    same_rounds(q.follower_kmeans_chain(spark, sf001), told)


def test_kmeans_of_delivered_counts(spark, sf001):
    values = [r.value for r in lines.parse_tally_lines(tables.tally_lines(spark, sf001)).collect()]
    told, _ = rounds_of_kmeans(values, tables.kmeans_seeds(spark, sf001, "spread4"))
    same_rounds(q.kmeans_followers_job(spark, sf001), told)
