"""Accounts of widest reach and the fate of suggestions against plain Python."""

from collections import Counter, defaultdict
from followgraph.plans.coverage import widest_reach
from followgraph.sources import tables


def greedy(pairs, k):
    followers, seen, rows = defaultdict(set), set(), []
    for a, b in pairs:
        followers[b].add(a)
    for rank in range(1, k + 1):
        best = min(followers, key=lambda b: (-len(followers[b] - seen), b), default=None)
        if best is None or not (added := followers[best] - seen):
            break
        seen |= added
        rows.append((rank, best, len(followers[best]), len(added), len(seen)))
    return rows


def test_widest_reach(spark, sf001):
    edges = tables.edges(spark, sf001)
    assert [tuple(r) for r in widest_reach(edges, 6).collect()] == greedy([tuple(r) for r in edges.collect()], 6)
    few = [(1, 7), (2, 7), (3, 7), (1, 8), (2, 8), (4, 9), (4, 9)]
    table = spark.createDataFrame(few, "src bigint, dst bigint")
    assert [tuple(r) for r in widest_reach(table).collect()] == [(1, 7, 3, 3, 3), (2, 9, 1, 1, 4)] == greedy(few, 20)
    assert widest_reach(table.limit(0)).count() == 0


def suggested(edges, n):
    """The same suggestions by brute force."""
    follows = {}
    for a, b in edges:
        follows.setdefault(a, set()).add(b)
    rows = []
    for a, mine in follows.items():
        score = Counter(c for b in mine for c in follows.get(b, ()) if c != a and c not in mine)
        rows += [(a, i, c, k) for i, (c, k) in enumerate(sorted(score.items(), key=lambda x: (-x[1], x[0]))[:n], 1)]
    return sorted(rows)
