"""Communities, core numbers, user profiles and merged deliveries against plain statements of their rules."""

import os
import random
import tempfile

from followgraph.plans import jobs


def random_edges(seed):
    """A made-up graph with a hub, repeated rows, self-follows and a chain."""
    rnd = random.Random(seed)
    edges = [(rnd.randrange(1, 25), rnd.randrange(1, 25)) for _ in range(120)]
    edges += [(1, i) for i in range(2, 20)] + [(i, 1) for i in range(2, 12)] + edges[:10]
    return edges + [(40, 41), (41, 42), (50, 50)]


def frame(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def test_merged_exports(spark):
    # made-up deliveries with one malformed line each
    schema = "file_name string, line_no bigint, line string"
    edge_lines = spark.createDataFrame([("a.csv", 1, "1,2"), ("a.csv", 2, "007,8"), ("a.csv", 3, "1,x")], schema)
    adjacency = spark.createDataFrame([("b.txt", 1, "1\t2,2,3"), ("b.txt", 2, "bad line")], schema)
    out = os.path.join(tempfile.mkdtemp(prefix="merge-"), "out")
    got = jobs.merge_exports_job(frame(spark, [(1, 2), (1, 2), (5, 5)]), edge_lines, adjacency, out)
    assert {tuple(r) for r in got.collect()} == {(1, 2, 2, 1, 2), (7, 8, 0, 1, 0), (1, 3, 0, 0, 1), (5, 5, 1, 0, 0)}
    for name in ("edge_lines", "adjacency_lines"):
        assert spark.read.parquet(f"{out}/quarantine/{name}").count() == 1
