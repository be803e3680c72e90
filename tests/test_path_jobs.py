"""The round-by-round path job over adjacency text agrees with the search
operators, writes one state folder per round and resumes from any of them."""

import os
import tempfile

from followgraph.plans import jobs, paths
from followgraph.sources import formats, lines

X4_LINES = ["1\t2,3", "2\t4", "3\t4", "4\t5", "6\t1,7", "8", "9\t", "bad line"]


def raw_lines(spark):
    return spark.createDataFrame(
        [("adj.txt", i + 1, t) for i, t in enumerate(X4_LINES)], "file_name string, line_no bigint, line string"
    )


def rows(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_driver_job_matches_search(spark):
    out = tempfile.mkdtemp(prefix="paths-")
    raw = raw_lines(spark)
    got = jobs.shortest_paths_driver_job(raw, 1, os.path.join(out, "run"))
    want = paths.shortest_paths_from_source(lines.adjacency_edges(raw), 1)
    assert rows(got) == rows(want)
    assert spark.read.parquet(os.path.join(out, "run", "quarantine")).count() == 1
    progress = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "run", "progress")).collect())
    assert progress == [(1, 2), (2, 1), (3, 1), (4, 0)]
    assert jobs.last_complete_round(spark, os.path.join(out, "run", "state")) == 4


def test_resume_reaches_the_same_state(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="resume-"), "run")
    raw = raw_lines(spark)
    jobs.shortest_paths_rounds(lines.adjacency_edges(raw), 1, f"{out}/state", max_rounds=1)
    resumed = jobs.shortest_paths_resume_job(raw, 1, out)
    full = jobs.shortest_paths_driver_job(raw, 1, out + "-full")
    assert rows(resumed) == rows(full)


def test_farthest_vertices_order(spark):
    out = tempfile.mkdtemp(prefix="far-")
    raw = raw_lines(spark)
    jobs.shortest_paths_driver_job(raw, 1, os.path.join(out, "run"))
    last = jobs.last_complete_round(spark, os.path.join(out, "run", "state"))
    ranked = jobs.farthest_vertices_job(os.path.join(out, "run", "state", f"round={last}"), os.path.join(out, "rank"), spark)
    text = [r.value for r in spark.read.text(os.path.join(out, "rank")).collect()]
    assert sorted(text) == sorted(["5\t3", "4\t2", "2\t1", "3\t1", "1\t0"])
    assert [tuple(r) for r in ranked.collect()] == [(5, 3), (4, 2), (2, 1), (3, 1), (1, 0)]
    assert formats.read_path_state(spark, os.path.join(out, "run", "state", f"round={last}")).count() == 6


def test_improved_count_between_written_rounds(spark):
    out = tempfile.mkdtemp(prefix="improved-")
    raw = raw_lines(spark)
    jobs.shortest_paths_driver_job(raw, 1, os.path.join(out, "run"))
    state = os.path.join(out, "run", "state")
    counts = [
        jobs.improved_count(
            formats.read_path_state(spark, f"{state}/round={r - 1}"), formats.read_path_state(spark, f"{state}/round={r}")
        ).collect()[0].improved
        for r in range(1, 5)
    ]
    assert counts == [2, 1, 1, 0]
