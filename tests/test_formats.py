"""Text layouts: exact lines written and round trips back to typed rows."""

import os
import tempfile

import pytest

from followgraph.operators.adjacency import adjacency_list
from followgraph.plans import jobs
from followgraph.sources import formats, lines


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="fmt-"), name)


def text_lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_count_layouts(spark):
    e = spark.createDataFrame([(1, 2), (3, 2), (1, 4)], "src bigint, dst bigint")
    for layout, want in [("csv", ["2,2", "4,1"]), ("tsv", ["2\t2", "4\t1"]), ("tuples", ["(2,2)", "(4,1)"])]:
        out = fresh(layout)
        rows = jobs.follower_count_job(e, out, layout)
        assert text_lines(spark, out) == want
        assert sorted(tuple(r) for r in rows.collect()) == [(2, 2), (4, 1)]


def test_existing_output_is_not_overwritten(spark):
    e = spark.createDataFrame([(1, 2)], "src bigint, dst bigint")
    out = fresh("counts")
    jobs.follower_count_job(e, out)
    with pytest.raises(Exception):
        jobs.follower_count_job(e, out)


def test_adjacency_round_trip(spark):
    e = spark.createDataFrame([(1, 3), (1, 2), (1, 3), (5, 5)], "src bigint, dst bigint")
    out = fresh("adj")
    formats.write_adjacency(adjacency_list(e), out)
    assert text_lines(spark, out) == ["1\t2,3,3", "5\t5"]
    raw = spark.read.text(out).selectExpr("'f' AS file_name", "0L AS line_no", "value AS line")
    back = {r.id: r.neighbors for r in lines.parse_adjacency_lines(raw).collect()}
    assert back == {1: [2, 3, 3], 5: [5]}


def test_path_state_round_trip(spark):
    state = spark.createDataFrame(
        [(4, [5], 2, [2, 1]), (5, None, 3, [4, 2, 1]), (6, [1, 7], None, None)],
        "id bigint, neighbors array<bigint>, distance bigint, path array<bigint>",
    )
    out = fresh("state")
    formats.write_path_state(state, out)
    assert text_lines(spark, out) == [
        "4\t5 2 2,1",
        "5\tnull 3 4,2,1",
        "6\t1,7 9223372036854775807 null",
    ]
    back = sorted(tuple(r) for r in formats.read_path_state(spark, out).collect())
    assert back == sorted(tuple(r) for r in state.collect())


def test_malformed_edge_lines_are_quarantined(spark):
    # made-up malformed lines: extra field, one field, letters, blank, leading zeros
    raw = spark.createDataFrame(
        [("f", i + 1, t) for i, t in enumerate(["1,2", "3,4,extra", "5", "x,6", "", "007,8", "１,2", "1 ,2"])],
        "file_name string, line_no bigint, line string",
    )
    good = sorted((r.follower, r.followee) for r in lines.parse_edge_lines(raw).collect())
    assert good == [(1, 2), (7, 8)]
    assert lines.quarantined_edge_lines(raw).count() == 5
    with pytest.raises(lines.MalformedLineError):
        lines.read_edges_strict(raw)


def test_tally_rules(spark):
    raw = spark.createDataFrame(
        [("t", i + 1, t) for i, t in enumerate(["1\t5", " 2  7.5 ", "3", "4\t-1", "5\tn/a", "", "6\t17.0\r"])],
        "file_name string, line_no bigint, line string",
    )
    got = sorted((r.id, r.value) for r in lines.parse_tally_lines(raw).collect())
    assert got == [(1, 5.0), (2, 7.5), (6, 17.0)]
    assert lines.quarantined_tally_lines(raw).count() == 3


def test_kmeans_resume_redoes_incomplete_round(spark):
    from followgraph.plans import kmeans as km

    pts = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10, 11, 12, 40]], "value double")
    full = km.kmeans_1d(pts, [1, 2, 50]).rows()
    out = fresh("centres")
    jobs.kmeans_written(pts, [1, 2, 50], out, iterations=4)
    resumed = jobs.kmeans_resume(pts, [1, 2, 50], out).rows()
    assert resumed == full[len(full) - len(resumed):]
    assert resumed[0][0] == 4


def _half_written(spark, folder):
    """What a stop inside a write leaves: part files without a commit marker."""
    spark.range(3).selectExpr("cast(id as string) AS value").write.text(folder)
    os.remove(os.path.join(folder, "_SUCCESS"))


@pytest.mark.parametrize("stopped_after", [0, 1, 4, 11])
def test_kmeans_rounds_survive_a_stop(spark, stopped_after):
    pts = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10, 11, 12, 40]], "value double")
    out = fresh("centres")
    if stopped_after:
        jobs.kmeans_written(pts, [1, 2, 50], out, iterations=stopped_after)
    _half_written(spark, f"{out}/iteration={stopped_after}")
    _half_written(spark, f"{out}/summary={stopped_after}")
    jobs.kmeans_resume(pts, [1, 2, 50], out)
    whole = jobs.kmeans_written(pts, [1, 2, 50], fresh("centres"))
    assert jobs.written_rounds(spark, out).rows() == whole.rows() and len(whole.rounds) == 11


@pytest.mark.parametrize("stopped_after", [None, 0, 2])
def test_path_rounds_survive_a_stop(spark, stopped_after):
    raw = spark.createDataFrame([("a.txt", i + 1, f"{i}\t{i + 1},{i + 2}") for i in range(8)], "file_name string, line_no bigint, line string")
    whole = jobs.shortest_paths_driver_job(raw, 0, fresh("paths"))
    out = fresh("paths")
    if stopped_after is None:
        _half_written(spark, f"{out}/quarantine")
    else:
        jobs.shortest_paths_driver_job(raw, 0, out, max_rounds=stopped_after)
        _half_written(spark, f"{out}/state/round={stopped_after + 1}")
    resumed = jobs.shortest_paths_resume_job(raw, 0, out)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))


def test_ingest_job_writes_edges_quarantine_and_report(spark):
    # made-up delivered file with a header, a blank line and two malformed lines
    raw = spark.createDataFrame(
        [("e.csv", i + 1, t) for i, t in enumerate(["follower,followee", "1,2", "", "x,3", "4,5,6", "7,8"])],
        "file_name string, line_no bigint, line string",
    )
    out = fresh("ingest")
    edges = jobs.ingest_edge_lines_job(raw, out)
    assert sorted((r.line_no, r.follower, r.followee) for r in edges.collect()) == [(2, 1, 2), (6, 7, 8)]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 2
    report = spark.read.parquet(os.path.join(out, "report")).collect()[0]
    assert (report.lines, report.edges, report.skipped, report.quarantined) == (6, 2, 2, 2)
