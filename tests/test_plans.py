"""Physical plans: pushdown, pruning, partial aggregation, join choice and layout."""

import pytest
from pyspark.sql import functions as F

from followgraph import queries as q
from followgraph.plans import bfs, jobs
from followgraph.session import cut_lineage, next_round, static_planning
from followgraph.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def without_cached_builds(plan: str) -> str:
    """The plan with the subtrees that build cached relations left out."""
    kept, skip_indent = [], None
    for line in plan.split("\n"):
        indent = len(line) - len(line.lstrip(" :|+-"))
        if skip_indent is not None and indent > skip_indent:
            continue
        skip_indent = None
        kept.append(line)
        if "InMemoryRelation" in line:
            skip_indent = indent
    return "\n".join(kept)


def test_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_of(q.follower_count_histogram(spark, sf001))
    assert "PushedFilters: [IsNotNull(followee)]" in plan
    assert "ReadSchema: struct<followee:bigint>" in plan
    assert "partial_count" in plan


def test_as_of_bound_and_event_dedup_limit(spark, sf001):
    plan = plan_of(q.follow_state_as_of(spark, sf001))
    # the per-id and per-pair top-1 run partially before their shuffles
    assert plan.count("WindowGroupLimit") >= 4 and "Partial" in plan


@pytest.mark.parametrize(
    "name",
    ["follower_count_histogram", "mutual_follow_pairs",
     "apply_follow_events", "ingest_tally_lines", "reconcile_tally_counts"],
)
def test_no_python_in_core_plans(spark, sf001, name):
    plan = plan_of(getattr(q, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_search_round_keeps_layouts(spark, sf001):
    e = tables.edges(spark, sf001)
    src = tables.bfs_sources(spark, sf001).select(F.col("source_id").alias("source"))
    levels = bfs.bfs_levels(e, src, max_depth=2)
    with static_planning(spark):
        graph = bfs.prepare_search_graph(e)
        cand = bfs.expand(levels[-1].select("source", "id"), graph).select("source", "id").distinct()
        visited = bfs.Visited(graph.partitions)
        for level in levels:
            visited.add(level)
        plan = without_cached_builds(plan_of(visited.leave_out(cand)))
        graph.edges.unpersist()
    # one shuffle of the frontier to the edge layout and one of the candidates
    # (plus the broadcast of the small hot-key table); the persisted edges and
    # the level checkpoints are read in place and not sorted again
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Exchange hashpartitioning(src") == 1
    assert plan.count("Exchange hashpartitioning(source") == 1
    assert "InMemoryTableScan" in plan and "Union" not in plan


def test_written_path_search_leaves_edges_in_place(spark, sf001):
    source = tables.sample_source(spark, sf001)
    start = spark.createDataFrame([(source, 0, [source])], "id bigint, distance bigint, path array<bigint>")
    with static_planning(spark):
        graph = bfs.prepare_search_graph(tables.edges(spark, sf001))
        tree = cut_lineage(start.repartition(graph.partitions, "id").sortWithinPartitions("id"))
        plan = without_cached_builds(plan_of(jobs.next_reached(tree, graph, 1)))
        graph.edges.unpersist()
    depth, above = [], []  # the operators from the nearest join down to the edges
    for line in plan.split("\n"):
        indent = len(line) - len(line.lstrip(" :|+-"))
        while depth and depth[-1] >= indent:
            depth.pop(), above.pop()
        depth.append(indent), above.append(line)
        if "InMemoryTableScan" in line:
            break
    to_join = above[max(i for i, step in enumerate(above) if "Join" in step) :]
    assert "InMemoryTableScan" in to_join[-1]
    assert not any("Exchange" in step or "Sort " in step for step in to_join)


def test_visited_tables_stay_few(spark):
    visited = bfs.Visited(4)
    with static_planning(spark):
        for i in range(21):
            visited.add(spark.range(i, i + 1).select(F.lit(1).cast("bigint").alias("source"), "id"))
        left = visited.leave_out(spark.range(30).select(F.lit(1).cast("bigint").alias("source"), "id"))
        assert [generation for generation, _ in visited.tables] == [2, 1, 0]
        assert sorted(r.id for r in left.collect()) == list(range(21, 30))


def test_rounds_keep_a_true_size(spark):
    table = spark.range(100).select("id", F.col("id").alias("value"))
    for _ in range(6):
        table = next_round(table.join(table.toDF("id", "other"), "id").select("id", F.greatest("value", "other").alias("value")))
    estimate = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(estimate)) < 100_000  # 100 rows of two numbers; a product of both sides in each round has 250 digits
