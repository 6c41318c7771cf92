"""Tests for the physical plan properties that determine performance on large timetables."""

import re

import pytest

from linewise.cli import BATCH_JOBS
from linewise.operators.graph.centrality import betweenness
from linewise.operators.graph.router import Router
from linewise.plans.inputs import load_segments


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_segments_use_one_shuffle_and_one_window(spark, sample_dir, plan_of):
    plan = plan_of(load_segments(spark, sample_dir))
    assert (nodes(plan).count("Exchange"), nodes(plan).count("Window")) == (1, 1)
    assert "headsign" not in plan


def test_trip_summaries_reuse_trip_partitioning(spark, sample_dir, plan_of):
    assert (
        nodes(plan_of(BATCH_JOBS["trip_summaries"](spark, sample_dir))).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        "feed_integrity_report",
        "nearby_stop_pairs",
        "platform_transfer_edges",
        "stop_headways",
    ],
)
def test_relational_jobs_avoid_python_udfs_and_nested_loop_joins(
    spark, sample_dir, plan_of, job
):
    plan_nodes = nodes(plan_of(BATCH_JOBS[job](spark, sample_dir)))
    assert plan_nodes
    assert not [
        node
        for node in plan_nodes
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", node)
    ]


def test_routing_uses_only_equi_joins(spark, sample_dir, plan_of):
    plan_nodes = nodes(plan_of(BATCH_JOBS["route_legs"](spark, sample_dir)))
    assert plan_nodes.count("FlatMapGroupsInArrow") == 1
    assert not [node for node in plan_nodes if re.search("Cartesian|NestedLoop", node)]


def test_betweenness_sample_pairs_are_not_collected_to_driver(
    spark, plan_of, monkeypatch
):
    captured_pairs = []
    original_between = Router.between

    def spy_between(router, pairs, **kwargs):
        captured_pairs.append(pairs)
        return original_between(router, pairs, **kwargs)

    monkeypatch.setattr(Router, "between", spy_between)
    stops = spark.range(50).selectExpr(
        "string(id) AS stop_id", "'0' AS component_id", "50L AS component_size"
    )
    betweenness(
        stops,
        spark.range(49).selectExpr(
            "string(id) AS src", "string(id + 1) AS dst", "1L AS weight"
        ),
    )
    plan_nodes = nodes(plan_of(captured_pairs[0]))
    assert "Generate" in plan_nodes and "BroadcastExchange" not in plan_nodes
