"""Routing tests for a town subgraph that is attached to a hub and too large for a single graph cell."""

from itertools import pairwise

import pytest

from linewise.operators.graph.cells import PartitionedGraph
from linewise.operators.graph.cutting import cut_edges
from linewise.operators.graph.router import Router
from linewise.runtime import limits
from tests.support.compare import assert_same_rows
from tests.support.inputs import override_limits

TOWN_STOPS = [f"town{i}" for i in range(1, 7)]
SPUR_STOPS = [f"spur{i}" for i in range(6)]


@pytest.fixture(scope="module")
def router(spark):
    paths = [["hub", *TOWN_STOPS], *[["hub", spur] for spur in SPUR_STOPS]]
    edges = [
        (*pair[::direction], 1)
        for path in paths
        for pair in pairwise(path)
        for direction in (1, -1)
    ]
    with override_limits(
        spark, {limits.MAX_CELL_EDGES: 6, limits.HUB_DEGREE_THRESHOLD: 6}
    ):
        graph = cut_edges(
            spark.createDataFrame(edges, "src string, dst string, weight long")
        )
    assert graph.has_through_cells
    return Router(graph, ("weight",))


def test_only_searches_with_endpoint_in_town_visit_town_cells(
    spark, router, monkeypatch
):
    town_cells = {
        row.cell for row in router.cells.members.collect() if row.node in TOWN_STOPS
    }
    town_searches = set()
    original_run = PartitionedGraph.run

    def spy_run(graph, function, schema, seeds, targets=None):
        town_searches.update(
            row.search for row in seeds.collect() if row.cell in town_cells
        )
        return original_run(graph, function, schema, seeds, targets)

    monkeypatch.setattr(PartitionedGraph, "run", spy_run)
    routes = [
        ("spur0", "spur1", 2),
        ("hub", "spur2", 1),
        ("spur3", "hub", 1),
        ("town6", "spur0", 7),
    ]
    routes += [("spur4", stop, hops) for hops, stop in enumerate(TOWN_STOPS, start=2)]
    pairs = spark.createDataFrame(
        [route[:2] for route in routes], "origin string, destination string"
    )
    assert_same_rows(router.between(pairs), routes)
    assert town_searches == {"town6", "spur4"}
