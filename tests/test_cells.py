"""Tests for replicating graph cells across search tasks."""

import pyarrow as pa
import pytest

from linewise.operators.graph.cells import PartitionedGraph
from linewise.operators.graph.in_cell import LINK, SEED, filter_by_role
from linewise.runtime import limits
from tests.support.compare import assert_same_rows
from tests.support.inputs import override_limits


def report_visible_links(rows):
    search_ids = filter_by_role(rows, SEED)["search"]
    link_names = " ".join(sorted(filter_by_role(rows, LINK)["name"].to_pylist()))
    return pa.table({"search": search_ids, "links": [link_names] * len(search_ids)})


def assert_searches_see_layer_links(spark, layer_count, search_count):
    """Assert that every search receives exactly the links in its layer."""
    layers = [str(index) for index in range(layer_count)]
    links = [
        (1, "walk", None),
        (1, "daily", layers),
        (1, "once", ["0"]),
        (1, "never", []),
        (2, "elsewhere", None),
    ]
    seeds = [
        (1, layers[index % layer_count], str(index), 2) for index in range(search_count)
    ]
    graph = PartitionedGraph(
        spark.createDataFrame(links, "cell long, name string, layers array<string>"),
        members=None,
    )
    seeds = spark.createDataFrame(
        seeds, "cell long, layer string, search string, node_count long"
    )
    actual_df = graph.run(
        report_visible_links,
        spark.createDataFrame([], "search string, links string").schema,
        seeds,
    )
    expected = [
        (str(n), "daily walk" if n % layer_count else "daily once walk")
        for n in range(search_count)
    ]
    assert_same_rows(actual_df, expected)


def test_seven_daily_layers_share_one_cell_replica(spark, monkeypatch):
    replicas = []
    original_copies = PartitionedGraph._copies
    monkeypatch.setattr(
        PartitionedGraph,
        "_copies",
        lambda *args: replicas.append(original_copies(*args)) or replicas[-1],
    )
    assert_searches_see_layer_links(spark, layer_count=7, search_count=21)
    assert_same_rows(replicas[0].select("name"), [("walk",), ("daily",), ("once",)])


@pytest.mark.parametrize("layer_count", [3, 40])
def test_skewed_cell_processes_each_search_exactly_once(spark, layer_count):
    with override_limits(spark, {limits.SEARCHES_PER_TASK: 2}):
        assert_searches_see_layer_links(spark, layer_count, search_count=200)
