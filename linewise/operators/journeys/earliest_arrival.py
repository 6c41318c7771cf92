"""Earliest-arrival queries, solved as a time-dependent shortest-path problem."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.clock import SECONDS_PER_DAY
from linewise.operators.graph.cells import PartitionedGraph
from linewise.operators.graph.cutting import GraphPartitioner
from linewise.operators.graph.search import Search
from linewise.operators.journeys.board_scan import scan_departure_boards
from linewise.operators.journeys.bundles import (
    TIME_ARRAY_COLUMNS,
    bundle_segments,
    explode_bundles,
)
from linewise.operators.journeys.questions import (
    seeds_and_targets,
    service_layers,
    timed_questions,
    with_answers,
)
from linewise.operators.network import EDGE_KEY, Network
from linewise.relational.combine import with_lookup_hint, union_all
from linewise.runtime import limits
from linewise.runtime.scratch import materialize_measured

_LINK_KEY = [*EDGE_KEY, "part"]


def earliest_arrivals(
    requests: DataFrame, segments: DataFrame, network: Network, dates: DataFrame
) -> DataFrame:
    """Return each request's ``start_sec`` and earliest ``arrival_sec``, using the services on its UTC date.

    Travellers may wait indefinitely, change trains at a stop instantly, and walk at any time. The segments
    are read twice, so for a large feed it is best to store and pass the output of ``bundle_segments``.
    """
    queries = timed_questions(requests, network.nodes)
    cells = _partition_graph(
        _build_departure_boards(
            segments, network.rides, service_layers(queries, dates)
        ),
        network.walks,
    )
    search = Search(
        replace(cells, layers_at_once=True),
        scan_departure_boards,
        rank=("arrival_sec",),
    )
    arrivals = search.to_targets(*seeds_and_targets(queries))
    return with_answers(queries, arrivals).select(
        "request_id", "status", "start_sec", "arrival_sec"
    )


def _build_departure_boards(
    segments: DataFrame, edges: DataFrame, layers: DataFrame
) -> DataFrame:
    """Return the bundles usable on a requested date, with their ``layers`` and their ``part`` of the stop pair.

    A part holds at most ``SECONDS_PER_DAY`` rides. Skewed travel ``edges`` with more segments are split into one part
    per service and 24-hour period, keeping only the fastest ride per departure second. Other edges have a single part.
    """
    boards = (
        bundle_segments(segments)
        .filter(F.isnotnull("day") & (F.col("src") != F.col("dst")))
        .withColumn("part", F.lit(0))
    )
    skewed_edges, count = materialize_measured(
        edges.filter(F.col("segment_count") > SECONDS_PER_DAY).select(*EDGE_KEY)
    )
    if count:
        skewed_boards, other_boards = (
            boards.join(with_lookup_hint(skewed_edges, count), list(EDGE_KEY), how)
            for how in ("semi", "anti")
        )
        by_departure = explode_bundles(skewed_boards).groupBy(
            "from_stop_id", "to_stop_id", "service_id", "start_time_sec"
        )
        fastest = by_departure.agg(
            F.min("end_time_sec").alias("end_time_sec"),
            F.lit(None).cast("string").alias("route_id"),
        )
        boards = other_boards.unionByName(
            bundle_segments(fastest).withColumn("part", F.xxhash64("service_id", "day"))
        )
    return boards.join(layers, "service_id").select(
        *_LINK_KEY, *TIME_ARRAY_COLUMNS, "layers"
    )


def _partition_graph(boards: DataFrame, walks: DataFrame) -> PartitionedGraph:
    """Partition using link sizes only, then join the times back, since partitioning rewrites links several times."""
    sizes = boards.groupBy(*_LINK_KEY).agg(F.sum(F.array_size("leaves")).alias("size"))
    partitioner = GraphPartitioner(
        F.array(*EDGE_KEY),
        F.coalesce("size", F.lit(1)),
        limits.MAX_CELL_RIDES.of(boards.sparkSession),
    )
    cells = partitioner.cut(union_all([sizes, walks]))
    links = cells.marked_links()
    is_walk = F.isnull("size")
    ride_links = boards.join(links.filter(~is_walk).hint("shuffle_hash"), _LINK_KEY)
    return cells.with_links(
        union_all([ride_links, links.filter(is_walk)]).drop("part", "size")
    )
