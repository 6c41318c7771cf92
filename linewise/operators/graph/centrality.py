"""Approximate stop centrality metrics whose cost scales linearly, not quadratically, with network size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph.reach import compute_reachability_totals
from linewise.operators.graph.router import Router
from linewise.operators.graph.strong_components import with_endpoint_components
from linewise.relational.ordering import along, row_number
from linewise.runtime.parallel import spread
from linewise.runtime.scratch import materialize

# This sample size bounds the standard error of a share at 0.0056. It is much lower for small shares.
ROUTE_SAMPLE_SIZE = 8_000

# Components up to this size get exact means. Larger ones are estimated from this many sampled stops.
NUM_LANDMARKS = 2_000


def betweenness(
    components: DataFrame, edges: DataFrame, sample_size: int = ROUTE_SAMPLE_SIZE
) -> DataFrame:
    """Estimate each stop's betweenness centrality as ``approx_share``.

    This is the fraction of ordered pairs in the stop's component whose fastest route passes through it.
    Pairs are sampled uniformly. Components with fewer pairs than ``sample_size`` use all of them.
    """
    size = F.col("component_size")
    samples_per_origin = F.least(size - 1, F.ceil(sample_size / size))
    indexed_stops = _with_random_position(components.filter(size > 2))

    # Sample evenly spaced destinations from a random offset per origin to avoid duplicate pairs.
    scaled_offset = F.col("draw") * (size - 1) + F.pmod(
        F.xxhash64("position", "component_id"), size - 1
    )
    dst_position = (
        F.col("position") + 1 + F.floor(scaled_offset / samples_per_origin)
    ) % size
    # Spark estimates the exploded samples at the size of their input and would broadcast them without the hint.
    pairs = (
        spread(indexed_stops, "stop_id")
        .filter(F.col("position") < sample_size)
        .withColumn("draw", F.explode(F.sequence(F.lit(0), samples_per_origin - 1)))
        .select(
            F.col("stop_id").alias("origin"),
            "component_id",
            dst_position.alias("position"),
        )
        .join(indexed_stops.hint("shuffle_hash"), ["component_id", "position"])
        .select("origin", F.col("stop_id").alias("destination"))
    )
    routes = Router.over(edges).between(pairs, path=True)
    route_counts = (
        routes.select(F.explode(F.slice("path", 2, F.col("hops") - 1)).alias("stop_id"))
        .groupBy("stop_id")
        .count()
    )
    share = F.try_divide(
        "count", F.least(size, F.lit(sample_size)) * samples_per_origin
    )
    return components.join(route_counts, "stop_id", "left").select(
        "stop_id", "component_size", F.coalesce(share, F.lit(0.0)).alias("approx_share")
    )


def closeness(
    components: DataFrame, edges: DataFrame, num_landmarks: int = NUM_LANDMARKS
) -> DataFrame:
    """Estimate ``approx_mean_sec`` from each stop to the rest of its strongly connected component, omitting singletons."""
    size = F.col("component_size")
    internal_edges = with_endpoint_components(edges, components).filter(
        F.col("src_component") == F.col("dst_component")
    )
    router = Router.over(internal_edges)
    totals = compute_reachability_totals(
        router, _as_origins(components.filter(size.between(2, num_landmarks)))
    ).select("origin", "total")
    large_components = components.filter(size > num_landmarks)
    if not large_components.isEmpty():
        totals = totals.unionByName(
            _estimate_total_times(large_components, router, num_landmarks)
        )
    return components.join(totals.toDF("stop_id", "total"), "stop_id").select(
        "stop_id",
        "component_size",
        F.greatest(F.col("total") / (size - 1), F.lit(0.0)).alias("approx_mean_sec"),
    )


def _estimate_total_times(
    components: DataFrame, router: Router, num_landmarks: int
) -> DataFrame:
    """Estimate each stop's total travel time to the rest of its component from sampled landmarks.

    The total is computed exactly for one landmark, the anchor, and the sample only estimates each stop's
    difference from it. A remote stop missing from the sample is equally far from both, so it does not
    skew the result.
    """
    landmarks = _with_random_position(components).filter(
        F.col("position") < num_landmarks
    )
    landmark_times = router.reversed().from_origins(_as_origins(landmarks))
    sample_means = materialize(
        landmark_times.groupBy("destination").avg("weight").toDF("stop_id", "mean")
    )
    anchors = landmarks.filter(F.col("position") == 0)
    exact_totals = compute_reachability_totals(router, _as_origins(anchors)).select(
        F.col("origin").alias("stop_id"), "total"
    )
    estimated_total = F.col("mean") * F.col("component_size")
    errors = anchors.join(exact_totals, "stop_id").join(sample_means, "stop_id")
    errors = errors.select(
        "component_id", (estimated_total - F.col("total")).alias("error")
    )
    estimates = components.join(sample_means, "stop_id").join(errors, "component_id")
    return estimates.select(
        F.col("stop_id").alias("origin"),
        (estimated_total - F.col("error")).alias("total"),
    )


def _with_random_position(components: DataFrame) -> DataFrame:
    """Add each stop's zero-based ``position`` in a deterministic pseudorandom ordering of its component."""
    hashed = components.withColumn("lot", F.xxhash64("stop_id"))
    ranked = along(
        hashed, ["component_id"], ["lot", "stop_id"], {"number": row_number()}
    )
    return materialize(
        ranked.select(*components.columns, (F.col("number") - 1).alias("position"))
    )


def _as_origins(stops: DataFrame) -> DataFrame:
    return stops.select(F.col("stop_id").alias("origin"))
