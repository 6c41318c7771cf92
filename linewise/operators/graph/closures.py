"""Travel time impact of single-edge closures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph.route_rule import RouteRule
from linewise.operators.graph.router import Router
from linewise.operators.graph.search import DEFAULT_LAYER, SEARCH_KEY


def compute_detours(edges: DataFrame, is_closable: Column) -> DataFrame:
    """Return the minimum detour weight from ``src`` to ``dst`` for each closable edge that can be bypassed.

    Each closure runs as a separate search that excludes only its own edge, so all searches share one graph.
    """
    search_id = F.to_json(F.array("src", "dst"))
    router = Router.over(edges.withColumn("closed_for", F.when(is_closable, search_id)))
    closures = router.cells.links.select(
        F.lit(DEFAULT_LAYER), "closed_for", "src", "dst"
    ).toDF(*SEARCH_KEY, "src", "dst")
    seeds = closures.select(
        *SEARCH_KEY, F.col("src").alias("node"), F.lit(0).cast("long").alias("weight")
    ).dropna()
    targets = closures.select(*SEARCH_KEY, F.col("dst").alias("node")).dropna()
    detours = router.search(RouteRule(router.costs)).to_targets(seeds, targets)
    return detours.select(
        F.from_json("search", "array<string>")[0].alias("src"),
        F.col("node").alias("dst"),
        "weight",
    )
