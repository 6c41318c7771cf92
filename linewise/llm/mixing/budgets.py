"""Allocate a token budget across a hierarchy such as domain, language and source."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fallback node name for rows in which a level's column is null.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Level:
    """One level of the mixture tree, with a node per value of ``column`` under each parent node.

    ``groups`` optionally maps values to coarser nodes, such as sources to domains; unmapped values then become
    ``UNKNOWN``. A node's weight among its siblings is looked up in ``weights`` by path (``"web/en"``), then
    by name, falling back to ``default_weight``. The result is multiplied by ``tokens ** size_power``.
    """

    name: str
    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    size_power: float = 0.0
    groups: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError(
                f"The weights of {self.name} must be finite and not negative"
            )

    def node(self) -> Column:
        """Return the name of the node that a document belongs to at this level."""
        value = F.col(self.column).cast("string")
        return F.coalesce(
            value if self.groups is None else _map_lookup(self.groups, value),
            F.lit(UNKNOWN),
        )

    def weight(self, path: Column, tokens: Column) -> Column:
        """Return the weight of the node at ``path``, given its token count."""
        weights = {name: float(weight) for name, weight in self.weights.items()}
        overrides = [
            _map_lookup(weights, key)
            for key in (F.array_join(path, "/"), F.element_at(path, -1))
        ]
        return F.coalesce(*overrides, F.lit(float(self.default_weight))) * F.pow(
            tokens, self.size_power
        )


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_tokens: int, max_epochs: float
) -> DataFrame:
    """Add an integer token ``budget`` to each leaf, given its node ``path`` and its ``tokens`` count.

    A leaf's supply is ``tokens * max_epochs``, and a node's supply is the sum over its leaves. Each node splits
    its budget among its children by weight, and any shortfall is redistributed by weight to siblings with
    spare supply. A shortfall therefore reaches other branches only when all siblings are exhausted.
    The budgets sum to ``total_tokens``, or to the total supply if that is less. Leaves with no
    tokens, or under a node of weight 0, are dropped.
    """
    path = F.col("path")
    leaves = leaves.withColumn("supply", F.floor(F.col("tokens") * max_epochs)).filter(
        F.col("supply") > 0
    )
    for depth, level in enumerate(levels, 1):
        leaves = leaves.filter(level.weight(F.slice(path, 1, depth), F.lit(1)) > 0)

    budgets = None
    for depth, level in enumerate(levels, 1):
        nodes = leaves.groupBy(F.slice(path, 1, depth).alias("path")).agg(
            *[F.sum(name).alias(name) for name in leaves.columns if name != "path"]
        )
        weight = level.weight(path, F.col("tokens"))
        nodes = nodes.withColumns(
            {"parent": F.slice(path, 1, depth - 1), "weight": weight}
        )
        if budgets is None:
            nodes = nodes.withColumn("available", F.lit(total_tokens).cast("long"))
        else:
            nodes = nodes.join(
                budgets.select(
                    path.alias("parent"), F.col("budget").alias("available")
                ),
                "parent",
            )
        budgets = _allocate_sibling_budgets(nodes)
    return budgets.select(*leaves.columns, "budget").drop("supply")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate ``min(supply, rate * weight)`` to each sibling, at the rate that uses up the budget (water-filling).

    Siblings saturate in order of supply per unit weight. Each yields a candidate rate by assuming that all earlier
    siblings are saturated. No candidate exceeds the true rate and one equals it, so the maximum is used.
    """
    siblings = Window.partitionBy("parent")
    saturation_order = [F.col("supply") / F.col("weight"), F.col("path")]
    prefix_window = siblings.orderBy(*saturation_order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = siblings.orderBy(*map(F.desc, saturation_order)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    supply = F.col("supply")
    weight = F.col("weight")
    available = F.col("available")

    nodes = nodes.withColumn(
        "rate",
        (available - F.sum(supply).over(prefix_window) + supply)
        / F.sum(weight).over(suffix_window),
    )
    nodes = nodes.withColumn(
        "share", F.least(supply, F.max("rate").over(siblings) * weight)
    )
    # Distribute the tokens left over after rounding down using the largest remainder method.
    floor_share = F.floor("share")
    remainder_rank = F.row_number().over(
        siblings.orderBy(floor_share >= supply, floor_share - F.col("share"), "path")
    )
    should_round_up = (
        remainder_rank <= available - F.sum(floor_share).over(siblings)
    ) & (floor_share < supply)
    return nodes.withColumn("budget", floor_share + should_round_up.cast("long"))


def _map_lookup(table: Mapping[str, object], key: Column) -> Column:
    if not table:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(table)), F.lit(list(table.values()))), key
    )
