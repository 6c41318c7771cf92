"""Iterative search across the cells of a partitioned graph, run until the labels converge.

A *label* is a row with the cost at which a search, identified by ``layer`` and ``search``, reaches a ``node``.
This is Bellman-Ford relaxation in which each pass crosses a whole cell: join the improved labels to cells
on their boundary nodes (gates), search those cells, and keep the results that improve on the known labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linewise.operators.graph.cells import CellFunction, PartitionedGraph
from linewise.operators.graph.in_cell import UNREACHED
from linewise.runtime import limits
from linewise.runtime.scratch import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
)

SEARCH_KEY = ["layer", "search"]
LABEL_KEY = [*SEARCH_KEY, "node"]

# Layer used by all searches when the graph has no layers.
DEFAULT_LAYER = ""

# Each pass writes only its improved labels. Merge them at this interval to keep the query plan small.
_PASSES_BETWEEN_MERGES = 6


class SearchNotConvergedError(RuntimeError):
    """Raised when labels are still improving after the maximum number of passes, so none can be treated as final."""


@dataclass(frozen=True)
class Search:
    """A configurable label-correcting search over ``cells``.

    ``explore`` maps the seeds in one cell to labels at that cell's boundary nodes and targets. Lower ``rank``
    columns are better, and rank never decreases along a route. With ``tiers``, a label is kept for every tier
    in which it improves on all lower tiers. ``payload`` columns are passed through.
    """

    cells: PartitionedGraph
    explore: CellFunction
    rank: tuple[str, ...]
    tiers: tuple[str, ...] = ()
    payload: tuple[str, ...] = ()

    def to_targets(self, seeds: DataFrame, targets: DataFrame) -> DataFrame:
        """Return the final labels at reachable targets. Each search must have one seed, which is not a target."""
        closed_cell_labels = self.in_closed_cells(seeds, targets)
        if not self.cells.has_gates:
            return closed_cell_labels

        def search_open_cells() -> DataFrame:
            open_seeds, open_targets = self._open_searches(seeds, targets)
            return self._final(
                self._settle(open_seeds, open_targets).join(
                    open_targets, LABEL_KEY, "left_semi"
                )
            )

        return closed_cell_labels.unionByName(
            materialize_with_cleanup(seeds.sparkSession, search_open_cells)
        )

    def in_closed_cells(self, seeds: DataFrame, targets: DataFrame) -> DataFrame:
        """Run ``to_targets`` for searches seeded in a closed cell. They cannot leave it, so one pass is enough."""
        is_closed = F.col("is_closed")
        return self._explored(
            self.cells.place(seeds, is_closed),
            self.cells.place(targets, is_closed),
            is_closed=True,
        )

    def retraced(
        self,
        seeds: DataFrame,
        targets: DataFrame,
        retrace: CellFunction,
        schema: StructType,
    ) -> DataFrame:
        """Converge the open-cell searches, then ``retrace`` their cells from labels that may lie on a best route."""
        open_seeds, open_targets = self._open_searches(seeds, targets)
        labels = materialize_with_cleanup(
            seeds.sparkSession,
            lambda: self._final(self._settle(open_seeds, open_targets)),
        )
        entry_labels = labels.join(
            self.cells.place(open_targets, ~F.col("is_gate")), LABEL_KEY, "left_anti"
        )
        entry_labels = materialize(
            self._promising(entry_labels, labels, open_seeds, open_targets)
        )
        return self.cells.run(
            retrace, schema, *self._placed(entry_labels, open_targets)
        )

    def to_gates(self, seeds: DataFrame) -> DataFrame:
        """Return the final labels at the seeds and at all boundary nodes reachable from them."""
        if not self.cells.has_gates:
            return seeds

        def search_open_cells() -> DataFrame:
            return self._final(
                self._settle(materialize(self._in_open_cells(seeds)), None).unionByName(
                    seeds
                )
            )

        return materialize_with_cleanup(seeds.sparkSession, search_open_cells)

    @property
    def columns(self) -> list[str]:
        """The column names of a label."""
        return [*LABEL_KEY, *self.tiers, *self.rank, *self.payload]

    def _in_open_cells(self, seeds: DataFrame) -> DataFrame:
        return seeds.join(
            self.cells.members.filter(~F.col("is_closed")), "node", "left_semi"
        ).select(*self.columns)

    def _open_searches(
        self, seeds: DataFrame, targets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the seeds in open cells, each with its ``target_count``, and their targets."""
        target_counts = targets.groupBy(*SEARCH_KEY).agg(
            F.count("*").alias("target_count")
        )
        open_seeds = materialize(
            self._in_open_cells(seeds).join(target_counts, SEARCH_KEY)
        )
        return open_seeds, materialize(
            targets.join(open_seeds, SEARCH_KEY, "left_semi").select(*LABEL_KEY)
        )

    def _settle(self, seeds: DataFrame, targets: DataFrame | None) -> DataFrame:
        """Relax until convergence and return the seeds plus the improved labels accumulated along the way."""
        max_passes = limits.MAX_SEARCH_PASSES.of(seeds.sparkSession)
        boundary_nodes = (
            self.cells.members.filter("is_gate").select("node", "is_gate").distinct()
        )
        labels = seeds.select(*self.columns)
        frontier = seeds
        for pass_number in range(1, max_passes + 1):
            improved = self._unbeaten(
                self._best(self._explored(*self._placed(frontier, targets))),
                labels,
                LABEL_KEY,
            )
            improved, frontier_size = materialize_measured(
                improved.join(boundary_nodes, "node", "left"), F.count("is_gate")
            )
            labels = labels.unionByName(improved.select(*self.columns))
            frontier = improved.filter("is_gate").select(*self.columns)
            if frontier_size and targets is not None:
                frontier, frontier_size = materialize_measured(
                    self._promising(frontier, labels, seeds, targets)
                )
            if not frontier_size:
                return labels
            if pass_number % _PASSES_BETWEEN_MERGES == 0:
                labels = materialize(self._best(labels))
        raise SearchNotConvergedError(
            f"Routes still improve after {max_passes} passes; raise {limits.MAX_SEARCH_PASSES.key}"
        )

    def _placed(
        self, frontier: DataFrame, targets: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Assign the seeds and targets of one pass to cells.

        A search enters a dead-end cell, or a district with a single entrance, only if it has a target there.
        """
        is_dead_end = F.col("is_dead_end")
        is_entrance = F.col("is_entrance")
        members = self.cells.members
        if targets is None:
            return self.cells.place(frontier, ~is_dead_end), None
        targets = targets.join(frontier, SEARCH_KEY, "left_semi")
        interior_targets = self.cells.place(targets, ~F.col("is_gate"))
        entry_nodes = (
            interior_targets.select(*SEARCH_KEY, "cell")
            .distinct()
            .join(self.cells.places(is_dead_end), "cell")
        )
        if self.cells.has_through_cells:
            districts = (
                targets.join(members.filter(~is_entrance), "node")
                .select(*SEARCH_KEY, "district")
                .distinct()
            )
            entrances = districts.join(
                members.filter(is_entrance & ~is_dead_end), "district"
            )
            entry_nodes = entry_nodes.union(entrances.select(*entry_nodes.columns))
        through_seeds = self.cells.place(frontier, ~is_dead_end & ~is_entrance)
        return (
            through_seeds.unionByName(frontier.join(entry_nodes, LABEL_KEY)),
            interior_targets,
        )

    def _explored(
        self, seeds: DataFrame, targets: DataFrame | None, is_closed: bool = False
    ) -> DataFrame:
        cells = self.cells.narrowed(is_closed).widened()
        return cells.run(
            self.explore,
            seeds.select(*self.columns).schema.toNullable(),
            seeds,
            targets,
        )

    def _best(self, labels: DataFrame) -> DataFrame:
        group_keys = [*LABEL_KEY, *self.tiers]
        best = F.min(F.struct(*self.rank, *self.payload))
        return (
            labels.groupBy(*group_keys)
            .agg(best.alias("best"))
            .select(*group_keys, "best.*")
        )

    def _final(self, labels: DataFrame) -> DataFrame:
        best = self._best(labels)
        if not self.tiers:
            return best
        lower_tiers = best.withColumns({tier: F.col(tier) + 1 for tier in self.tiers})
        return self._unbeaten(best, lower_tiers, LABEL_KEY)

    def _unbeaten(
        self, labels: DataFrame, others: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Drop dominated labels: those for which a row in ``others`` with the same join keys is at least as good."""
        others = others.select(
            *[
                F.col(name).alias(f"rival_{name}")
                for name in (*join_keys, *self.tiers, *self.rank)
            ]
        )
        dominance_conditions = [
            *[F.col(f"rival_{name}") == F.col(name) for name in join_keys],
            *[F.col(f"rival_{name}") <= F.col(name) for name in self.tiers],
            F.struct(*[F.col(f"rival_{name}").alias(name) for name in self.rank])
            <= F.struct(*self.rank),
        ]
        return labels.join(others, dominance_conditions, "left_anti")

    def _promising(
        self,
        frontier: DataFrame,
        labels: DataFrame,
        seeds: DataFrame,
        targets: DataFrame,
    ) -> DataFrame:
        """Prune frontier labels that cannot improve a target, and add each search's ``target_count`` and ``ceiling``.

        Once a search has reached all its targets, the worst target label is an upper bound for its frontier.
        """
        search_stats = seeds.select(*SEARCH_KEY, "target_count")
        upper_bounds = (
            self._best(labels.join(targets, LABEL_KEY, "left_semi"))
            .groupBy(*SEARCH_KEY, *self.tiers)
            .agg(
                F.max(F.struct(*self.rank)).alias("worst"),
                F.count("*").alias("target_count"),
            )
            .join(search_stats, [*SEARCH_KEY, "target_count"], "left_semi")
            .select(*SEARCH_KEY, *self.tiers, "worst.*")
        )
        ceilings = upper_bounds.groupBy(*SEARCH_KEY).agg(
            F.max(self.rank[0]).alias("ceiling")
        )
        search_stats = search_stats.join(ceilings, SEARCH_KEY, "left").withColumn(
            "ceiling", F.coalesce("ceiling", F.lit(UNREACHED))
        )
        return self._unbeaten(frontier, upper_bounds, SEARCH_KEY).join(
            search_stats, SEARCH_KEY
        )
