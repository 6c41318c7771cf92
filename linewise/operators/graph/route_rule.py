"""Route ranking criteria and shortest-path search within a cell."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph.in_cell import (
    UNREACHED,
    CellSearch,
    StepFunction,
    extend_lists,
    positions,
)


@dataclass(frozen=True)
class RouteRule:
    """Ranks routes lexicographically by the sums of their ``costs``.

    With ``hops``, ties are broken by edge count. With ``path``, remaining ties go to the lexicographically
    smaller list of stop ids. Routes whose primary cost exceeds ``limit`` are pruned.
    """

    costs: tuple[str, ...]
    hops: bool = False
    path: bool = False
    limit: int = UNREACHED

    @property
    def rank(self) -> tuple[str, ...]:
        """The label columns in comparison order."""
        return (
            *self.costs,
            *["hops"] * (self.hops or self.path),
            *["path"] * self.path,
        )

    def at_start(self, seeds: DataFrame, links: DataFrame) -> DataFrame:
        """Add the initial zero-cost label for each starting ``node``, taking cost types from ``links``."""
        initial_label = {
            cost: F.lit(0).cast(links.schema[cost].dataType) for cost in self.costs
        }
        initial_label.update(hops=F.lit(0), path=F.array("node"))
        return seeds.withColumns({name: initial_label[name] for name in self.rank})

    def label_ends(self, rows: pa.Table) -> pa.Table:
        """Find the best routes from a block's seeds to its targets and the cell's boundary nodes."""
        return self._labels(
            CellSearch(rows, through_gates=True), CellSearch.reached_ends
        )

    def retrace_ends(self, rows: pa.Table) -> pa.Table:
        """Return costs, hops and predecessors for targets and boundary nodes, routing only through interior nodes.

        Ties are broken by the smallest ``previous`` stop id. ``entry`` is the seed reached by following
        these predecessors.
        """
        cell = CellSearch(rows)
        totals, is_optimal_edge = self._least_costs(cell)
        slots = cell.reached_ends(totals[self.costs[0]])
        tree = _RouteTree(cell, is_optimal_edge, by_path=False)
        columns = {
            name: values[slots]
            for name, values in {**totals, "hops": tree.hops}.items()
        }
        columns |= {"previous": tree.previous(slots), "entry": tree.entries(slots)}
        return cell.labels(
            slots, {**columns, "cell": pa.repeat(rows["cell"][0], len(slots))}
        )

    def label_inside(self, rows: pa.Table) -> pa.Table:
        """Find the best routes from a block's seeds to all other interior stops in the cell."""
        return self._labels(CellSearch(rows), CellSearch.reached_inside)

    def tree_inside(self, rows: pa.Table) -> pa.Table:
        """Like ``label_inside``, but return only the ``previous`` stop instead of the full path."""
        return self._labels(
            CellSearch(rows), CellSearch.reached_inside, whole_paths=False
        )

    def summarise_inside(self, rows: pa.Table, limits: Sequence[int]) -> pa.Table:
        """Aggregate the primary cost of the routes ``label_inside`` finds into one row per search."""
        cell = CellSearch(rows)
        total = self._least_costs(cell)[0][self.costs[0]]
        slots = cell.reached_inside(total)
        search_idx, offsets, counts = np.unique(
            slots // cell.graph.width, return_index=True, return_counts=True
        )
        times = total[slots]
        return pa.table(
            {
                "search": cell.searches.take(search_idx),
                "cell": pa.repeat(rows["cell"][0], len(search_idx)),
                "reached": counts,
                "total": np.add.reduceat(times.astype(float), offsets),
                "farthest": np.maximum.reduceat(times, offsets),
                **{
                    f"within_{limit}": np.add.reduceat(
                        times <= limit, offsets, dtype=np.int64
                    )
                    for limit in limits
                },
            }
        )

    def _labels(
        self,
        cell: CellSearch,
        select_slots: Callable[[CellSearch, np.ndarray], np.ndarray],
        whole_paths: bool = True,
    ) -> pa.Table:
        totals, is_optimal_edge = self._least_costs(cell)
        slots = select_slots(cell, totals[self.costs[0]])
        columns = {cost: total[slots] for cost, total in totals.items()}
        if self.hops or self.path:
            tree = _RouteTree(cell, is_optimal_edge, by_path=self.path)
            columns["hops"] = tree.hops[slots]
            if self.path:
                columns |= (
                    {"path": tree.paths(slots)}
                    if whole_paths
                    else {"previous": tree.previous(slots)}
                )
        return cell.labels(slots, columns)

    def _least_costs(
        self, cell: CellSearch
    ) -> tuple[dict[str, np.ndarray], StepFunction]:
        """Return each slot's minimum costs and a predicate for edges on routes that achieve all of them."""
        totals = {}
        edge_filter = _build_open_edge_filter(cell)
        for cost in self.costs:
            totals[cost], edge_filter = _minimise_cost(
                cell, cost, edge_filter, None if totals else self.limit
            )
        return totals, edge_filter


class _RouteTree:
    """Shortest-path tree holding each slot's ``hops`` and path, built by breadth-first search over optimal edges.

    With ``by_path``, the frontier is sorted by path and each node's edges by stop id, so the first edge to
    reach a slot gives the lexicographically smallest path. Otherwise the frontier is sorted by stop id,
    so the first edge comes from the predecessor with the smallest id.
    """

    def __init__(
        self, cell: CellSearch, is_optimal_edge: StepFunction, by_path: bool
    ) -> None:
        self._cell = cell
        self.hops, self._parent, self._seed = np.full(
            (3, cell.shape[0] * cell.shape[1]), -1, np.int32
        )
        seed_hops = cell.seeds["hops"].to_numpy()
        self.hops[cell.starts], self._seed[cell.starts] = seed_hops, np.arange(
            len(seed_hops)
        )

        frontier, level = cell.starts[:0], 0
        while len(frontier) or np.any(seed_hops >= level):
            new_seeds = cell.starts[seed_hops == level]
            frontier = np.concatenate([frontier, new_seeds])
            if not by_path:
                frontier.sort()
            elif len(new_seeds):
                self._restore_order(frontier, new_seeds)
            tail, edge, head = cell.graph.steps(frontier)
            candidate_idx = np.flatnonzero(
                (self.hops[head] < 0) & is_optimal_edge(tail, edge, head)
            )
            tree_edge_idx = candidate_idx[
                np.sort(np.unique(head[candidate_idx], return_index=True)[1])
            ]
            tail = tail[tree_edge_idx]
            frontier = head[tree_edge_idx]
            level = level + 1
            self.hops[frontier], self._parent[frontier], self._seed[frontier] = (
                level,
                tail,
                self._seed[tail],
            )

    def paths(self, slots: np.ndarray) -> pa.ListArray:
        """Return the stop ids on the path to each slot from its origin, which may be in another cell."""
        cell = self._cell
        prefixes = cell.seeds["path"].combine_chunks().take(self._seed[slots])
        return extend_lists(
            prefixes,
            slots,
            self._parent,
            lambda path_slots: cell.nodes.take(path_slots % cell.graph.width),
        )

    def previous(self, slots: np.ndarray) -> pa.Array:
        """Return the predecessor stop of each slot. ``slots`` must not contain seeds."""
        return self._cell.nodes.take(self._parent[slots] % self._cell.graph.width)

    def entries(self, slots: np.ndarray) -> pa.ChunkedArray:
        """Return the stop where the route to each slot enters the cell."""
        return self._cell.seeds["node"].take(self._seed[slots])

    def _restore_order(self, frontier: np.ndarray, new_seeds: np.ndarray) -> None:
        """Sort the frontier by path, in place, for each search with a newly added seed."""
        width = self._cell.graph.width
        needs_sort = np.isin(frontier // width, new_seeds // width)
        paths = self.paths(frontier[needs_sort]).to_pylist()
        frontier[needs_sort] = frontier[needs_sort][
            sorted(range(len(paths)), key=paths.__getitem__)
        ]


def _build_open_edge_filter(cell: CellSearch) -> StepFunction:
    """Build a predicate that excludes an edge only from the search named in its ``closed_for`` column."""
    if "closed_for" not in cell.links.column_names:
        return lambda tail, edge, head: np.True_
    closed_for = positions(cell.links["closed_for"], cell.searches)
    return lambda tail, edge, head: closed_for[edge] != tail // cell.graph.width


def _minimise_cost(
    cell: CellSearch, cost_col: str, edge_filter: StepFunction, limit: int | None
) -> tuple[np.ndarray, StepFunction]:
    """Return each slot's minimum total cost over the filtered edges and a predicate for the edges that achieve it.

    Only the primary cost has a ``limit``. It bounds the search, while later costs only break ties.
    """
    total = cell.seeded(cost_col)
    weight = cell.links[cost_col].to_numpy()

    def candidate_costs(
        tail: np.ndarray, edge: np.ndarray, head: np.ndarray
    ) -> np.ndarray:
        new_total = total[tail] + weight[edge]
        return np.where(
            edge_filter(tail, edge, head) & (limit is None or new_total <= limit),
            new_total,
            UNREACHED,
        )

    def is_optimal_edge(
        tail: np.ndarray, edge: np.ndarray, head: np.ndarray
    ) -> np.ndarray:
        return (
            edge_filter(tail, edge, head)
            & (total[tail] + weight[edge] == total[head])
            & (total[head] < UNREACHED)
        )

    if limit is None:
        cell.graph.relax(total, cell.starts, candidate_costs)
    else:
        cell.spread(total, candidate_costs)
    return total, is_optimal_edge
