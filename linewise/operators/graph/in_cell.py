"""Vectorised operations for running one block of searches on one cell within a task.

A block is a single table whose ``role`` column distinguishes the cell's links and boundary nodes (``GATE``)
from the searches' seeds and targets. All searches in a block advance together. Their state is stored in
flat arrays indexed by *slot*, defined as ``search * width + node``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINK, GATE, SEED, TARGET = range(4)
UNREACHED = 2**62

# Takes tail (source) slots, edge indices and head (destination) slots and returns one value per traversal.
StepFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def filter_by_role(rows: pa.Table, role: int) -> pa.Table:
    """Return the rows with the given role."""
    return rows.filter(pc.equal(rows["role"], role)).combine_chunks()


def iter_search_blocks(
    rows: pa.Table, layers_at_once: bool = False
) -> Iterator[pa.Table]:
    """Yield a block of seeds, targets, boundary nodes and links for each seeded layer of a cell replica.

    With ``layers_at_once``, yield the whole replica as one block if it contains any seed.
    """
    rows = rows.combine_chunks()
    layers = distinct_values(
        filter_by_role(rows.select(["role", "layer"]), SEED)["layer"]
    )
    if layers_at_once and len(layers):
        yield rows
        return
    for layer in layers:
        layer_mask = pc.equal(rows["layer"], layer).fill_null(True).to_numpy()
        if "layers" in rows.column_names:
            matching_indices = pc.list_parent_indices(rows["layers"]).filter(
                pc.equal(pc.list_flatten(rows["layers"]), layer)
            )
            layer_mask = layer_mask & rows["layers"].is_null().to_numpy()
            layer_mask[matching_indices.to_numpy()] = True
        yield rows.filter(layer_mask)


def distinct_values(*columns: pa.ChunkedArray) -> pa.Array:
    """Return the distinct values across the columns, in ascending order."""
    chunks = [chunk for column in columns for chunk in column.chunks]
    return pc.unique(pa.chunked_array(chunks, columns[0].type)).sort()


def positions(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(stops - starts, 0)
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def extend_lists(
    prefixes: pa.ListArray, ends: np.ndarray, parent: np.ndarray, value_fn: Callable
) -> pa.ListArray:
    """Append to each prefix the path to its end, reconstructed from ``parent`` pointers and excluding the root."""
    chain, list_idx, current = [], np.arange(len(ends)), ends
    while len(current):
        has_parent = parent[current] >= 0
        list_idx, current = list_idx[has_parent], current[has_parent]
        chain.insert(0, (list_idx, current))
        current = parent[current]
    list_indices = np.concatenate(
        [
            pc.list_parent_indices(prefixes).to_numpy(),
            *[list_idx for list_idx, _ in chain],
        ]
    )
    suffix_items = value_fn(np.concatenate([ends[:0], *[step for _, step in chain]]))
    items = pa.concat_arrays(
        [prefixes.flatten(), suffix_items.cast(prefixes.type.value_type)]
    )
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(list_indices, minlength=len(ends)))]
    )
    return pa.ListArray.from_arrays(
        offsets, items.take(np.argsort(list_indices, kind="stable")), type=prefixes.type
    )


class TimeIndex:
    """Index of events sorted by group number, then time. ``order`` is the permutation that sorts them."""

    def __init__(self, group: np.ndarray, time: np.ndarray) -> None:
        self._earliest = time.min(initial=0)
        self._span = time.max(initial=0) - self._earliest + 1
        keys = self._key(group, time)
        self.order = np.argsort(keys, kind="stable")
        self._keys = keys[self.order]
        self._ends = np.cumsum(np.bincount(group, minlength=1))

    def first(self, group: np.ndarray, time: np.ndarray) -> np.ndarray:
        """Return the index of each group's first event at or after ``time``, or its ``end`` if there is none."""
        return np.searchsorted(self._keys, self._key(group, time))

    def end(self, group: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of each group."""
        return self._ends.take(group, mode="clip")

    def _key(self, group: np.ndarray, time: np.ndarray) -> np.ndarray:
        return group * self._span + np.clip(time - self._earliest, 0, self._span)


class Digraph:
    """Directed graph over nodes ``0`` to ``width - 1``. Edges must be sorted by ``src``."""

    def __init__(self, src: np.ndarray, dst: np.ndarray, width: int) -> None:
        self.width = width
        self._first_edge = np.searchsorted(src, np.arange(width + 1))
        self._stride = dst - src

    def steps(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tail slot, edge index and head slot of every outgoing edge of ``slots``, in input order."""
        nodes = slots % self.width
        slot_idx, edge = expand_ranges(
            self._first_edge[nodes], self._first_edge[nodes + 1]
        )
        tail = slots[slot_idx]
        return tail, edge, tail + self._stride[edge]

    def relax(
        self, costs: np.ndarray, frontier: np.ndarray, candidate_fn: StepFunction
    ) -> None:
        """Relax edges starting from the frontier, updating ``costs`` in place until convergence."""
        last_occurrence = np.empty(len(costs), np.int64)
        while len(frontier):
            tail, edge, head = self.steps(frontier)
            candidates = candidate_fn(tail, edge, head)
            is_improved = candidates < costs[head]
            head = head[is_improved]
            np.minimum.at(costs, head, candidates[is_improved])
            indices = np.arange(len(head))
            last_occurrence[head] = indices
            frontier = head[last_occurrence[head] == indices]


class CellSearch:
    """One block of searches in one cell whose links are edges from ``src`` to ``dst``.

    Each boundary node is split into a departure node for seeds and an arrival node for routes. Routes end at
    the arrival node unless ``through_gates`` is set, which avoids an extra iteration per stop for routes
    that follow the cell boundary.
    """

    def __init__(self, rows: pa.Table, through_gates: bool = False) -> None:
        self.links = filter_by_role(rows, LINK).sort_by(
            [("src", "ascending"), ("dst", "ascending")]
        )
        self.seeds = filter_by_role(rows, SEED)
        boundary_nodes = distinct_values(filter_by_role(rows, GATE)["node"])
        self._stops = distinct_values(
            self.links["src"], self.links["dst"], self.seeds["node"]
        )

        self.nodes = pa.concat_arrays([self._stops, boundary_nodes])
        self.is_inner = positions(self.nodes, boundary_nodes) < 0
        src = positions(self.links["src"], self._stops)
        src_boundary_idx = positions(self.links["src"], boundary_nodes)
        if through_gates:
            self.links = pa.concat_tables(
                [self.links, self.links.filter(src_boundary_idx >= 0)]
            )
            src = np.concatenate(
                [src, len(self._stops) + src_boundary_idx[src_boundary_idx >= 0]]
            )
        dst_boundary_idx = positions(self.links["dst"], boundary_nodes)
        dst = np.where(
            dst_boundary_idx < 0,
            positions(self.links["dst"], self._stops),
            len(self._stops) + dst_boundary_idx,
        )
        self.graph = Digraph(src, dst, len(self.nodes))

        self.searches = distinct_values(self.seeds["search"])
        self.shape = (len(self.searches), len(self.nodes))
        self.starts, self._targets = self._slots(self.seeds), self._slots(
            filter_by_role(rows, TARGET)
        )

        # Searches that can span cells supply their upper bound (``ceiling``) and global target count.
        local_target_count = np.bincount(
            self._targets // self.shape[1], minlength=self.shape[0]
        )
        self._has_all_targets = local_target_count >= self._per_search(
            "target_count", 1
        )
        self._known_ceiling = self._per_search("ceiling", UNREACHED)

    def seeded(self, column: str) -> np.ndarray:
        """Return a per-slot array initialised from ``column`` at seed slots and to ``UNREACHED`` elsewhere."""
        seed_values = self.seeds[column].to_numpy()
        values = np.full(self.shape, UNREACHED, seed_values.dtype).ravel()
        values[self.starts] = seed_values
        return values

    def spread(self, costs: np.ndarray, candidate_fn: StepFunction) -> None:
        """Relax edges from the seeds, pruning candidates that exceed their search's upper bound."""

        def pruned_candidates(
            tail: np.ndarray, edge: np.ndarray, head: np.ndarray
        ) -> np.ndarray:
            candidates = candidate_fn(tail, edge, head)
            return np.where(
                candidates <= self._ceilings(costs)[tail // self.shape[1]],
                candidates,
                UNREACHED,
            )

        self.graph.relax(costs, self.starts, pruned_candidates)
        costs_by_search = costs.reshape(self.shape)
        costs_by_search[costs_by_search > self._ceilings(costs)[:, None]] = UNREACHED

    def reached_ends(self, costs: np.ndarray) -> np.ndarray:
        """Return the slots of reached targets and boundary nodes."""
        arrival_slots = np.arange(self.shape[0])[:, None] * self.shape[1] + np.arange(
            len(self._stops), self.shape[1]
        )
        slots = np.concatenate([self._targets, arrival_slots.ravel()])
        return slots[costs[slots] < UNREACHED]

    def reached_inside(self, costs: np.ndarray) -> np.ndarray:
        """Return the slots of reached interior nodes, excluding seeds, in ascending order."""
        is_reached = ((costs.reshape(self.shape) < UNREACHED) & self.is_inner).ravel()
        is_reached[self.starts] = False
        return np.flatnonzero(is_reached)

    def labels(
        self, slots: np.ndarray, columns: Mapping[str, np.ndarray | pa.Array]
    ) -> pa.Table:
        """Build a table with the layer, search, node and given ``columns`` for each slot."""
        search_idx, node_idx = np.divmod(slots, self.shape[1])
        layer = pa.repeat(self.seeds["layer"][0], len(slots))
        key_columns = {
            "layer": layer,
            "search": self.searches.take(search_idx),
            "node": self.nodes.take(node_idx),
        }
        return pa.table({**key_columns, **columns})

    def _ceilings(self, costs: np.ndarray) -> np.ndarray:
        """Return each search's upper bound on the cost of reaching its farthest target."""
        max_target_cost = np.full(self.shape[0], -UNREACHED, costs.dtype)
        np.maximum.at(
            max_target_cost, self._targets // self.shape[1], costs[self._targets]
        )
        return np.minimum(
            np.where(self._has_all_targets, max_target_cost, UNREACHED),
            self._known_ceiling,
        )

    def _per_search(self, column: str, default: int) -> np.ndarray | int:
        if column not in self.seeds.column_names or self.seeds[column].null_count:
            return default
        return self.seeds[column].to_numpy()[
            positions(self.searches, self.seeds["search"].combine_chunks())
        ]

    def _slots(self, rows: pa.Table) -> np.ndarray:
        search_idx = positions(rows["search"], self.searches)
        node_idx = positions(rows["node"], self._stops)
        return (search_idx * self.shape[1] + node_idx)[
            (search_idx >= 0) & (node_idx >= 0)
        ]
