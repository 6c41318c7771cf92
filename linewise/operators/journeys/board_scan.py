"""Vectorised earliest-arrival search within one cell.

A cell has too few searches per day to vectorise efficiently, so searches for all days are batched together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linewise.operators.graph.in_cell import (
    GATE,
    LINK,
    SEED,
    UNREACHED,
    CellSearch,
    TimeIndex,
    distinct_values,
    expand_ranges,
    positions,
    filter_by_role,
)
from linewise.operators.journeys.bundles import TIME_ARRAY_COLUMNS

# Limit on the state size of a batch of searches, at one value per search and stop.
_SLOTS_AT_ONCE = 1 << 20


def scan_departure_boards(rows: pa.Table) -> pa.Table:
    """Compute arrivals at a cell's boundary nodes and targets in all layers. Links are walks and departure boards."""
    role = rows["role"].to_numpy()
    layers = distinct_values(rows["layer"].filter(role == SEED))
    schedule = _Schedule(
        filter_by_role(
            rows.select(
                ["role", "src", "dst", "weight", "layers", *TIME_ARRAY_COLUMNS]
            ),
            LINK,
        ),
        layers,
    )
    timetable = schedule.timetable_of_layer[positions(rows["layer"], layers)]

    # Search names are not unique across layers, so identify each search by the index of its first row.
    _, first_rows, inverse = np.unique(
        _pack_sort_key(rows["layer"], rows["search"]),
        return_index=True,
        return_inverse=True,
    )
    search_ids = first_rows[inverse]
    indexed_rows = rows.drop_columns(
        ["search", "layers", *TIME_ARRAY_COLUMNS]
    ).append_column("search", pa.array(search_ids))
    is_graph_row = role == GATE
    is_graph_row[np.flatnonzero(role == LINK)[schedule.first_links]] = True

    searches = np.unique(search_ids[role == SEED])
    results = []
    batch_size = max(
        _SLOTS_AT_ONCE // len(distinct_values(rows["src"], rows["dst"], rows["node"])),
        1,
    )
    for start in range(0, len(searches), batch_size):
        cell = CellSearch(
            indexed_rows.filter(
                is_graph_row | np.isin(search_ids, searches[start : start + batch_size])
            )
        )
        results.append(
            _compute_arrivals(cell, schedule, timetable[cell.searches.to_numpy()])
        )
    labels = pa.concat_tables(results)
    key_cols = {name: rows[name].take(labels["search"]) for name in ("layer", "search")}
    return pa.table(
        {**key_cols, "node": labels["node"], "arrival_sec": labels["arrival_sec"]}
    )


def _compute_arrivals(
    cell: CellSearch, schedule: _Schedule, timetable: np.ndarray
) -> pa.Table:
    """Compute arrival labels for a batch of searches, each using its own ``timetable``."""
    times = cell.seeded("arrival_sec")
    node_count = cell.shape[1]
    cell.spread(
        times,
        lambda tail, edge, head: schedule.arrival(
            timetable[tail // node_count], edge, times[tail], times[head]
        ),
    )
    slots = cell.reached_ends(times)
    return cell.labels(slots, {"arrival_sec": times[slots]})


def _pack_sort_key(first: pa.ChunkedArray, second: pa.ChunkedArray) -> np.ndarray:
    """Encode two columns as one integer per row that sorts like the pair of values."""
    second_values = distinct_values(second)
    return positions(first, distinct_values(first)) * len(second_values) + positions(
        second, second_values
    )


class _Schedule:
    """The rides and walks of a cell, indexed for lookup by timetable, edge and time.

    All links between two stops form one *edge*, and edges are numbered in stop order. Layers with
    identical links share a *timetable*.
    """

    def __init__(self, links: pa.Table, layers: pa.Array) -> None:
        edge_keys = _pack_sort_key(links["src"], links["dst"])
        _, self.first_links, edge = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        self._walk = np.full(len(self.first_links), UNREACHED)
        np.minimum.at(self._walk, edge, links["weight"].fill_null(UNREACHED).to_numpy())

        self.timetable_of_layer, link_masks = _build_timetables(links["layers"], layers)
        timetable, link_idx = np.nonzero(link_masks)
        counts = pc.list_value_length(links["leaves"]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(counts)
        range_idx, ride_idx = expand_ranges(
            (end_offsets - counts)[link_idx], end_offsets[link_idx]
        )
        group = self._group(timetable, edge[link_idx])[range_idx]
        departures, arrivals = (
            pc.list_flatten(links[name]).to_numpy()[ride_idx]
            for name in TIME_ARRAY_COLUMNS
        )
        self._index = TimeIndex(group, departures)
        self._fastest_ride = np.full(len(link_masks) * len(self._walk), UNREACHED)
        np.minimum.at(self._fastest_ride, group, arrivals - departures)

        # A later train may overtake, so store the earliest arrival among each ride and all later ones.
        # Offsetting each group above the previous ones keeps this suffix minimum within the group.
        group_offset = group[self._index.order] * (
            arrivals.max(initial=0) - arrivals.min(initial=0) + 1
        )
        suffix_min = (
            np.minimum.accumulate((arrivals[self._index.order] + group_offset)[::-1])[
                ::-1
            ]
            - group_offset
        )
        self._best = np.append(suffix_min, UNREACHED)

    def arrival(
        self,
        timetable: np.ndarray,
        edge: np.ndarray,
        ready_time: np.ndarray,
        upper_bound: np.ndarray,
    ) -> np.ndarray:
        """Return the arrival time at the end of each edge when departing no earlier than ``ready_time``.

        Rides are looked up only where the fastest one could arrive before ``upper_bound``.
        """
        arrival = ready_time + self._walk[edge]
        group = self._group(timetable, edge)
        candidates = np.flatnonzero(
            ready_time + self._fastest_ride[group] < upper_bound
        )
        group = group[candidates]
        walk_arrival = arrival[candidates]
        ride_idx = self._index.first(group, ready_time[candidates])
        arrival[candidates] = np.where(
            ride_idx < self._index.end(group),
            np.minimum(self._best[ride_idx], walk_arrival),
            walk_arrival,
        )
        return arrival

    def _group(self, timetable: np.ndarray, edge: np.ndarray) -> np.ndarray:
        return timetable * len(self._walk) + edge


def _build_timetables(
    link_layers: pa.ChunkedArray, layers: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each layer's timetable index and each timetable's link mask, given the layers of each link."""
    layer_idx = positions(pc.list_flatten(link_layers), layers)
    link_idx = pc.list_parent_indices(link_layers).to_numpy()
    has_link = np.zeros((len(layers), len(link_layers)), bool)
    has_link[layer_idx[layer_idx >= 0], link_idx[layer_idx >= 0]] = True
    timetable = (
        pa.array([mask.tobytes() for mask in has_link])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return (
        timetable.astype(np.int64),
        has_link[np.unique(timetable, return_index=True)[1]],
    )
