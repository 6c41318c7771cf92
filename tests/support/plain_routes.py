"""In-memory reference implementations of the routing jobs, processing one origin at a time."""

import heapq
from collections import Counter, defaultdict
from functools import cache, cached_property
from itertools import groupby, pairwise
from statistics import fmean

from linewise.plans import feeds_sql, network_sql, routes_sql, updates_sql
from tests.support.compare import run_duckdb_query


class Graph:
    """Dijkstra's algorithm over ``{(src, dst): weight}``. Edges with null or negative weights are ignored."""

    def __init__(self, weights):
        self.onward = defaultdict(list)
        for (src, dst), weight in weights.items():
            if weight is not None and weight >= 0:
                self.onward[src].append((dst, weight))
        self.routes_from = cache(self._routes_from)

    def _routes_from(self, origin, closed_edge=None):
        best_routes, queue = {}, [(0, 0, (origin,))]
        while queue:
            cost, hops, path = route = heapq.heappop(queue)
            if best_routes.setdefault(path[-1], route) is route:
                for stop, weight in self.onward[path[-1]]:
                    if stop not in best_routes and (path[-1], stop) != closed_edge:
                        heapq.heappush(queue, (cost + weight, hops + 1, (*path, stop)))
        return best_routes

    def route(self, origin, destination, closed_edge=None):
        """Return the shortest route as ``(cost, hops, path)``, or ``(None, None, None)`` if there is no path."""
        return self.routes_from(origin, closed_edge).get(
            destination, (None, None, None)
        )


class ReferenceRouteJobs:
    """Reference routing jobs. Each job has a method of the same name that returns its expected rows."""

    def __init__(self, data_dir, rewrite_query=lambda query: query):
        self.data_dir = data_dir
        self.names = {
            row[0]: row[1]
            for row in run_duckdb_query(
                data_dir, rewrite_query(network_sql.NETWORK_NODES)
            )
        }
        self.edges = {
            row[:2]: row[2:5]
            for row in run_duckdb_query(
                data_dir, rewrite_query(network_sql.NETWORK_EDGES)
            )
        }
        self.walks = {
            pair: weight
            for pair, (weight, edge_type, _) in self.edges.items()
            if edge_type == "transfer"
        }
        self.graph = Graph({pair: edge[0] for pair, edge in self.edges.items()})
        self.requests = run_duckdb_query(
            data_dir,
            "SELECT DISTINCT request_id, origin_stop_id, destination_stop_id FROM journey_requests",
        )
        self.pairs = Counter(
            request[1:] for request in self.requests if None not in request
        )

    def route(self, origin, destination):
        if origin not in self.names or destination not in self.names:
            return "unknown_stop", None, None, None
        route = self.graph.route(origin, destination)
        return "no_path" if route[0] is None else "ok", *route

    @cached_property
    def trees(self):
        return {origin: self.graph.routes_from(origin, None) for origin in self.names}

    def plan_fastest_routes(self):
        for request_id, *od_pair in self.requests:
            status, cost, hops, path = self.route(*od_pair)
            minutes = None if cost is None else cost / 60
            yield request_id, *od_pair, *map(
                self.names.get, od_pair
            ), status, path, cost, minutes, hops

    def mode(self, pair):
        _, edge_type, route_id = self.edges[pair]
        return (
            "Transfer/Walk"
            if edge_type == "transfer"
            else None if route_id is None else f"Take {route_id} line"
        )

    def route_legs(self):
        for request_id, *od_pair in self.requests:
            for step, pair in enumerate(
                pairwise((self.route(*od_pair)[3] or ())[:6]), start=1
            ):
                yield request_id, step, *pair, *map(self.names.get, pair), self.mode(
                    pair
                ), self.edges[pair][0]

    def route_directions(self):
        for od_pair in self.pairs:
            stages = [
                (mode, list(pairs))
                for mode, pairs in groupby(
                    pairwise(self.route(*od_pair)[3] or ()), self.mode
                )
            ]
            for stage_number, (mode, pairs) in enumerate(stages, start=1):
                seconds = sum(self.edges[pair][0] for pair in pairs)
                yield *od_pair, stage_number, mode, pairs[0][0], pairs[-1][1], len(
                    pairs
                ), seconds

    def straight_line_errors(self):
        estimates = {
            row[0]: row[1:]
            for row in run_duckdb_query(
                self.data_dir, routes_sql.STRAIGHT_LINE_ESTIMATES
            )
        }
        for od_pair, (metres, estimate) in {
            request[1:]: estimates[request[0]] for request in self.requests
        }.items():
            if metres is not None and (seconds := self.route(*od_pair)[1]) is not None:
                yield *od_pair, seconds, estimate, estimate - seconds

    def edge_request_load(self):
        request_counts = defaultdict(list)
        for od_pair, count in self.pairs.items():
            for pair in pairwise(self.route(*od_pair)[3] or ()):
                request_counts[pair].append(count)
        return [
            (*pair, *edge[1:], sum(request_counts[pair]), len(request_counts[pair]))
            for pair, edge in self.edges.items()
        ]

    def travel_times_from_hub(self):
        stop_time_counts = dict(
            run_duckdb_query(
                self.data_dir, "SELECT stop_id, count(*) FROM stop_times GROUP BY ALL"
            )
        )
        hub = min(self.names, key=lambda stop: (-stop_time_counts.get(stop, 0), stop))
        for stop, (cost, hops, path) in self.graph.routes_from(hub, None).items():
            yield stop, hub, cost, hops, path[-2] if hops else None

    def travel_time_matrix(self):
        return [
            (src, dst, *route[:2])
            for src, tree in self.trees.items()
            for dst, route in tree.items()
            if src != dst
        ]

    def stop_accessibility(self):
        for stop, tree in self.trees.items():
            yield stop, *[
                sum(route[0] <= limit for route in tree.values()) - 1
                for limit in (900, 1800, 2700)
            ]

    def closure_detours(self):
        for (src, dst), (weight, edge_type, _) in self.edges.items():
            if (
                edge_type == "travel"
                and src != dst
                and weight is not None
                and weight >= 0
            ):
                detour_sec = self.graph.route(src, dst, (src, dst))[0]
                yield src, dst, weight, detour_sec, (
                    None if detour_sec is None else detour_sec - weight
                )

    def fewest_transfer_routes(self):
        transfer_penalty = 10**18
        weights = {pair: edge[0] for pair, edge in self.edges.items()}
        penalized_graph = Graph(
            weights
            | {pair: weight + transfer_penalty for pair, weight in self.walks.items()}
        )
        for od_pair in self.pairs:
            if (fastest_sec := self.route(*od_pair)[1]) is not None:
                transfer_count, seconds = divmod(
                    penalized_graph.route(*od_pair)[0], transfer_penalty
                )
                yield *od_pair, transfer_count, seconds, seconds - fastest_sec

    def routes_by_time_band(self):
        bands = {
            "am_peak": "IN (7, 8)",
            "pm_peak": "IN (17, 18)",
            "off_peak": "NOT IN (7, 8, 17, 18)",
        }
        for band, hour_filter in bands.items():
            rides = self._weights(
                f"""SELECT from_stop_id, to_stop_id, min(duration_sec) FROM ({feeds_sql.TRIP_SEGMENTS})
                    WHERE start_time_sec >= 0 AND start_time_sec // 3600 % 24 {hour_filter} GROUP BY ALL"""
            )
            graph = Graph(rides | self.walks)
            yield from (
                (*od_pair, band, graph.route(*od_pair)[0])
                for od_pair in self.pairs
                if self.names.keys() >= set(od_pair)
            )

    def station_to_station_times(self):
        graph = Graph(
            self._weights(network_sql.TRAVEL_EDGES)
            | self._weights(network_sql.PLATFORM_TRANSFER_EDGES)
        )
        station_by_stop = dict(
            run_duckdb_query(
                self.data_dir,
                "SELECT stop_id, coalesce(parent_station, stop_id) FROM stops",
            )
        )
        platforms = defaultdict(list)
        for stop, *_ in run_duckdb_query(self.data_dir, network_sql.PLATFORMS):
            platforms[station_by_stop[stop]].append(stop)
        for (origin, destination), count in self.pairs.items():
            if origin in station_by_stop and destination in station_by_stop:
                src_platforms, dst_platforms = (
                    platforms[station_by_stop[origin]],
                    platforms[station_by_stop[destination]],
                )
                times = {
                    graph.route(src, dst)[0]
                    for src in src_platforms
                    for dst in dst_platforms
                } - {None}
                yield origin, destination, min(times, default=None), count

    def journeys_changed_by_updates(self):
        updated_jobs = ReferenceRouteJobs(self.data_dir, updates_sql.with_merged_calls)
        for od_pair, count in self.pairs.items():
            if (old_sec := self.route(*od_pair)[1]) != (
                new_sec := updated_jobs.route(*od_pair)[1]
            ):
                yield *od_pair, old_sec, new_sec, count

    def betweenness(self):
        """Return ``{stop: (component size, exact normalized betweenness)}``."""
        path_counts = Counter(
            stop
            for tree in self.trees.values()
            for route in tree.values()
            for stop in route[2][1:-1]
        )
        components = run_duckdb_query(self.data_dir, network_sql.NETWORK_COMPONENTS)
        return {
            stop: (size, path_counts[stop] / max(size * (size - 1), 1))
            for stop, _, size in components
        }

    def closeness(self):
        """Return ``{stop: (strongly connected component size, exact mean travel time to its other stops)}``."""
        times = {
            stop: [
                route[0]
                for dst, route in tree.items()
                if dst != stop and stop in self.trees[dst]
            ]
            for stop, tree in self.trees.items()
        }
        return {
            stop: (len(seconds) + 1, fmean(seconds))
            for stop, seconds in times.items()
            if seconds
        }

    def _weights(self, query):
        return {row[:2]: row[2] for row in run_duckdb_query(self.data_dir, query)}


get_reference_route_jobs = cache(ReferenceRouteJobs)
