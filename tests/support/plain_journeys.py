"""Brute-force reference timetable searches: for each request, try every ride until no arrival time improves."""

import math
from collections import defaultdict
from datetime import timedelta, timezone
from functools import cache

from linewise.plans import feeds_sql, network_sql, service_sql
from tests.support.compare import run_duckdb_query
from tests.support.plain_routes import get_reference_route_jobs


class ReferenceJourneyJobs:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.nodes = get_reference_route_jobs(data_dir).names
        self.walks = defaultdict(dict)
        for src, dst, weight, _, is_valid in run_duckdb_query(
            data_dir, network_sql.TRANSFER_EDGES
        ):
            if is_valid:
                self.walks[src][dst] = weight
        self.rides_on, self.runs_around = cache(self._rides_on), cache(
            self._runs_around
        )

    def requests(self):
        """Yield ``(request_id, date, start_sec, origin, destination)``. The date is None for invalid requests."""
        for request_id, timestamp, origin, destination in run_duckdb_query(
            self.data_dir, "SELECT DISTINCT * FROM journey_requests"
        ):
            utc = timestamp and timestamp.astimezone(timezone.utc)
            start_sec = utc and utc.hour * 3600 + utc.minute * 60 + utc.second
            is_valid = utc and origin in self.nodes and destination in self.nodes
            yield request_id, (
                utc.date() if is_valid else None
            ), start_sec, origin, destination

    def earliest_arrival_journeys(self):
        for request_id, date, start_sec, origin, destination in self.requests():
            arrival = date and self._earliest(date, start_sec, origin, destination)
            yield request_id, (
                "invalid" if not date else "no_path" if arrival is None else "ok"
            ), start_sec, arrival

    def best_tradeoffs(self, date, start_sec, origin, destination):
        """Return the Pareto-optimal ``(train count, arrival time)`` pairs."""
        best_arrivals = {}
        pareto_front = []
        train_count = 0
        improved_stops = self._walk_on({origin: start_sec}, best_arrivals)
        while improved_stops:
            if destination in improved_stops:
                pareto_front.append((train_count, best_arrivals[destination]))
            arrivals = {}
            for run in {
                run
                for stop in improved_stops
                for run in self.runs_around(date)[1][stop]
            }:
                is_aboard, prev_departure = False, -math.inf
                for stop, arrival, departure, can_board in self.runs_around(date)[0][
                    run
                ]:
                    is_aboard = is_aboard and arrival >= prev_departure
                    if is_aboard and arrival < min(
                        arrivals.get(stop, math.inf),
                        best_arrivals.get(destination, math.inf),
                    ):
                        arrivals[stop] = arrival
                    is_aboard = is_aboard or (
                        can_board and best_arrivals.get(stop, math.inf) <= departure
                    )
                    prev_departure = departure
            improved_stops, train_count = (
                self._walk_on(arrivals, best_arrivals),
                train_count + 1,
            )
        return pareto_front

    def _earliest(self, date, start_sec, origin, destination):
        frontier, visited = {origin: start_sec}, set()
        while frontier:
            stop = min(frontier, key=frontier.get)
            current_sec = frontier.pop(stop)
            if stop == destination:
                return current_sec
            visited.add(stop)
            ride_arrivals = [
                (dst, arrival)
                for departure, dst, arrival in self.rides_on(date)[stop]
                if departure >= current_sec
            ]
            for dst, arrival in ride_arrivals + [
                (dst, current_sec + seconds)
                for dst, seconds in self.walks[stop].items()
            ]:
                if dst not in visited and arrival < frontier.get(dst, math.inf):
                    frontier[dst] = arrival
        return None

    def _walk_on(self, arrivals, best_arrivals):
        improved_stops = set()
        pending = list(arrivals.items())
        while pending:
            stop, arrival = pending.pop()
            if arrival < best_arrivals.get(stop, math.inf):
                best_arrivals[stop] = arrival
                improved_stops.add(stop)
                pending += [
                    (dst, arrival + seconds)
                    for dst, seconds in self.walks[stop].items()
                ]
        return improved_stops

    def _rides_on(self, date):
        rides = defaultdict(list)
        for stop, *ride in run_duckdb_query(
            self.data_dir,
            f"""SELECT from_stop_id, start_time_sec, to_stop_id, end_time_sec
                FROM ({feeds_sql.TRIP_SEGMENTS}) JOIN ({service_sql.SERVICE_DATES}) USING (service_id)
                WHERE duration_sec >= 0 AND service_date = '{date}'""",
        ):
            rides[stop].append(ride)
        return rides

    def _runs_around(self, date):
        """Return each ``(trip_id, day offset)`` run's stop times relative to ``date``, and the runs serving each stop."""
        stop_times_by_run = defaultdict(list)
        runs_by_stop = defaultdict(set)
        for offset in range(-4, 2):
            for trip_id, stop, arrival, departure, can_board in run_duckdb_query(
                self.data_dir,
                f"""SELECT trip_id, stop_id, coalesce(arrival_time_sec, departure_time_sec) AS arrives,
                           greatest(arrival_time_sec, departure_time_sec), pickup_type IS DISTINCT FROM 1 AS can_board
                    FROM (SELECT *, {feeds_sql.parse_seconds_sql("arrival_time")} AS arrival_time_sec,
                                 {feeds_sql.parse_seconds_sql("departure_time")} AS departure_time_sec FROM stop_times)
                    WHERE stop_id IS NOT NULL AND arrives IS NOT NULL AND trip_id IN (
                        SELECT trip_id FROM trips JOIN ({service_sql.SERVICE_DATES}) USING (service_id)
                        WHERE service_date = '{date + timedelta(offset)}')
                    ORDER BY trip_id, {feeds_sql.CALL_ORDER}, pickup_type NULLS FIRST""",
            ):
                stop_times_by_run[trip_id, offset].append(
                    (
                        stop,
                        arrival + 86400 * offset,
                        departure + 86400 * offset,
                        can_board,
                    )
                )
                runs_by_stop[stop].add((trip_id, offset))
        return stop_times_by_run, runs_by_stop


get_reference_journey_jobs = cache(ReferenceJourneyJobs)
