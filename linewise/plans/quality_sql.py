"""DuckDB SQL equivalents of the ``quality`` jobs, run against views named after the input tables."""

from linewise.plans.feeds_sql import CALL_ORDER, STOP_TIME_SECONDS, TRIP_SEGMENTS

INTEGRITY_REPORT = """
WITH known AS (SELECT stop_id FROM stops)
SELECT 'call_unknown_trip' AS rule_name, count(*) AS checked_rows,
       count(*) FILTER (trip_id NOT IN (SELECT trip_id FROM trips)) AS failed_rows FROM stop_times
UNION ALL SELECT 'call_unknown_stop', count(*), count(stop_id) FILTER (stop_id NOT IN (FROM known)) FROM stop_times
UNION ALL SELECT 'call_repeated_key', count(*), count(*) - count(DISTINCT (trip_id, stop_sequence)) FROM stop_times
UNION ALL SELECT 'trip_unknown_route', count(*),
                 count(route_id) FILTER (route_id NOT IN (SELECT route_id FROM routes)) FROM trips
UNION ALL SELECT 'trip_unknown_service', count(*), count(service_id) FILTER (
                 service_id NOT IN (SELECT service_id FROM calendar UNION SELECT service_id FROM calendar_dates))
          FROM trips
UNION ALL SELECT 'trip_without_calls', count(*),
                 count(*) FILTER (trip_id NOT IN (SELECT trip_id FROM stop_times)) FROM trips
UNION ALL SELECT 'trip_repeated_key', count(*), count(*) - count(DISTINCT trip_id) FROM trips
UNION ALL SELECT 'stop_unknown_parent', count(*),
                 count(parent_station) FILTER (parent_station NOT IN (FROM known)) FROM stops
UNION ALL SELECT 'transfer_unknown_stop', count(*),
                 count(*) FILTER (from_stop_id NOT IN (FROM known) OR to_stop_id NOT IN (FROM known)) FROM transfers
"""

QUARANTINED_CALLS = f"""
SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time,
       CASE WHEN trip_id NOT IN (SELECT trip_id FROM trips) THEN 'unknown_trip'
            WHEN stop_id IS NULL OR stop_id NOT IN (SELECT stop_id FROM stops) THEN 'unknown_stop'
            WHEN stop_sequence = previous_sequence THEN 'repeated_sequence'
            WHEN arrival_time <> '' AND arrival_time_sec IS NULL THEN 'unreadable_time'
            WHEN departure_time <> '' AND departure_time_sec IS NULL THEN 'unreadable_time'
            WHEN departure_time_sec < arrival_time_sec THEN 'departs_before_arrival'
            WHEN arrival_time_sec < previous_departure THEN 'arrives_too_early' END AS reason
FROM (SELECT *, lag(stop_sequence) OVER trip AS previous_sequence,
             lag(departure_time_sec) OVER trip AS previous_departure
      FROM ({STOP_TIME_SECONDS})
      WINDOW trip AS (PARTITION BY trip_id
                      ORDER BY {CALL_ORDER}, arrival_time NULLS FIRST, departure_time NULLS FIRST))
WHERE reason IS NOT NULL
"""

OUTLIER_REPORT = f"""
SELECT route_id, count(*) AS segment_count, count(*) FILTER (duration_sec IS NULL) AS null_count,
       count(*) FILTER (duration_sec < 0) AS negative_count, count(*) FILTER (duration_sec = 0) AS zero_count,
       count(*) FILTER (duration_sec >= 3600) AS long_count,
       count(*) FILTER (duration_sec BETWEEN 1 AND 3599) AS kept_count,
       count(DISTINCT trip_id) FILTER (coalesce(duration_sec, 0) NOT BETWEEN 1 AND 3599) AS affected_trips
FROM ({TRIP_SEGMENTS})
GROUP BY route_id
"""

INTERPOLATED_TIMES = f"""
WITH calls AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY trip_id ORDER BY {CALL_ORDER}))::INT AS n,
           coalesce(arrival_time_sec, departure_time_sec) AS reaches,
           coalesce(departure_time_sec, arrival_time_sec) AS leaves
    FROM ({STOP_TIME_SECONDS})),
timed AS (FROM calls WHERE reaches IS NOT NULL)
SELECT c.trip_id, c.n AS call_number, c.stop_sequence, c.stop_id,
       if(q.reaches >= p.leaves, p.leaves + (q.reaches - p.leaves) * (c.n - p.n) // (q.n - p.n), NULL) AS estimated_sec
FROM calls c
ASOF LEFT JOIN timed p ON c.trip_id = p.trip_id AND c.n > p.n
ASOF LEFT JOIN timed q ON c.trip_id = q.trip_id AND c.n < q.n
WHERE c.reaches IS NULL
"""
