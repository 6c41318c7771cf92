"""DuckDB SQL equivalents of the ``service`` jobs, run against views named after the input tables."""

from linewise.plans.feeds_sql import (
    CALL_ORDER,
    PLAUSIBLE_SEGMENTS,
    STOP_TIME_SECONDS,
    TRIP_SEGMENTS,
    parse_date_sql,
)
from linewise.plans.network_sql import NETWORK_CTES, distance_metres_sql

SERVICE_DATES = f"""
WITH weekly AS (
    SELECT service_id, service_date
    FROM (SELECT *, unnest(generate_series({parse_date_sql("start_date")}, {parse_date_sql("end_date")}, INTERVAL 1 DAY))::DATE
                    AS service_date FROM calendar)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1),
exceptions AS (SELECT service_id, {parse_date_sql("service_date")} AS day, exception_type FROM calendar_dates),
running AS (
    (FROM weekly UNION SELECT service_id, day FROM exceptions WHERE exception_type = 1 AND day IS NOT NULL)
    EXCEPT SELECT service_id, day FROM exceptions WHERE exception_type = 2)
SELECT *, NOT EXISTS (FROM weekly w WHERE w.service_id = r.service_id AND w.service_date = r.service_date) AS is_extra
FROM running r
"""

TRIP_SUMMARIES = f"""
SELECT trip_id, count(*) AS call_count,
       first(calls.stop_id ORDER BY n) AS first_stop_id, last(calls.stop_id ORDER BY n) AS last_stop_id,
       first(departure_time_sec ORDER BY n) FILTER (departure_time_sec IS NOT NULL) AS start_sec,
       last(arrival_time_sec ORDER BY n) FILTER (arrival_time_sec IS NOT NULL) AS end_sec,
       end_sec - start_sec AS run_sec,
       coalesce(sum(departure_time_sec - arrival_time_sec), 0)::BIGINT AS dwell_sec,
       coalesce(sum({distance_metres_sql("a", "b")}), 0) AS distance_m
FROM (SELECT *, row_number() OVER trip AS n, lead(stop_id) OVER trip AS next_stop_id FROM ({STOP_TIME_SECONDS})
      WINDOW trip AS (PARTITION BY trip_id ORDER BY {CALL_ORDER})) calls
LEFT JOIN stops a ON a.stop_id = calls.stop_id
LEFT JOIN stops b ON b.stop_id = next_stop_id
GROUP BY trip_id
"""

DAILY_ROUTE_SERVICE = f"""
SELECT route_id, service_date, count(*) AS trip_count, sum(greatest(run_sec, 0))::BIGINT AS run_sec
FROM (SELECT DISTINCT trip_id, route_id, service_date FROM trips JOIN ({SERVICE_DATES}) USING (service_id))
LEFT JOIN ({TRIP_SUMMARIES}) USING (trip_id)
WHERE route_id IS NOT NULL
GROUP BY route_id, service_date
"""

PEAK_TRIPS = f"""
WITH runs AS MATERIALIZED (
    SELECT DISTINCT route_id, service_id, trip_id, start_sec, end_sec FROM trips JOIN ({TRIP_SUMMARIES}) USING (trip_id)
    WHERE run_sec > 0),
at_each_start AS (
    SELECT route_id, service_id, a.trip_id, a.start_sec, count(*) AS under_way
    FROM runs a JOIN runs b USING (route_id, service_id)
    WHERE b.start_sec <= a.start_sec AND a.start_sec < b.end_sec
    GROUP BY ALL)
SELECT route_id, service_id, count(*) AS trip_count, max(under_way) AS peak_trips,
       first(start_sec ORDER BY under_way DESC, start_sec) AS peak_start_sec
FROM at_each_start
GROUP BY ALL
"""

STOPPING_PATTERNS = f"""
WITH patterns AS (
    SELECT trip_id, list(stop_id ORDER BY n) AS stop_ids
    FROM (SELECT *, row_number() OVER trip AS n, lag(stop_id) OVER trip AS previous
          FROM ({STOP_TIME_SECONDS}) WHERE stop_id IS NOT NULL
          WINDOW trip AS (PARTITION BY trip_id ORDER BY {CALL_ORDER}))
    WHERE stop_id IS DISTINCT FROM previous
    GROUP BY trip_id)
SELECT route_id, (row_number() OVER (PARTITION BY route_id ORDER BY trip_count DESC, first_trip_id))::INT
       AS pattern_rank, stop_ids, trip_count, first_trip_id
FROM (SELECT route_id, stop_ids, count(DISTINCT trip_id) AS trip_count, min(trip_id) AS first_trip_id
      FROM patterns JOIN trips USING (trip_id) WHERE route_id IS NOT NULL GROUP BY ALL)
"""

ATTRIBUTED_SEGMENTS = f"SELECT * FROM ({PLAUSIBLE_SEGMENTS}) WHERE route_id IS NOT NULL AND from_stop_id IS NOT NULL"

DURATION_STATISTICS = f"""
SELECT route_id, from_stop_id, to_stop_id, len(sorted) AS segment_count, sorted[1] AS min_sec,
       sorted[(len(sorted) + 1) // 2] AS median_sec, sorted[(9 * len(sorted) + 9) // 10] AS p90_sec,
       sorted[-1] AS max_sec, list_avg(sorted) AS mean_sec
FROM (SELECT route_id, from_stop_id, to_stop_id, list(duration_sec ORDER BY duration_sec) AS sorted
      FROM ({ATTRIBUTED_SEGMENTS}) GROUP BY ALL)
"""

HOURLY_SPEEDS = f"""
SELECT route_id, (start_time_sec // 3600 % 24)::INT AS hour_of_day, count(*) AS segment_count,
       sum(duration_sec) / sum(best_sec) AS slowdown,
       sum(metres) / sum(duration_sec) FILTER (metres IS NOT NULL) AS speed_mps
FROM (SELECT route_id, start_time_sec, duration_sec, {distance_metres_sql("a", "b")} AS metres,
             min(duration_sec) OVER (PARTITION BY from_stop_id, to_stop_id) AS best_sec
      FROM ({ATTRIBUTED_SEGMENTS})
      LEFT JOIN stops a ON a.stop_id = from_stop_id
      LEFT JOIN stops b ON b.stop_id = to_stop_id
      WHERE start_time_sec >= 0)
GROUP BY ALL
"""

HEADWAYS = f"""
WITH departures AS (
    SELECT * FROM (SELECT DISTINCT from_stop_id AS stop_id, service_id, trip_id, start_time_sec AS leaves
                   FROM ({TRIP_SEGMENTS}))
    WHERE COLUMNS(*) IS NOT NULL)
SELECT stop_id, service_id, count(*) AS departure_count, min(leaves) AS first_sec, max(leaves) AS last_sec,
       min(gap) AS min_gap_sec, max(gap) AS max_gap_sec, sum(pow(gap, 2)) / nullif(2 * sum(gap), 0) AS expected_wait_sec
FROM (SELECT *, leaves - lag(leaves) OVER (PARTITION BY stop_id, service_id ORDER BY leaves) AS gap FROM departures)
GROUP BY ALL
"""

TRANSFER_WAITS = f"""
WITH {NETWORK_CTES},
segments AS MATERIALIZED ({TRIP_SEGMENTS}),
ready AS (
    SELECT * FROM (SELECT DISTINCT src, dst, service_id, trip_id, end_time_sec + weight AS ready_sec
                   FROM segments JOIN walks ON src = to_stop_id)
    WHERE COLUMNS(*) IS NOT NULL)
SELECT src, dst, ready.service_id, count(*) AS arrival_count, count(start_time_sec) AS connected_count,
       avg(start_time_sec - ready_sec) AS mean_wait_sec, max(start_time_sec - ready_sec) AS max_wait_sec
FROM ready ASOF LEFT JOIN (FROM segments WHERE start_time_sec IS NOT NULL) departures
     ON dst = from_stop_id AND ready.service_id = departures.service_id AND ready_sec <= start_time_sec
GROUP BY ALL
"""

BUSIEST_STATIONS = """
WITH calls AS (
    SELECT coalesce(parent_station, stop_id) AS station_id, trip_id FROM stop_times LEFT JOIN stops USING (stop_id)
    WHERE stop_id IS NOT NULL),
counts AS (SELECT station_id, count(*) AS call_count, count(DISTINCT trip_id) AS trip_count FROM calls GROUP BY ALL),
lines AS (
    SELECT station_id, count(DISTINCT route_id) AS route_count FROM calls LEFT JOIN trips USING (trip_id) GROUP BY ALL)
SELECT station_id, (row_number() OVER (ORDER BY call_count DESC, station_id))::INT AS station_rank,
       stop_name AS station_name, call_count, trip_count, route_count
FROM counts JOIN lines USING (station_id) LEFT JOIN stops ON stop_id = station_id
QUALIFY station_rank <= 100
"""
