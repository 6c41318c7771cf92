"""DuckDB reference queries over the input tables for the ``journeys`` jobs that need no path search."""

from linewise.plans.feeds_sql import STOP_TIME_SECONDS

DIRECT_RIDE_TIMES = f"""
WITH calls AS MATERIALIZED ({STOP_TIME_SECONDS}),
rides AS (
    SELECT a.stop_id AS origin_stop_id, b.stop_id AS destination_stop_id, a.trip_id,
           b.arrival_time_sec - a.departure_time_sec AS ride_sec
    FROM calls a JOIN calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
    WHERE ride_sec >= 0)
SELECT origin_stop_id, destination_stop_id, count(DISTINCT trip_id) AS trip_count, min(ride_sec) AS best_sec,
       first(trip_id ORDER BY ride_sec, trip_id) AS best_trip_id
FROM (SELECT DISTINCT origin_stop_id, destination_stop_id FROM journey_requests
      WHERE origin_stop_id <> destination_stop_id)
LEFT JOIN rides USING (origin_stop_id, destination_stop_id)
GROUP BY ALL
"""
