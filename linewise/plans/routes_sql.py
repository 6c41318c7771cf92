"""DuckDB SQL equivalents of the ``routes`` jobs that need no graph search, run against the input tables."""

from linewise.plans.network_sql import distance_metres_sql

STRAIGHT_LINE_ESTIMATES = f"""
SELECT request_id, {distance_metres_sql("a", "b")} AS distance_m, coalesce(distance_m / 10, 0) AS estimate_sec
FROM (SELECT DISTINCT * FROM journey_requests)
LEFT JOIN stops a ON a.stop_id = origin_stop_id
LEFT JOIN stops b ON b.stop_id = destination_stop_id
"""

FREQUENT_JOURNEYS = """
SELECT (row_number() OVER (ORDER BY requests DESC, origin_stop_id, destination_stop_id))::INT AS pair_rank,
       origin_stop_id, destination_stop_id, requests AS approx_requests,
       (sum(requests) OVER ())::BIGINT AS total_requests
FROM (SELECT origin_stop_id, destination_stop_id, count(DISTINCT request_id) AS requests
      FROM journey_requests WHERE origin_stop_id IS NOT NULL AND destination_stop_id IS NOT NULL GROUP BY ALL)
QUALIFY pair_rank <= 100
"""
