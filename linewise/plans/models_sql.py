"""DuckDB reference queries over the input tables for the ``models`` jobs that need no random forest."""

from linewise.plans.feeds_sql import PLAUSIBLE_SEGMENTS
from linewise.plans.network_sql import distance_metres_sql
from linewise.plans.service_sql import ATTRIBUTED_SEGMENTS

CATEGORY_CODES = f"""
SELECT kind, category, (row_number() OVER (PARTITION BY kind ORDER BY category) - 1)::INT AS code
FROM (SELECT DISTINCT unnest(['route', 'stop', 'stop']) AS kind,
                      unnest([route_id, from_stop_id, to_stop_id]) AS category
      FROM ({PLAUSIBLE_SEGMENTS}))
WHERE category IS NOT NULL
"""

TRAINING_FEATURES = f"""
WITH codes AS MATERIALIZED ({CATEGORY_CODES})
SELECT trip_id, coalesce(r.code, -1) AS route_encoded, coalesce(direction_id, -1) AS direction_id, start_time_sec,
       coalesce(a.code, -1) AS from_encoded, coalesce(b.code, -1) AS to_encoded, duration_sec
FROM ({PLAUSIBLE_SEGMENTS})
LEFT JOIN codes r ON r.kind = 'route' AND r.category = route_id
LEFT JOIN codes a ON a.kind = 'stop' AND a.category = from_stop_id
LEFT JOIN codes b ON b.kind = 'stop' AND b.category = to_stop_id
"""

BASELINE_SCORES = f"""
WITH guesses AS (
    SELECT route_id, duration_sec, coalesce({distance_metres_sql("a", "b")} / 10, 0) AS straight_line,
           (quantile_disc(duration_sec, 0.5) OVER (PARTITION BY from_stop_id, to_stop_id))::DOUBLE AS pair_median,
           avg(duration_sec) OVER (PARTITION BY route_id) AS route_mean
    FROM ({ATTRIBUTED_SEGMENTS})
    LEFT JOIN stops a ON a.stop_id = from_stop_id
    LEFT JOIN stops b ON b.stop_id = to_stop_id),
sums AS (
    SELECT baseline, route_id, count(*) AS row_count, avg(abs(guess - duration_sec)) AS mae,
           sum(pow(guess - duration_sec, 2)) AS errors, sum(pow(route_mean - duration_sec, 2)) AS deviations
    FROM guesses UNPIVOT (guess FOR baseline IN (straight_line, pair_median))
    GROUP BY ALL)
SELECT baseline, route_id, row_count, mae,
       CASE WHEN row_count < 2 THEN NULL WHEN deviations = 0 THEN (errors = 0)::DOUBLE
            ELSE 1 - errors / deviations END AS r2,
       CASE WHEN r2 > 0.9 THEN 'Excellent' WHEN r2 > 0.7 THEN 'Good' ELSE 'Needs Improvement' END AS grade
FROM sums
"""
