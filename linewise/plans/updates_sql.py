"""DuckDB SQL equivalents of the ``updates`` jobs, computed as a full rebuild from the input tables."""

from linewise.plans.feeds_sql import TRIP_SEGMENTS
from linewise.plans.network_sql import TRAVEL_EDGES

WINNING_UPDATES = """
SELECT *, count(*) OVER (PARTITION BY trip_id, stop_sequence) AS update_count
FROM (SELECT DISTINCT * FROM stop_time_updates)
WHERE change_type IN ('upsert', 'delete') AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY issued_at DESC, update_id DESC) = 1
"""

MERGED_CALLS = f"""
WITH winners AS ({WINNING_UPDATES})
SELECT trip_id, stop_sequence, stop_id, arrival_time, departure_time, NULL::BIGINT AS update_id
FROM main.stop_times ANTI JOIN winners USING (trip_id, stop_sequence)
UNION ALL
SELECT trip_id, stop_sequence, stop_id, arrival_time, departure_time, update_id
FROM winners WHERE change_type = 'upsert'
"""


def with_merged_calls(statement: str) -> str:
    """Wrap a SQL statement with a CTE that replaces ``stop_times`` with the merged calls."""
    return (
        f"WITH stop_times AS MATERIALIZED ({MERGED_CALLS}) SELECT * FROM ({statement})"
    )


SEGMENT_CHANGES = f"""
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS copies_change
FROM (SELECT *, -1 AS sign FROM ({TRIP_SEGMENTS}) UNION ALL SELECT *, 1 FROM ({with_merged_calls(TRIP_SEGMENTS)}))
GROUP BY ALL
HAVING copies_change <> 0
"""

TRAVEL_EDGE_CHANGES = f"""
SELECT src, dst,
       CASE WHEN a.segment_count IS NULL THEN 'added' WHEN b.segment_count IS NULL THEN 'removed' ELSE 'changed' END
       AS change_type,
       a.weight AS old_weight, b.weight AS new_weight, a.route_id AS old_route_id, b.route_id AS new_route_id
FROM ({TRAVEL_EDGES}) a FULL JOIN ({with_merged_calls(TRAVEL_EDGES)}) b USING (src, dst)
WHERE change_type <> 'changed' OR old_weight IS DISTINCT FROM new_weight OR old_route_id IS DISTINCT FROM new_route_id
"""
