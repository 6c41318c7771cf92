"""DuckDB SQL equivalents of the ``network`` jobs, run against views named after the input tables."""

from linewise.plans.feeds_sql import TRIP_SEGMENTS


def distance_metres_sql(from_alias: str, to_alias: str) -> str:
    """Return a SQL expression for the haversine distance in metres between two rows of ``stops``."""
    lat_term, lon_term = (
        f"pow(sin(radians({to_alias}.{axis} - {from_alias}.{axis}) / 2), 2)"
        for axis in ("stop_lat", "stop_lon")
    )
    haversine = f"{lat_term} + cos(radians({from_alias}.stop_lat)) * cos(radians({to_alias}.stop_lat)) * {lon_term}"
    has_coordinates = f"isfinite({from_alias}.stop_lat + {from_alias}.stop_lon + {to_alias}.stop_lat + {to_alias}.stop_lon)"
    return f"CASE WHEN {has_coordinates} THEN 2 * 6371000 * asin(sqrt(least(greatest({haversine}, 0), 1))) END"


WALKING_TIME = "if(min_transfer_time > 0, min_transfer_time, 180)::BIGINT"

PLATFORMS = "SELECT * FROM stops WHERE coalesce(location_type, 0) = 0"

TRAVEL_EDGES = f"""
SELECT from_stop_id AS src, to_stop_id AS dst, min(duration_sec) AS weight,
       min(route_id) FILTER (duration_sec IS NOT DISTINCT FROM least_sec) AS route_id, count(*) AS segment_count
FROM (SELECT *, min(duration_sec) OVER (PARTITION BY from_stop_id, to_stop_id) AS least_sec FROM ({TRIP_SEGMENTS}))
WHERE from_stop_id IS NOT NULL
GROUP BY src, dst
"""

# CTEs shared by the network queries.
NETWORK_CTES = f"""
rides AS MATERIALIZED ({TRAVEL_EDGES}),
nodes AS MATERIALIZED (
    SELECT DISTINCT stop_id FROM (SELECT stop_id FROM stops UNION ALL SELECT unnest([src, dst]) FROM rides)),
listed_walks AS MATERIALIZED (
    SELECT *, src IN (FROM nodes) AND dst IN (FROM nodes) AS is_valid
    FROM (SELECT from_stop_id AS src, to_stop_id AS dst, min({WALKING_TIME}) AS weight, count(*) AS row_count
          FROM transfers WHERE from_stop_id <> to_stop_id GROUP BY src, dst)),
walks AS (SELECT src, dst, weight FROM listed_walks WHERE is_valid),
edges AS MATERIALIZED (
    SELECT *, coalesce(weight >= 0, false) AS is_usable
    FROM (SELECT src, dst, weight, 'travel' AS edge_type, route_id FROM rides ANTI JOIN walks USING (src, dst)
          UNION ALL SELECT src, dst, weight, 'transfer', NULL FROM walks)),
usable AS MATERIALIZED (FROM edges WHERE is_usable)
"""

NETWORK_NODES = f"""
WITH {NETWORK_CTES}
SELECT nodes.stop_id, stop_name, stop_lat, stop_lon, stops.stop_id IS NOT NULL AS is_listed
FROM nodes LEFT JOIN stops ON nodes.stop_id = stops.stop_id
"""

TRANSFER_EDGES = f"WITH {NETWORK_CTES} SELECT * FROM listed_walks"

NETWORK_EDGES = f"WITH {NETWORK_CTES} SELECT * FROM edges"

NETWORK_SIZE = f"""
WITH {NETWORK_CTES}
SELECT (SELECT count(*) FROM nodes) AS node_count,
       (SELECT count(*) FROM nodes ANTI JOIN stops USING (stop_id)) AS unlisted_nodes,
       (SELECT count(*) FROM nodes WHERE stop_id NOT IN (SELECT unnest([src, dst]) FROM edges)) AS isolated_nodes,
       count(*) AS edge_count,
       count(*) FILTER (edge_type = 'travel') AS travel_count,
       count(*) FILTER (edge_type = 'transfer') AS transfer_count,
       (SELECT count(*) FROM rides JOIN walks USING (src, dst)) AS replaced_rides,
       count(*) FILTER (src = dst) AS self_loops,
       count(*) FILTER (NOT is_usable) AS unusable_edges
FROM edges
"""

EDGES_FASTER_THAN_ESTIMATE = f"""
WITH {NETWORK_CTES}
SELECT src, dst, edge_type, weight, {distance_metres_sql("a", "b")} AS distance_m,
       distance_m / 10 AS estimate_sec, distance_m / nullif(weight, 0) AS speed_mps
FROM usable JOIN stops a ON a.stop_id = src JOIN stops b ON b.stop_id = dst
WHERE estimate_sec > weight
"""

PLATFORM_TRANSFER_EDGES = f"""
SELECT a.stop_id AS src, b.stop_id AS dst, min({WALKING_TIME}) AS weight,
       NOT bool_or(from_stop_id = a.stop_id AND to_stop_id = b.stop_id) AS is_new
FROM transfers
JOIN ({PLATFORMS}) a ON from_stop_id IN (a.stop_id, a.parent_station)
JOIN ({PLATFORMS}) b ON to_stop_id IN (b.stop_id, b.parent_station)
WHERE a.stop_id <> b.stop_id
GROUP BY src, dst
"""

NEARBY_STOP_PAIRS = f"""
WITH placed AS (FROM ({PLATFORMS}) WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180),
near AS MATERIALIZED (
    SELECT a.stop_id AS stop_a, b.stop_id AS stop_b, {distance_metres_sql("a", "b")} AS distance_m
    FROM placed a JOIN placed b ON a.stop_id < b.stop_id
    WHERE distance_m <= 250)
SELECT *, EXISTS (FROM transfers WHERE least(from_stop_id, to_stop_id) = stop_a
                                   AND greatest(from_stop_id, to_stop_id) = stop_b) AS has_transfer
FROM near
"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE {NETWORK_CTES},
links AS (SELECT unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM usable),
joined(stop_id, other) AS (
    SELECT stop_id, stop_id FROM nodes UNION SELECT stop_id, there FROM joined JOIN links ON other = here)
SELECT stop_id, min(other) AS component_id, count(*) AS component_size FROM joined GROUP BY stop_id
"""

ROUND_TRIP_COMPONENTS = f"""
WITH RECURSIVE {NETWORK_CTES},
reaches(stop_id, other) AS (
    SELECT stop_id, stop_id FROM nodes UNION SELECT stop_id, dst FROM reaches JOIN usable ON other = src),
components AS MATERIALIZED (
    SELECT there.stop_id, min(there.other) AS component_id, count(*) AS component_size
    FROM reaches there JOIN reaches back ON there.stop_id = back.other AND there.other = back.stop_id
    GROUP BY there.stop_id),
crossings AS (
    SELECT a.component_id AS left_id, b.component_id AS entered_id
    FROM usable JOIN components a ON a.stop_id = src JOIN components b ON b.stop_id = dst
    WHERE left_id <> entered_id)
SELECT *, component_id IN (SELECT entered_id FROM crossings EXCEPT SELECT left_id FROM crossings) AS is_trap
FROM components
"""
