"""DuckDB reference query for the ``exports`` job, run against views named after the input tables."""

from linewise.sources.schemas import COLUMN_TYPES

_MEMBERSHIP_CTES = """
own_routes AS (SELECT DISTINCT agency_id AS feed, route_id FROM routes WHERE agency_id IS NOT NULL),
own_trips AS (SELECT DISTINCT feed, trip_id FROM trips JOIN own_routes USING (route_id)),
own_services AS (SELECT DISTINCT feed, service_id FROM trips JOIN own_routes USING (route_id)),
called AS (SELECT DISTINCT feed, stop_id FROM stop_times JOIN own_trips USING (trip_id)),
stations AS (SELECT feed, coalesce(parent_station, stop_id) AS station FROM called LEFT JOIN stops USING (stop_id)),
own_stops AS (SELECT feed, stop_id FROM stations JOIN stops ON stop_id = station
              UNION SELECT feed, stop_id FROM stations JOIN stops ON parent_station = station),
ends AS (FROM called UNION FROM own_stops),
own_walks AS (SELECT DISTINCT a.feed, from_stop_id, to_stop_id
              FROM transfers JOIN ends a ON a.stop_id = from_stop_id
              JOIN ends b ON b.stop_id = to_stop_id AND b.feed = a.feed)
"""

_MEMBERSHIP_JOINS = {
    "routes": ("own_routes", "route_id"),
    "trips": ("own_routes", "route_id"),
    "stop_times": ("own_trips", "trip_id"),
    "calendar": ("own_services", "service_id"),
    "calendar_dates": ("own_services", "service_id"),
    "stops": ("own_stops", "stop_id"),
    "transfers": ("own_walks", "from_stop_id, to_stop_id"),
}


def _row_stats_sql(table: str, membership_cte: str, join_key: str) -> str:
    empty_count_sql = " + ".join(
        f"(coalesce({name}::VARCHAR, '') = '')::INT" for name in COLUMN_TYPES[table]
    )
    string_cols = ", ".join(
        name for name, dtype in COLUMN_TYPES[table].items() if dtype == "string"
    )
    return f"""
    SELECT feed, '{table}' AS table_name, feeds, {empty_count_sql} AS empty, length(concat({string_cols})) AS chars
    FROM {table} JOIN (SELECT *, count(*) OVER (PARTITION BY {join_key}) AS feeds FROM {membership_cte}) USING ({join_key})"""


AGENCY_FEED_SIZES = f"""
WITH {_MEMBERSHIP_CTES}
SELECT feed AS agency_id, table_name, count(feeds) AS row_count, count(*) FILTER (feeds > 1) AS shared_rows,
       coalesce(sum(empty), 0)::BIGINT AS empty_fields, coalesce(sum(chars), 0)::BIGINT AS total_chars
FROM (SELECT DISTINCT feed, unnest({list(_MEMBERSHIP_JOINS)}) AS table_name FROM own_routes)
LEFT JOIN ({" UNION ALL ".join(_row_stats_sql(table, *join_spec) for table, join_spec in _MEMBERSHIP_JOINS.items())}) USING (feed, table_name)
GROUP BY feed, table_name
"""
