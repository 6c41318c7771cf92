"""DuckDB reference queries for the ``feeds`` jobs, run against views named after the input tables."""

from linewise.sources.schemas import FEED_TABLES


def parse_seconds_sql(column: str) -> str:
    """Return a SQL expression that parses a time column into service-day seconds."""
    field = r"[ \t\n\v\f\r]*([+-]?[0-9]{1,9})[ \t\n\v\f\r]*"
    parts = [
        f"TRY_CAST(regexp_extract({column}, '^{field}:{field}:{field}(:|$)', {n}) AS BIGINT)"
        for n in (1, 2, 3)
    ]
    return f"({parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]})"


def parse_date_sql(column: str) -> str:
    """Return a SQL expression that parses a ``yyyyMMdd`` column into a date."""
    is_valid_format = (
        f"regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001'"
    )
    return (
        f"CASE WHEN {is_valid_format} THEN try_strptime({column}, '%Y%m%d')::DATE END"
    )


CALL_ORDER = "stop_sequence, arrival_time_sec NULLS FIRST, departure_time_sec NULLS FIRST, stop_id NULLS FIRST"

STOP_TIME_SECONDS = f"""
SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time,
       {parse_seconds_sql("arrival_time")} AS arrival_time_sec, {parse_seconds_sql("departure_time")} AS departure_time_sec
FROM stop_times
"""

TRIP_SEGMENTS = f"""
SELECT trip_id, from_stop_id, to_stop_id, start_time_sec, end_time_sec,
       end_time_sec - start_time_sec AS duration_sec, route_id, service_id, direction_id
FROM (SELECT trip_id, stop_id AS from_stop_id, lead(stop_id) OVER trip AS to_stop_id,
             departure_time_sec AS start_time_sec, lead(arrival_time_sec) OVER trip AS end_time_sec
      FROM ({STOP_TIME_SECONDS})
      WINDOW trip AS (PARTITION BY trip_id ORDER BY {CALL_ORDER}))
JOIN trips USING (trip_id)
WHERE to_stop_id IS NOT NULL
"""

PLAUSIBLE_SEGMENTS = (
    f"SELECT * FROM ({TRIP_SEGMENTS}) WHERE duration_sec > 0 AND duration_sec < 3600"
)

SEGMENT_PREVIEW = f"SELECT * FROM ({TRIP_SEGMENTS}) ORDER BY ALL NULLS FIRST LIMIT 5"

CALENDAR_DATE_CONVERSIONS = f"""
SELECT *, {parse_date_sql("raw_value")}::VARCHAR AS iso_date
FROM (SELECT 'calendar' AS table_name, 'start_date' AS column_name, service_id, start_date AS raw_value FROM calendar
      UNION ALL SELECT 'calendar', 'end_date', service_id, end_date FROM calendar
      UNION ALL SELECT 'calendar_dates', 'service_date', service_id, service_date FROM calendar_dates)
"""

_AS_TEXT = "nullif(COLUMNS(*)::VARCHAR, if(typeof(COLUMNS(*)) = 'DOUBLE', 'nan', ''))"

_ALL_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, text FROM (SELECT {_AS_TEXT} FROM {table})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))"""
    for table in FEED_TABLES
)

_MISSING_VALUES = f"""
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(text) AS missing_count,
       100 * missing_count / row_count AS missing_pct,
       count(*) - count({parse_date_sql("text")}) AS no_date_count
FROM ({_ALL_VALUES})
GROUP BY table_name, column_name
"""

CLEANING_REPORT = f"""
SELECT table_name, column_name, row_count, missing_pct, missing_pct > 10 AS high_missing,
       column_name ILIKE '%date%' AS is_date, if(is_date, no_date_count, missing_count) AS missing_after
FROM ({_MISSING_VALUES})
"""

HIGH_MISSING_COLUMNS = f"""
SELECT table_name, column_name, missing_count, row_count, missing_pct FROM ({_MISSING_VALUES}) WHERE missing_pct > 10
"""
