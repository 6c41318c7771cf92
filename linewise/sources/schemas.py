"""Declared schemas of the input tables. Feed table IDs are always strings, preserving leading zeros as in ``007``."""

from __future__ import annotations

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The feed tables written to the timetable store, and the full set of feed tables.
STORED_TABLES = ("stops", "routes", "trips", "calendar", "transfers", "stop_times")
FEED_TABLES = (*STORED_TABLES, "calendar_dates")

# Source tables for building segments.
TIMETABLE_TABLES = ("stop_times", "trips")

# File suffixes of a feed's raw CSV tables and of their cleaned copies.
TABLE_SUFFIX = ".txt"
CLEANED_SUFFIX = "_cleaned.csv"

COLUMN_TYPES: dict[str, dict[str, str]] = {
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
        "location_type": "int",
        "parent_station": "string",
        "stop_desc": "string",
    },
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_desc": "string",
        "route_type": "int",
        "route_color": "string",
    },
    "trips": {
        "trip_id": "string",
        "route_id": "string",
        "service_id": "string",
        "direction_id": "int",
        "trip_headsign": "string",
        "shape_id": "string",
    },
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "int"),
        "start_date": "string",
        "end_date": "string",
    },
    "transfers": {
        "from_stop_id": "string",
        "to_stop_id": "string",
        "transfer_type": "int",
        "min_transfer_time": "int",
    },
    "stop_times": {
        "trip_id": "string",
        "stop_id": "string",
        "stop_sequence": "int",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_headsign": "string",
        "pickup_type": "int",
    },
    "calendar_dates": {
        "service_id": "string",
        "service_date": "string",
        "exception_type": "int",
    },
    "feed_archives": {
        "archive_id": "bigint",
        "feed_name": "string",
        "published_at": "timestamp",
        "zip_bytes": "binary",
    },
    "journey_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "origin_stop_id": "string",
        "destination_stop_id": "string",
    },
    "stop_time_updates": {
        "update_id": "bigint",
        "issued_at": "timestamp",
        "change_type": "string",
        "trip_id": "string",
        "stop_sequence": "int",
        "stop_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMN_TYPES[table].items()
    )
