"""Split a feed into one self-contained feed per agency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.runtime.parallel import run_concurrently
from linewise.runtime.scratch import materialize

# Columns added by ``split_feed_by_agency``: the agency feed a row belongs to, and whether other feeds share it.
FEED, IS_SHARED = "_feed", "_is_shared"


def split_feed_by_agency(feed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each table with one copy of each row for every agency that needs it.

    An agency needs its routes, their trips, and those trips' stop times and services; the stations served,
    with all their platforms and entrances; and the transfers between all those stops. Membership is
    computed on distinct keys, so each table is joined once, with no fan-out from duplicate keys.
    """
    route_keys = _distinct_feed_keys(
        feed["routes"].select(F.col("agency_id").alias(FEED), "route_id")
    )
    trips = materialize(
        feed["trips"]
        .select("route_id", "trip_id", "service_id")
        .join(route_keys, "route_id")
    )
    trip_keys, service_keys = (
        _distinct_feed_keys(trips.select(FEED, key))
        for key in ("trip_id", "service_id")
    )
    stop_times = materialize(feed["stop_times"].join(trip_keys, "trip_id"))
    served_stops = _distinct_feed_keys(stop_times.select(FEED, "stop_id"))

    stops = feed["stops"].select("stop_id", "parent_station")
    station = F.coalesce("parent_station", "stop_id").alias("station")
    stations = (
        served_stops.join(stops, "stop_id", "left").select(FEED, station).distinct()
    )
    station_stops = stops.select(
        "stop_id", F.explode(F.array("stop_id", "parent_station")).alias("station")
    )
    stop_keys = _distinct_feed_keys(
        station_stops.join(stations, "station").select(FEED, "stop_id")
    )

    endpoints = stop_keys.union(served_stops).select(FEED, "stop_id").distinct()
    transfer_keys = feed["transfers"].select("from_stop_id", "to_stop_id").distinct()
    transfer_keys = transfer_keys.join(
        endpoints.toDF(FEED, "from_stop_id"), "from_stop_id"
    )
    transfer_keys = _distinct_feed_keys(
        transfer_keys.join(
            endpoints.toDF(FEED, "to_stop_id"), [FEED, "to_stop_id"], "left_semi"
        )
    )

    table_keys = {
        "routes": route_keys,
        "trips": route_keys,
        "stops": stop_keys,
        "transfers": transfer_keys,
    }
    table_keys |= dict.fromkeys(["calendar", "calendar_dates"], service_keys)

    def split_table(name: str) -> DataFrame:
        return (
            stop_times
            if name == "stop_times"
            else materialize(feed[name].join(table_keys[name], _key(table_keys[name])))
        )

    return run_concurrently(stop_times.sparkSession, split_table, feed)


def _distinct_feed_keys(keys: DataFrame) -> DataFrame:
    """Return each feed's distinct non-null keys, flagging those shared by multiple feeds."""
    keys = materialize(keys.dropna().distinct())
    shared_flags = keys.groupBy(*_key(keys)).agg((F.count("*") > 1).alias(IS_SHARED))
    return keys.join(shared_flags, _key(keys))


def _key(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (FEED, IS_SHARED)]
