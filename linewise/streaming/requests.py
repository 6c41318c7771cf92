"""Streaming jobs that route journey requests and aggregate demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.clock import utc_hour_start
from linewise.operators.graph.router import Router
from linewise.operators.network import Network
from linewise.operators.routing import find_fastest_routes
from linewise.operators.stops import get_stop_stations
from linewise.runtime.scratch import materialize
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.store import Store
from linewise.streaming.job import BatchLog, StreamJob

_WINDOW_KEY = ("station_id", "window_start")


class RouteRequestProcessor(StreamJob):
    """Appends each request's fastest travel time to ``answers`` exactly once. The network is prepared only once."""

    def __init__(self, output: Store, network: Network) -> None:
        super().__init__(output)
        self.nodes = materialize(network.nodes)
        self.router = Router.over(network.usable_edges)
        self.received = BatchLog(output.section("requests"))
        self.answers = BatchLog(output.section("answers"))

    def transform(self, stream: DataFrame) -> DataFrame:
        """Deduplicate by ``request_id``, regardless of how late a duplicate arrives."""
        return stream.dropDuplicates(["request_id"])

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Route the new requests. They are stored first because a stateful batch must be evaluated only once."""
        routes = find_fastest_routes(
            self.received.append(batch, batch_id), self.nodes, self.router, path=False
        )
        self.answers.append(
            routes.select("request_id", "requested_at", "status", "total_sec", "hops"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all routing results so far."""
        return self.answers.read()


class DemandCounter(StreamJob):
    """Maintains ``request_demand``: distinct request and destination counts per origin station and UTC hour."""

    output_mode = "update"

    def __init__(self, output: Store, stops: DataFrame) -> None:
        super().__init__(output)
        self.stations = get_stop_stations(stops).withColumnRenamed(
            "stop_id", "origin_stop_id"
        )
        self.demand = KeyedTable(output.section("request_demand"), _WINDOW_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Count distinct requests and destinations per station and hour.

        Streaming does not support distinct aggregations, and a set per window would grow without bound at a busy
        station. Instead, each request is exploded into one row for its ID and one for its destination, and a
        single deduplication, distributed across all those values, runs before counting.
        """
        values_by_kind = F.create_map(
            F.lit("request"),
            F.col("request_id").cast("string"),
            F.lit("destination"),
            "destination_stop_id",
        )
        return (
            stream.join(self.stations, "origin_stop_id")
            .select(
                "station_id",
                utc_hour_start("requested_at").alias("window_start"),
                F.explode(values_by_kind),
            )
            .dropna()
            .dropDuplicates()
            .groupBy(*_WINDOW_KEY)
            .agg(
                *[
                    F.count_if(F.col("key") == kind).alias(f"{kind}_count")
                    for kind in ("request", "destination")
                ]
            )
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the windows whose counts changed."""
        self.demand.update(batch, revision=batch_id)

    def result(self) -> DataFrame:
        """Return one row per station and hour with at least one request."""
        return self.demand.read()
