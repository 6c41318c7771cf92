"""Stop lookups and spatial operators: parent stations, positions and distances."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import geo
from linewise.relational.combine import salted_join

WALKING_RADIUS_M = 250


def filter_platforms(stops: DataFrame) -> DataFrame:
    """Keep only the stops where trips can call, excluding stations and entrances."""
    return stops.filter(F.coalesce("location_type", F.lit(0)) == 0)


def get_stop_stations(stops: DataFrame) -> DataFrame:
    """Map each stop to a ``station_id``: its parent station, or its own ID if it has no parent."""
    return stops.select(
        "stop_id", F.coalesce("parent_station", "stop_id").alias("station_id")
    )


def get_stop_positions(stops: DataFrame) -> DataFrame:
    """Return each stop's ``position``, which is null unless both coordinates are finite."""
    return stops.select(
        "stop_id",
        geo.make_position(F.col("stop_lat"), F.col("stop_lon")).alias("position"),
    )


def with_station(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the ``station_id`` of each row's stop, falling back to ``stop_id`` for unknown stops."""
    joined = df.join(get_stop_stations(stops), "stop_id", "left")
    return joined.withColumn("station_id", F.coalesce("station_id", "stop_id"))


def with_stop_names(df: DataFrame, stops: DataFrame, **id_columns: str) -> DataFrame:
    """Add stop name columns, given as ``name_column="id_column"``. Unknown stops get a null name."""
    for name_column, id_column in id_columns.items():
        names = stops.select(
            F.col("stop_id").alias(id_column), F.col("stop_name").alias(name_column)
        )
        df = df.join(names, id_column, "left")
    return df


def with_distance(
    df: DataFrame, stops: DataFrame, from_column: str, to_column: str
) -> DataFrame:
    """Add ``distance_m`` between the stops in two ID columns; null unless both have a position."""
    positions = get_stop_positions(stops)
    for id_column, position_column in ((from_column, "_start"), (to_column, "_end")):
        df = df.join(positions.toDF(id_column, position_column), id_column, "left")
    return df.withColumn(
        "distance_m", geo.haversine_distance_m(F.col("_start"), F.col("_end"))
    ).drop("_start", "_end")


def with_straight_line_estimate(
    df: DataFrame,
    stops: DataFrame,
    from_column: str,
    to_column: str,
    speed_mps: float = geo.ASSUMED_SPEED_MPS,
) -> DataFrame:
    """Add ``distance_m`` and the straight-line travel time ``estimate_sec``, which is 0 if the distance is unknown."""
    estimate = geo.straight_line_seconds(F.col("distance_m"), speed_mps)
    return with_distance(df, stops, from_column, to_column).withColumn(
        "estimate_sec", estimate
    )


def find_nearby_pairs(
    stops: DataFrame, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Find all stop pairs (``stop_a`` < ``stop_b``) at most ``radius_m`` apart, with their ``distance_m``.

    Stops are bucketed into a 3D grid with cells just over two radii wide. A stop's search sphere overlaps
    at most two cells per axis, so probing eight cells finds every neighbour anywhere on the globe.
    """
    valid_stops = stops.filter(
        F.col("stop_lat").between(-90, 90) & F.col("stop_lon").between(-180, 180)
    )
    cell_size_m = 2 * radius_m + 1
    grid_coords = {
        name: metres / cell_size_m
        for name, metres in zip(
            "xyz", geo.to_cartesian_m(F.col("position")), strict=True
        )
    }
    grid_positions = get_stop_positions(valid_stops).withColumns(grid_coords)

    axis_indices = [
        [(F.floor(F.col(axis) - 0.5) + offset).alias(axis) for offset in (0, 1)]
        for axis in grid_coords
    ]
    candidate_cells = F.array(*[F.struct(*cell) for cell in product(*axis_indices)])
    probe_stops = grid_positions.select(
        F.col("stop_id").alias("stop_a"),
        F.col("position").alias("from"),
        F.inline(candidate_cells),
    )
    indexed_stops = grid_positions.select(
        F.col("stop_id").alias("stop_b"),
        F.col("position").alias("to"),
        *[F.floor(axis).alias(axis) for axis in grid_coords],
    )
    return (
        salted_join(probe_stops, indexed_stops, list(grid_coords), spread_by="stop_b")
        .filter(F.col("stop_a") < F.col("stop_b"))
        .select(
            "stop_a",
            "stop_b",
            geo.haversine_distance_m(F.col("from"), F.col("to")).alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )
