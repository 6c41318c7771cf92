"""Edge weights based on model predictions instead of minimum scheduled durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.model.forest import DurationModel
from linewise.operators.network import EDGE_KEY
from linewise.runtime.scratch import materialize

MORNING_DEPARTURE_SEC = 28_800


def with_predicted_weights(
    edges: DataFrame,
    segments: DataFrame,
    model: DurationModel,
    start_sec: int = MORNING_DEPARTURE_SEC,
) -> DataFrame:
    """Add ``predicted_sec``: a walk's existing weight, or a ride's predicted duration when departing at ``start_sec``.

    Ride predictions use the edge's route and the minimum ``direction_id`` among the segments of its stop pair.
    """
    directions = (
        segments.groupBy("from_stop_id", "to_stop_id")
        .agg(F.min("direction_id"))
        .toDF(*EDGE_KEY, "direction_id")
    )
    features = edges.join(directions, list(EDGE_KEY), "left").withColumns(
        {
            "from_stop_id": F.col("src"),
            "to_stop_id": F.col("dst"),
            "start_time_sec": F.lit(start_sec),
        }
    )
    weight = F.when(F.col("edge_type") == "travel", F.col("predicted_sec")).otherwise(
        F.col("weight")
    )
    return model.predict(materialize(features)).select(
        *edges.columns, weight.alias("predicted_sec")
    )
