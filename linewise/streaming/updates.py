"""Stream processing of timetable corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.updates import (
    CALL_KEY,
    as_call_states,
    is_valid_update,
    get_latest_updates,
)
from linewise.runtime.scratch import materialize
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.store import Store
from linewise.streaming.job import BatchLog, StreamJob


class CorrectionTracker(StreamJob):
    """Maintains the latest correction per call in ``call_states`` and quarantines invalid corrections.

    Deletions remain in state as tombstones, so a late-arriving older correction cannot restore a deleted call.
    """

    output_mode = "update"

    def __init__(self, output: Store) -> None:
        super().__init__(output)
        self.quarantine = BatchLog(output.section("quarantine"))
        self.states = KeyedTable(output.section("call_states"), CALL_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Deduplicate updates and keep the latest per call. Each invalid update passes through as its own group."""
        rejected_id = F.when(~is_valid_update(), F.col("update_id")).alias(
            "rejected_id"
        )
        return get_latest_updates(stream.dropDuplicates(["update_id"]), rejected_id)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the corrected calls and quarantine invalid updates."""
        latest_updates = materialize(batch)
        self.quarantine.append(
            latest_updates.filter(~is_valid_update()).drop("update_count"), batch_id
        )
        self.states.update(
            as_call_states(latest_updates.filter(is_valid_update())), revision=batch_id
        )

    def result(self) -> DataFrame:
        """Return one row per corrected call."""
        return self.states.read()
