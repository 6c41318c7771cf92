"""Shared components for streaming jobs: a typed file source, checkpointing, and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linewise.runtime.scratch import scratch_scope
from linewise.sources.schemas import get_schema_ddl
from linewise.sources.store import Store


def read_stream(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID, so a replayed batch overwrites its own partition."""

    folder: Store

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the stored rows."""
        return self.folder.write(f"batch_id={batch_id}", df)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.folder.spark.read.parquet(self.folder.root).drop("batch_id")


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``output``.

    Spark may replay the last batch on restart, so ``store_batch`` must write under the batch ID and
    depend only on earlier batches. Starting a job with the same ``output`` resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, output: Store) -> None:
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including all checkpointed stateful operations."""
        return stream

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without an interval, process the available input and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.output.spark):
                self.store_batch(batch, batch_id)

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.output.path("checkpoint"))
            .foreachBatch(process_batch)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
