"""An indexed, append-only table for looking up the history of a batch's keys without a full scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.relational.combine import union_all
from linewise.runtime import files
from linewise.sources.store import Store


@dataclass(frozen=True)
class KeyedLog:
    """Stores each batch's ``rows`` hash-bucketed by key, with an ``index`` of row counts per key and batch.

    The index uses tiered compaction: the n-th batch merges the last ``fan_in ** k`` batches into one run
    with ``fan_in ** k`` times as many buckets, for the largest k such that ``fan_in ** k`` divides n. This
    keeps runs few and buckets small. The compaction schedule depends only on the batch ID, so replays
    are idempotent. Superseded runs are no longer read and may be expired by the table's owner.
    """

    folder: Store
    key: str
    buckets: int = 16
    fan_in: int = 8

    def append_and_recall(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch and return its distinct keys and their rows from this and all earlier batches."""
        return self.recall(self.append(batch, batch_id), batch_id)

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write and index a batch, and return its stored rows."""
        stored_batch = self._write(f"rows/batch_id={batch_id}", batch, 1).drop("bucket")
        entries = self._entries(stored_batch, batch_id)
        _, span = self._runs(batch_id + 1)[0]
        runs_to_merge = [
            self._read_run(end, entries)
            for end, size in self._runs(batch_id)
            if size < span
        ]
        self._write(
            f"index/{batch_id + 1}",
            union_all([entries, *runs_to_merge]).drop("bucket"),
            span,
        )
        return stored_batch

    def share_of(self, batch_id: int) -> float:
        """Return a stored batch's size as a fraction of the log's total bytes."""
        names = (f"rows/batch_id={batch_id}", "rows")
        batch_bytes, total_bytes = (
            files.size_in_bytes(self.folder.spark, self.folder.path(name))
            for name in names
        )
        return batch_bytes / max(total_bytes, 1)

    def may_exceed(self, batch_id: int, limit: int) -> bool:
        """Return whether any key may have more than ``limit`` rows across a stored batch and all earlier batches.

        Such a key must exceed ``limit`` divided by the batch count in at least one batch. Parquet statistics let Spark
        skip index files with no such entry, so usually no rows are read. A null count is treated as possibly over the limit.
        """
        run_paths = [
            self.folder.path(f"index/{end}") for end, _ in self._runs(batch_id + 1)
        ]
        index = self.folder.spark.read.schema("row_count long").parquet(
            *run_paths, recursiveFileLookup=True
        )
        return (
            index.filter(
                F.isnull("row_count") | (F.col("row_count") > limit // (batch_id + 1))
            ).count()
            > 0
        )

    def recall_all(self, stored_batch: DataFrame, batch_id: int) -> DataFrame:
        """Read all rows up to and including ``batch_id``, using the schema of ``stored_batch``."""
        reader = self.folder.spark.read.schema(
            stored_batch.withColumn("batch_id", F.lit(0).cast("long")).schema
        )
        return (
            reader.parquet(self.folder.path("rows"))
            .filter(F.col("batch_id") <= batch_id)
            .select(*stored_batch.columns)
        )

    def recall(
        self, stored_batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the distinct keys in ``stored_batch`` and their rows from this and all earlier batches."""
        entries = self._entries(stored_batch, batch_id)
        runs = self._runs(batch_id)
        keys = entries.select(self.key)
        candidate_dfs = [stored_batch]
        if runs:
            (bucket_ids,) = keys.agg(F.collect_set(self._bucket(runs[-1][1]))).first()
            index = union_all(
                self._read_run(end, entries).filter(
                    F.col("bucket").isin(
                        {n % (self.buckets * size) for n in bucket_ids}
                    )
                )
                for end, size in runs
            )
            partitions = (
                index.join(keys, self.key, "left_semi")
                .select("batch_id", self._bucket(1))
                .distinct()
                .collect()
            )
            paths = [
                self.folder.path(f"rows/batch_id={prior_batch_id}/bucket={bucket}")
                for prior_batch_id, bucket in partitions
            ]
            candidate_dfs += (
                [self.folder.spark.read.schema(stored_batch.schema).parquet(*paths)]
                if paths
                else []
            )
        return keys, union_all(candidate_dfs).drop("bucket").join(
            keys, self.key, "left_semi"
        )

    def _entries(self, df: DataFrame, batch_id: int) -> DataFrame:
        counts = (
            df.select(self.key)
            .dropna()
            .groupBy(self.key)
            .agg(F.count("*").alias("row_count"))
        )
        return counts.withColumn("batch_id", F.lit(batch_id).cast("long"))

    def _runs(self, batch_count: int) -> list[tuple[int, int]]:
        """Return the runs covering ``batch_count`` batches, newest first, as (exclusive end batch ID, batches spanned)."""
        runs, span = [], 1
        while batch_count:
            while batch_count % (span * self.fan_in) == 0:
                span *= self.fan_in
            runs.append((batch_count, span))
            batch_count -= span
        return runs

    def _bucket(self, span: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets * span))

    def _write(self, name: str, df: DataFrame, span: int) -> DataFrame:
        bucketed = df.withColumn("bucket", self._bucket(span)).hint(
            "rebalance", "bucket"
        )
        # Sorting by key greatly improves compression, both on disk and in downstream shuffles.
        return self.folder.write(
            name, bucketed.sortWithinPartitions("bucket", self.key), "bucket"
        )

    def _read_run(self, end: int, entries: DataFrame) -> DataFrame:
        schema = entries.withColumn("bucket", self._bucket(1)).schema
        return self.folder.spark.read.schema(schema).parquet(
            self.folder.path(f"index/{end}")
        )
