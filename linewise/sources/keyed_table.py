"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite.

The table is a snapshot followed by numbered change sets, each a plain Parquet directory. A change set
holds the new rows for the keys it modifies, and readers take each key's rows from the latest revision
that contains the key. As a result, update cost is proportional to the changed rows, partially written
directories are never read, and rewriting the same revision is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.relational.combine import split_by_bitmap_filter
from linewise.runtime import files
from linewise.runtime.scratch import materialize
from linewise.sources.store import MissingTableError, Store

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored in ``folder``. A key may have any number of rows, and key columns must not be null.

    After ``max_change_sets`` updates, the next one compacts the table into a snapshot to keep reads fast.
    Directories older than the latest snapshot are no longer read and may be expired by the table's owner.
    """

    folder: Store
    keys: tuple[str, ...]
    max_change_sets: int = 32

    def next_revision(self) -> int:
        """Return the latest committed revision number plus one, or 0 for a new table."""
        active_dirs = self._live_folders(None)
        return _parse_revision(active_dirs[0]) + 1 if active_dirs else 0

    def exists(self, before: int | None = None) -> bool:
        """Return whether any revision has been committed, counting only those below ``before`` if given."""
        return bool(self._live_folders(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was just prior to revision ``before``."""
        active_dirs = self._live_folders(before)
        if not active_dirs:
            raise MissingTableError(
                f"No revision of the table at {self.folder.root} has been written yet"
            )
        paths = [self.folder.path(name) for name in active_dirs]
        rows = self.folder.spark.read.parquet(*paths)
        if len(paths) > 1:
            changes = self.folder.spark.read.schema(rows.schema).parquet(*paths[:-1])
            latest_revisions = changes.groupBy(*self.keys).agg(
                F.max("_revision").alias("_newest")
            )
            is_current = F.col("_newest").isNull() | (
                F.col("_newest") == F.col("_revision")
            )
            candidates, unchanged = split_by_bitmap_filter(rows, changes, self.keys)
            current = (
                candidates.join(latest_revisions, list(self.keys), "left")
                .filter(is_current)
                .select(*rows.columns)
            )
            rows = unchanged.union(current)
        return rows.filter(~F.col("_is_marker")).drop("_revision", "_is_marker")

    def replace(self, rows: DataFrame, revision: int | None = None) -> None:
        """Overwrite the table by writing ``rows`` as a new snapshot."""
        revision = self.next_revision() if revision is None else revision
        self._write(rows.withColumn("_is_marker", F.lit(False)), revision, _SNAPSHOT)

    def update(
        self,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        revision: int | None = None,
    ) -> None:
        """Delete all rows whose keys are in ``rows`` or ``cleared``, then insert ``rows``. Both are read once."""
        revision = self.next_revision() if revision is None else revision
        previous_dirs = self._live_folders(revision)
        changes = rows.withColumn("_is_marker", F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, F.lit(True).alias("_is_marker"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if not previous_dirs:
            self.replace(rows, revision)
        elif len(previous_dirs) > self.max_change_sets:
            changes = materialize(changes)
            unchanged = self.read(revision).join(changes, list(self.keys), "left_anti")
            self.replace(
                changes.filter(~F.col("_is_marker"))
                .drop("_is_marker")
                .unionByName(unchanged),
                revision,
            )
        else:
            self._write(changes, revision, _CHANGES)

    def _write(self, rows: DataFrame, revision: int, kind: str) -> None:
        self.folder.write(
            f"{revision:010d}-{kind}",
            rows.withColumn("_revision", F.lit(revision).cast("long")),
        )

    def _live_folders(self, before: int | None) -> list[str]:
        """List committed revision directories, newest first, up to and including the latest snapshot."""
        active_dirs = []
        for name in reversed(
            files.list_child_names(self.folder.spark, self.folder.root)
        ):
            if (before is None or _parse_revision(name) < before) and self.folder.has(
                name
            ):
                active_dirs.append(name)
                if name.endswith(_SNAPSHOT):
                    break
        return active_dirs


def _parse_revision(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])
