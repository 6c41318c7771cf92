"""A directory of named Parquet tables shared between upstream and downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linewise.runtime import files
from linewise.runtime.parallel import run_concurrently
from linewise.runtime.scratch import new_scratch_path


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been committed by an upstream job."""


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target and adds a success marker, regardless of session defaults."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option(files.SUCCESS_MARKER_CONF, "true")
    )


@dataclass(frozen=True)
class Store:
    """Reads and writes tables under ``root``. A table is visible only after its write commits."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None = None) -> Store:
        """Return a store in ``output_dir``, defaulting to a new directory in the cluster's shared scratch space."""
        return cls(spark, output_dir or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return a table's path."""
        return f"{self.root}/{name}"

    def section(self, name: str) -> Store:
        """Return a store rooted at a subdirectory of this one."""
        return Store(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether a table has been committed, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read a table, optionally selecting only the given columns."""
        if not self.has(name):
            raise MissingTableError(
                f"The store at {self.root} has no table '{name}'; run the job that builds it first"
            )
        df = self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        overwrite_writer(df).partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently using ``write``."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def register_views(self) -> list[str]:
        """Register each committed table as a temporary view for ``spark.sql`` and return the view names."""
        names = [
            name
            for name in files.list_child_names(self.spark, self.root)
            if self.has(name)
        ]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names
