"""Helpers for adding columns to a DataFrame, mainly through Arrow UDFs over text columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.arrays import batch_slices

Fields = Mapping[str, "np.ndarray | pa.Array"]

# Batches sent to Python workers are buffered several times in off-heap memory that Spark does not track.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TextFunction:
    """An Arrow UDF that maps a text column, and any extra columns, to named fields of the given Spark ``types``.

    To bound memory use, ``compute`` receives at most ``piece_bytes`` of text per call, or a single longer text.
    Only the UDF's arguments are sent to Python, so Spark can still prune and filter the other columns.
    """

    compute: Callable[..., Fields]
    types: Mapping[str, str]
    piece_bytes: int = 1 << 20

    def __call__(self, text: str, *extra_cols: Column) -> Column:
        """Return the computed fields as a struct column."""

        def apply(*columns: pa.Array) -> pa.Array:
            chunks = batch_slices(byte_sizes(columns[0]), self.piece_bytes)
            results = (
                self.compute(*[column[chunk] for column in columns]) for chunk in chunks
            )
            names = list(self.types)
            return pa.concat_arrays(
                [
                    pa.StructArray.from_arrays([r[name] for name in names], names)
                    for r in results
                ]
            )

        configure_arrow_batch_size(SparkSession.active())
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )
        return F.arrow_udf(apply, schema)(sanitize_utf8(text), *extra_cols)

    def add_to(self, df: DataFrame, text: str, *extra_cols: Column) -> DataFrame:
        """Add each computed field to ``df`` as a column. Spark evaluates the UDF once for all fields."""
        result = self(text, *extra_cols)
        return df.withColumns({name: result[name] for name in self.types})


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size to ``BATCH_BYTES`` unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string, substituting the replacement character for invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back, preserving the columns and their order even if it is empty."""
    df.write.parquet(path, partitionBy=partition_by)
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_names)
