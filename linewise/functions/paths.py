"""Column expressions for paths, represented as arrays of stop ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_edges(path: Column) -> Column:
    """Return the consecutive stop pairs of a non-empty path as an array of (``src``, ``dst``) structs."""
    num_edges = F.array_size(path) - 1
    return F.arrays_zip(
        F.slice(path, 1, num_edges).alias("src"),
        F.slice(path, 2, num_edges).alias("dst"),
    )
