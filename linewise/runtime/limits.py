"""Per-task workload limits.

Each limit is a Spark config setting. Work that exceeds a limit is split across more tasks and
never dropped, so no limit can make a result incomplete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer limit that can be overridden in the session config under ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum rows of one group that a single task may sort or hold.
MAX_GROUP_ROWS = Limit("spark.linewise.maxGroupRows", 250_000)

# Rows per join key that each row is compared with in one task of a many-to-many join.
JOIN_SLICE_ROWS = Limit("spark.linewise.joinSliceRows", 500)

# Block size in bytes for splitting and parsing an archive member.
TEXT_BLOCK_BYTES = Limit("spark.linewise.textBlockBytes", 2 << 20)

# Maximum network edges, and scheduled rides of a day's timetable, held by one search task.
# A task may also load up to 50% more edges from neighbouring cells.
MAX_CELL_EDGES = Limit("spark.linewise.maxCellEdges", 1_000_000)
MAX_CELL_RIDES = Limit("spark.linewise.maxCellRides", 250_000)

# Maximum calls of a trip stored in one row of a cell. Longer trips span multiple rows.
MAX_RUN_CALLS = Limit("spark.linewise.maxRunCalls", 10_000)

# A stop with more links than this is a hub: it borders many cells instead of belonging to one.
HUB_DEGREE_THRESHOLD = Limit("spark.linewise.hubLinks", 64)

# Number of searches that share one copy of a cell.
SEARCHES_PER_TASK = Limit("spark.linewise.searchesPerTask", 256)

# Maximum cell boundaries that a route may cross before the search raises an error.
MAX_SEARCH_PASSES = Limit("spark.linewise.maxSearchPasses", 10_000)
