"""Skew-aware window functions that stay parallel when one group holds much of the data.

A Spark window sends each group to a single task. ``along`` first detects groups that are too large
for one task, range-partitions them, runs the window within each range, and combines the results using
one summary row per range. All other groups (usually every group) use a regular window with one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linewise.runtime import limits
from linewise.runtime.scratch import materialize, materialize_measured

# Expected number of rows in the skew detection sample for a group at the size limit.
_SAMPLED_ROWS_AT_LIMIT = 100


@dataclass(frozen=True)
class LeadLag:
    """A column's value in the next or previous row, or its nearest non-null value with ``skip_nulls``."""

    column: str
    forward: bool
    skip_nulls: bool = False

    def over(self, window: WindowSpec) -> Column:
        """Return the expression for a window that covers the whole group."""
        return self._nearest(self.column, self.skip_nulls).over(window)

    def range_summary(self, order: Column) -> Column:
        """Aggregate a range to the boundary value that adjacent ranges need."""
        agg_func = F.min_by if self.forward else F.max_by
        is_eligible = F.col(self.column).isNotNull() if self.skip_nulls else F.lit(True)
        return agg_func(F.struct(self.column), F.when(is_eligible, order))

    def carried(self, summary_col: str, range_window: WindowSpec) -> Column:
        """Return the value carried into a range from the other ranges' summaries."""
        return self._nearest(summary_col, skip_nulls=True).over(range_window)[
            self.column
        ]

    def completed(self, window: WindowSpec, carry: Column) -> Column:
        """Return the expression for a window over one range, falling back to ``carry`` at its boundary."""
        if self.skip_nulls:
            return F.coalesce(self.over(window), carry)
        has_neighbour = self._nearest("true", skip_nulls=False).over(window)
        return F.when(has_neighbour, self.over(window)).otherwise(carry)

    def _nearest(self, value: str, skip_nulls: bool) -> Column:
        return F.expr(
            f"{'lead' if self.forward else 'lag'}({value}) {'IGNORE' if skip_nulls else 'RESPECT'} NULLS"
        )


@dataclass(frozen=True)
class RunningTotal:
    """The inclusive cumulative sum of a non-null column, or the row number if no column is given."""

    column: str | None = None

    def over(self, window: WindowSpec) -> Column:
        """Return the expression for a window that covers the whole group."""
        if self.column is None:
            return F.row_number().over(window).cast("long")
        return F.sum(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def range_summary(self, order: Column) -> Column:
        """Aggregate a range to the subtotal added to all later ranges. The result does not depend on ``order``."""
        return F.count("*") if self.column is None else F.sum(self.column)

    def carried(self, summary_col: str, range_window: WindowSpec) -> Column:
        """Return the total of all preceding ranges."""
        return F.sum(summary_col).over(range_window) - F.col(summary_col)

    def completed(self, window: WindowSpec, carry: Column) -> Column:
        """Return the expression for a window over one range, offset by ``carry``."""
        return self.over(window) + carry


OrderedColumn = LeadLag | RunningTotal


def lead(column: str, skip_nulls: bool = False) -> LeadLag:
    """Return a column spec equivalent to Spark's ``lead``."""
    return LeadLag(column, True, skip_nulls)


def lag(column: str, skip_nulls: bool = False) -> LeadLag:
    """Return a column spec equivalent to Spark's ``lag``."""
    return LeadLag(column, False, skip_nulls)


def row_number() -> RunningTotal:
    """Return a column spec for the 1-based row number within each group."""
    return RunningTotal()


def along(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, OrderedColumn],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add window ``columns``, partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first).

    ``prepare`` may derive row-level columns, including the sort columns. It runs after the shuffle, so
    its cost is spread over all tasks even if the input has few splits. Skew detection makes an extra pass
    over the keys of ``frame``, or over those of ``sized_like``, a cheaper DataFrame with the same groups.
    """
    keys = list(keys)
    limit = limits.MAX_GROUP_ROWS.of(frame.sparkSession)

    def apply_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return prepare(rows.repartition(*keys)).withColumns(
            {name: spec.over(window) for name, spec in columns.items()}
        )

    skewed_keys = large_groups(frame if sized_like is None else sized_like, keys, limit)
    if skewed_keys.isEmpty():
        return apply_window(frame)
    skewed_keys = materialize(skewed_keys)
    skewed_result = _window_by_ranges(
        prepare(frame.join(skewed_keys, keys, "left_semi")), keys, order, columns, limit
    )
    return apply_window(frame.join(skewed_keys, keys, "left_anti")).unionByName(
        skewed_result
    )


def large_groups(frame: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return keys with roughly ``limit`` rows or more. Sampling is enough to choose between two exact methods."""
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sample_counts = frame.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(F.col("count") > limit * fraction).select(*keys)


def _window_by_ranges(
    rows: DataFrame,
    keys: list[str],
    order: Sequence[str],
    columns: Mapping[str, OrderedColumn],
    limit: int,
) -> DataFrame:
    # The tie-breaker lets even identical rows fall into different ranges. Both it and the range ID
    # are nondeterministic, so materialize them before use to keep them stable across task retries.
    rows, row_count = materialize_measured(
        rows.withColumn("_tie", F.monotonically_increasing_id())
    )
    order = [*order, "_tie"]
    partitioned = rows.repartitionByRange(
        max(2, math.ceil(2 * row_count / limit)), *keys, *order
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))

    summaries = partitioned.groupBy(*keys, "_range").agg(
        *[
            spec.range_summary(F.struct(*order)).alias(name)
            for name, spec in columns.items()
        ]
    )
    range_window = Window.partitionBy(*keys).orderBy("_range")
    carry_struct = F.struct(
        *[
            spec.carried(name, range_window).alias(name)
            for name, spec in columns.items()
        ]
    )
    carries = summaries.select(*keys, "_range", carry_struct.alias("_carried"))
    window = Window.partitionBy(*keys, "_range").orderBy(*order)
    result_cols = {
        name: spec.completed(window, F.col("_carried")[name])
        for name, spec in columns.items()
    }
    return (
        partitioned.join(carries, [*keys, "_range"])
        .withColumns(result_cols)
        .drop("_tie", "_range", "_carried")
    )
