"""Represent a graph partitioned into cells, and run blocks of searches within each cell."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linewise.operators.graph.in_cell import (
    GATE,
    LINK,
    SEED,
    TARGET,
    iter_search_blocks,
)
from linewise.relational.combine import with_lookup_hint, salted_join, union_all
from linewise.runtime import limits
from linewise.runtime.parallel import get_task_count
from linewise.runtime.scratch import materialize, materialize_measured

CellFunction = Callable[[pa.Table], pa.Table]

_REPLICA_KEY = ["cell", "copy"]

# Approximate number of blocks, each from a different layer, that share one cell replica.
_BLOCKS_PER_REPLICA = 8

# Each task sorts the replicas for all its blocks, so the task count scales with the block count.
_BLOCKS_PER_TASK = 128

# Cells with at most this many replicas are replicated by the task that reads them.
_SMALL_REPLICA_COUNT = 8

# A search keeps state for every node in its cell, so cells with more nodes than this use smaller blocks.
_NODES_PER_SEARCH = 16_000


@dataclass(frozen=True)
class PartitionedGraph:
    """A graph partitioned into cells.

    ``links`` holds the edges with their ``cell``. If there is a ``layers`` column, an edge is visible only to
    searches in one of those layers, or to all searches if it is null. ``members`` has one row per ``node`` and
    ``cell`` with three flags: ``is_gate`` for a boundary node shared by multiple cells, ``is_dead_end`` if it is
    the cell's only gate, and ``is_closed`` if the cell has no gates. ``node_count`` is the size of the cell,
    or null if all cells are known to be small. A *through cell* has more than one gate. ``margins`` optionally
    holds halo edges, which are replicated into each ``cell`` from other cells.

    If the graph has gates, ``members`` also has ``district``, the district containing the cell, and ``is_entrance``,
    which is true if the node is the only one its district shares with other districts.

    If ``layers_at_once`` is set, the cell function receives all blocks of a replica together and must separate the layers.
    """

    links: DataFrame
    members: DataFrame
    has_gates: bool = False
    has_through_cells: bool = False
    margins: DataFrame | None = None
    layers_at_once: bool = False

    def marked_links(self) -> DataFrame:
        """Return the edges with their cell's ``is_closed`` flag."""
        if not self.has_gates:
            return self.links.withColumn("is_closed", F.lit(True))
        cell_flags = with_lookup_hint(
            *materialize_measured(self.members.select("cell", "is_closed").distinct())
        )
        return self.links.join(cell_flags, "cell")

    def with_links(self, links: DataFrame) -> PartitionedGraph:
        """Return a copy with new edges in ``marked_links`` format, materialized and partitioned by ``is_closed``."""
        return replace(self, links=materialize(links, "is_closed"))

    def narrowed(self, is_closed: bool) -> PartitionedGraph:
        """Prune the edges to closed or open cells only. A no-op unless they are partitioned by ``is_closed``."""
        if "is_closed" not in self.links.columns:
            return self
        return replace(
            self,
            links=self.links.where(F.col("is_closed") == is_closed).drop("is_closed"),
        )

    def reversed(self) -> PartitionedGraph:
        """Return a copy with the same partitioning and every edge reversed."""
        swapped_endpoints = {"src": F.col("dst"), "dst": F.col("src")}
        margins = (
            None
            if self.margins is None
            else self.margins.withColumns(swapped_endpoints)
        )
        return replace(
            self, links=self.links.withColumns(swapped_endpoints), margins=margins
        )

    def widened(self) -> PartitionedGraph:
        """Return the graph with ``margins`` merged into ``links``, for searches that report only gates and targets."""
        return (
            self
            if self.margins is None
            else replace(self, links=self.links.unionByName(self.margins), margins=None)
        )

    def places(self, condition: Column | None = None) -> DataFrame:
        """Return the ``node``, ``cell`` and ``node_count`` of each membership, optionally filtered by ``condition``."""
        members = self.members if condition is None else self.members.where(condition)
        return members.select("node", "cell", "node_count")

    def place(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Join each row to the cell memberships (``places``) of its ``node``."""
        return df.join(self.places(condition), "node")

    def place_widely(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Like ``place``, but salt the join to handle skew when many searches reach a hub shared by many cells."""
        if not self.has_gates:
            return self.place(df, condition)
        return salted_join(df, self.places(condition), ["node"], spread_by="cell")

    def run(
        self,
        cell_func: CellFunction,
        schema: StructType,
        seeds: DataFrame,
        targets: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``cell_func`` to each block of searches assigned to a cell, together with a replica of that cell.

        A cell's block count scales with its searches, so a hot cell is spread over many tasks. Blocks from
        different layers share a replica, so an edge in many layers is not shuffled once per layer.
        """
        spark = seeds.sparkSession
        search_rows = seeds.withColumn("role", F.lit(SEED))
        if targets is not None:
            search_rows = union_all(
                [search_rows, targets.withColumn("role", F.lit(TARGET))]
            )
        workload, block_count = materialize_measured(
            _estimate_cell_workload(search_rows), F.zeroifnull(F.sum("blocks"))
        )
        workload = with_lookup_hint(workload, block_count)
        block_id = F.pmod(F.xxhash64("search"), F.col("blocks"))
        search_rows = search_rows.join(workload, ["cell", "layer"]).withColumn(
            "copy", _replica_for_block(block_id)
        )

        empty_table = to_arrow_schema(schema).empty_table()
        layers_at_once = self.layers_at_once

        def run_blocks(rows: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [cell_func(block) for block in iter_search_blocks(rows, layers_at_once)]
                or [empty_table]
            )

        replicas = union_all([search_rows, self._copies(workload)]).drop(
            "blocks", "copies", "node_count"
        )
        num_partitions = max(get_task_count(spark), block_count // _BLOCKS_PER_TASK)
        return (
            replicas.repartition(num_partitions, *_REPLICA_KEY)
            .groupBy(*_REPLICA_KEY)
            .applyInArrow(run_blocks, schema)
        )

    def _copies(self, workload: DataFrame) -> DataFrame:
        """Replicate the edges and gates of each cell in ``workload`` to every replica whose layers include them."""
        cell_rows = self.links.withColumn("role", F.lit(LINK))
        if self.has_gates:
            cell_rows = union_all(
                [
                    cell_rows,
                    self.places(F.col("is_gate")).withColumn("role", F.lit(GATE)),
                ]
            )
        cell_rows = cell_rows.join(workload.select("cell", "copies").distinct(), "cell")
        # Repartition first so that a single task does not generate all replicas of a hot cell.
        is_hot = F.col("copies") > _SMALL_REPLICA_COUNT
        hot_rows = cell_rows.where(is_hot).repartition(
            get_task_count(workload.sparkSession)
        )
        replicas = (
            cell_rows.where(~is_hot)
            .union(hot_rows)
            .withColumn("copy", _explode_range("copies"))
        )
        if "layers" not in replicas.columns:
            return replicas
        blocks = workload.withColumn("block", _explode_range("blocks")).withColumn(
            "copy", _replica_for_block(F.col("block"))
        )
        replica_layers = blocks.groupBy(*_REPLICA_KEY).agg(
            F.collect_list("layer").alias("served")
        )
        is_needed = F.isnull("layers") | F.arrays_overlap("layers", "served")
        return (
            replicas.join(replica_layers, _REPLICA_KEY).where(is_needed).drop("served")
        )


def _estimate_cell_workload(search_rows: DataFrame) -> DataFrame:
    """Estimate the number of search ``blocks`` per cell and layer, and of replicas (``copies``) shared across layers."""
    load = F.approx_count_distinct("search", 0.15) * F.greatest(
        F.max("node_count") / _NODES_PER_SEARCH, F.lit(1)
    )
    block_count = F.ceil(load / limits.SEARCHES_PER_TASK.of(search_rows.sparkSession))
    window = Window.partitionBy("cell")
    replica_count = F.greatest(
        F.max("blocks").over(window),
        F.ceil(F.sum("blocks").over(window) / _BLOCKS_PER_REPLICA),
    )
    return (
        search_rows.groupBy("cell", "layer")
        .agg(block_count.alias("blocks"))
        .withColumn("copies", replica_count)
    )


def _replica_for_block(block_id: Column) -> Column:
    """Return the replica index for a block. Blocks in the same layer never share a replica."""
    return F.pmod(F.hash("layer") + block_id, F.col("copies"))


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
