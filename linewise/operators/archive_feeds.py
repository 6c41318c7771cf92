"""Segments and networks of many zipped feeds, each archive a world of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph.reach import reach_totals
from linewise.operators.graph.router import Router
from linewise.operators.network import PAIR, Network
from linewise.operators.segments import trip_segments
from linewise.relational.combine import changed_rows, union_all
from linewise.relational.ordering import along, preceding
from linewise.runtime.parallel import spread
from linewise.runtime.scratch import materialize
from linewise.sources.archives import offered_tables, typed_table, unpack
from linewise.sources.schemas import TIMETABLE

ARCHIVE = ("archive_id",)

# Of two archives of one feed, the one that is greater in these columns is the newer.
VERSION_ORDER = ("published_at", "archive_id")


def unpack_tables(archives: DataFrame, tables: tuple[str, ...]) -> DataFrame:
    """The chunks of some tables, unpacked once and kept apart so that reading one skips the others."""
    return materialize(unpack(spread(archives), tables), "member")


def archive_segments(chunks: DataFrame) -> DataFrame:
    """The trip segments of every archive."""
    return trip_segments(
        *[typed_table(chunks, table) for table in TIMETABLE], scope=ARCHIVE
    )


def holders_of_timetables(tables: DataFrame, holder: str = "archive_id") -> DataFrame:
    """From one row per holder and ``table_name``, the holders of both tables that segments are made from."""
    counted = (
        tables.filter(F.col("table_name").isin(*TIMETABLE)).groupBy(holder).count()
    )
    return counted.filter(F.col("count") == len(TIMETABLE)).select(holder)


def timetable_versions(archives: DataFrame, chunks: DataFrame) -> DataFrame:
    """The id, feed and publication time of each archive that holds a timetable."""
    complete = holders_of_timetables(offered_tables(chunks))
    return archives.select("feed_name", *VERSION_ORDER).join(complete, "archive_id")


def network_summaries(versions: DataFrame, network: Network) -> DataFrame:
    """Per version, its network's size and the number, mean and longest of its fastest routes.

    With the archive's id in front of every stop id the networks form one graph, routed in a single run.
    """

    def qualified(stop: str) -> Column:
        return F.concat_ws(":", "archive_id", stop)

    edges = materialize(network.edges)
    router = Router.over(
        edges.filter("is_usable").withColumns({end: qualified(end) for end in PAIR})
    )
    reach = reach_totals(
        router, router.cells.links.select(F.col("src").alias("origin")).distinct()
    )
    facts = union_all(
        [
            network.nodes.select("archive_id", F.lit(True).alias("node")),
            edges.select("archive_id", F.lit(True).alias("edge")),
            reach.withColumn(
                "archive_id", F.substring_index("origin", ":", 1).cast("long")
            ),
        ]
    )
    summaries = facts.groupBy("archive_id").agg(
        F.count("node").alias("node_count"),
        F.count("edge").alias("edge_count"),
        F.sum("reached").alias("reachable_pairs"),
        (F.sum("total") / F.sum("reached")).alias("mean_sec"),
        F.max("farthest").alias("max_sec"),
    )
    listed = versions.select("archive_id", "feed_name").join(
        summaries, "archive_id", "left"
    )
    return listed.fillna(0, ["node_count", "edge_count", "reachable_pairs"])


def version_changes(versions: DataFrame, rides: DataFrame) -> DataFrame:
    """The connections that each version ``added``, ``removed`` or ``retimed`` against its feed's version before."""
    predecessor = {"previous_archive_id": preceding("archive_id")}
    ordered = along(materialize(versions), ["feed_name"], VERSION_ORDER, predecessor)
    steps = ordered.filter(F.isnotnull("previous_archive_id")).select(
        "archive_id", "feed_name", "previous_archive_id"
    )
    rides = materialize(rides)
    before = rides.withColumnRenamed("archive_id", "previous_archive_id").join(
        steps, "previous_archive_id"
    )
    changes = changed_rows(before, rides, [*ARCHIVE, *PAIR], ["weight"]).replace(
        "changed", "retimed", ["change_type"]
    )
    return changes.join(steps, "archive_id").select(
        "archive_id",
        *PAIR,
        "feed_name",
        "previous_archive_id",
        "change_type",
        "old_weight",
        "new_weight",
    )
