"""Resumable end-to-end pipeline for cleaning, loading, routing and training."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.plans.feeds import build_store, clean_feed
from linewise.plans.inputs import read_requests
from linewise.plans.models import train_from_store
from linewise.plans.routes import route_from_store
from linewise.relational.combine import union_all
from linewise.sources.csv_feed import read_feed
from linewise.sources.store import Store
from linewise.sources.tables import read_parquet_feed

__all__ = ["run_feed_end_to_end"]

log = logging.getLogger(__name__)

STAGES = ("clean", "load", "route", "train")


def run_feed_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Iterable[str] = STAGES,
    feed_path: str | None = None,
    missing_words: Collection[str] = (),
) -> DataFrame:
    """Clean, load, route and train, skipping stages already completed in ``output_dir``, and return stage metrics.

    Reads the feed from the Parquet tables in ``data_dir``, or from the CSV directory or ZIP file at ``feed_path``
    if given. For CSV input, values in ``missing_words`` are treated as empty fields.
    """
    requested_stages = set(stages)
    if not requested_stages or not requested_stages <= set(STAGES):
        raise ValueError(f"Choose stages from {', '.join(STAGES)}")
    run = FeedRun(Store.at(spark, output_dir), data_dir, feed_path, missing_words)
    return union_all(
        [run.ensure(stage) for stage in STAGES if stage in requested_stages]
    )


@dataclass(frozen=True)
class FeedRun:
    """A pipeline run in which each stage overwrites its own output and returns its metrics.

    Stage metrics are written last and act as a completion marker. A stage without them is rerun from scratch.
    """

    output: Store
    data_dir: str
    feed_path: str | None = None
    missing_words: Collection[str] = ()

    def ensure(self, stage: str) -> DataFrame:
        """Run a stage unless it has already completed, and return its metrics."""
        metrics_store = self.output.section("measures")
        if metrics_store.has(stage):
            log.info("Stage %s has finished before", stage)
            return metrics_store.read(stage)
        metrics = {
            "clean": self.clean,
            "load": self.load,
            "route": self.route,
            "train": self.train,
        }[stage]()
        metrics_map = F.map_from_arrays(
            F.lit(list(metrics)), F.lit([value or 0 for value in metrics.values()])
        )
        metrics_df = self.output.spark.range(0, 1, 1, 1).select(
            F.lit(stage).alias("stage"),
            F.explode(metrics_map.cast("map<string, long>")).alias("measure", "amount"),
        )
        return metrics_store.write(stage, metrics_df)

    def clean(self) -> dict[str, int]:
        """Write the ``cleaned`` CSV files and the ``cleaning_report``."""
        report = self.output.write(
            "cleaning_report", clean_feed(self._feed, self.output.section("cleaned"))
        )
        table_stats = report.groupBy("table_name").agg(
            F.max("row_count").alias("rows"),
            F.count_if("high_missing").alias("high_missing_columns"),
            F.count_if("is_date").alias("date_columns"),
        )
        return (
            table_stats.agg(
                *[F.sum(name).alias(name) for name in table_stats.columns[1:]]
            )
            .first()
            .asDict()
        )

    def load(self) -> dict[str, int]:
        """Write the timetable ``store``."""
        build_store(self._feed, self._store)
        return {
            table: self._store.read(table).count()
            for table in ("stop_times", "trip_segments")
        }

    def route(self) -> dict[str, int]:
        """Route all journey requests and write the results to ``routes``."""
        routes, graph_size = route_from_store(
            self._store, read_requests(self.output.spark, self.data_dir)
        )
        status_aggs = [
            F.count_if(F.col("status") == name).alias(name)
            for name in ("ok", "no_path", "unknown_stop")
        ]
        route_stats = self.output.write("routes", routes).agg(
            *status_aggs, F.sum("total_sec").alias("total_sec")
        )
        return {
            "nodes": graph_size["nodes"],
            "edges": graph_size["edges"],
            **route_stats.first().asDict(),
        }

    def train(self) -> dict[str, int]:
        """Train and write the ``model`` and its ``metrics``."""
        model_store = self.output.section("model")
        metrics = self.output.write(
            "metrics", train_from_store(self._store, save_to=model_store)
        ).first()
        kind_aggs = [
            F.count_if(F.col("kind") == kind).alias(f"{kind}_codes")
            for kind in ("route", "stop")
        ]
        code_counts = model_store.read("codes").agg(*kind_aggs).first()
        return {
            "total_rows": metrics["total_rows"],
            **code_counts.asDict(),
            "trees": metrics["trees"],
        }

    @property
    def _store(self) -> Store:
        return self.output.section("store")

    @cached_property
    def _feed(self) -> Mapping[str, DataFrame]:
        if self.feed_path is None:
            return read_parquet_feed(self.output.spark, self.data_dir)
        return read_feed(self.output.spark, self.feed_path, self.missing_words)
