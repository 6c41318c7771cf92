"""The command line: ``linewise <job> <input> [--output-dir <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linewise.plans import (
    archives,
    end_to_end,
    exports,
    feeds,
    journeys,
    models,
    network,
    quality,
    routes,
    service,
    updates,
)
from linewise.plans.inputs import load_network
from linewise.runtime.session import build_session
from linewise.sources.store import Store
from linewise.sources.tables import read_table
from linewise.streaming.archives import ArchiveLoader
from linewise.streaming.calls import SegmentUpdater, StopMonitor
from linewise.streaming.job import StreamJob, read_stream
from linewise.streaming.requests import DemandCounter, RouteRequestProcessor
from linewise.streaming.updates import CorrectionTracker

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (
        end_to_end,
        feeds,
        exports,
        archives,
        quality,
        network,
        routes,
        journeys,
        service,
        updates,
        models,
    )
    for name in module.__all__
}

# Streaming job name -> (job class, source table, optional loader for its static input).
STREAM_JOBS: dict[
    str, tuple[type[StreamJob], str, Callable[[SparkSession, str], object] | None]
] = {
    "stream_feed_archives": (ArchiveLoader, "feed_archives", None),
    "stream_trip_segments": (
        SegmentUpdater,
        "stop_times",
        partial(read_table, table="trips"),
    ),
    "stream_stop_activity": (
        StopMonitor,
        "stop_times",
        partial(read_table, table="stops"),
    ),
    "stream_stop_time_updates": (CorrectionTracker, "stop_time_updates", None),
    "stream_route_answers": (RouteRequestProcessor, "journey_requests", load_network),
    "stream_request_demand": (
        DemandCounter,
        "journey_requests",
        partial(read_table, table="stops"),
    ),
}

# argparse settings for the additional parameters that batch jobs may accept.
_JOB_OPTIONS = {
    "output_dir": {"help": "where the job writes its tables"},
    "feed_path": {"help": "a CSV folder or ZIP file to take the feed from"},
    "model_dir": {"help": "the folder of a saved duration model"},
    "missing_words": {
        "nargs": "*",
        "metavar": "WORD",
        "help": "field values to treat as missing, such as NA",
    },
    "days_ahead": {
        "type": int,
        "help": "how many service days after its own a request may use",
    },
    "stages": {
        "nargs": "+",
        "choices": end_to_end.STAGES,
        "help": "run only these stages",
    },
    "runs": {
        "type": int,
        "help": "the number of instalments in which to apply the archives",
    },
    "save": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to save the model",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result or show the first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linewise").setLevel(logging.INFO)
    run_job = _run_batch if options.job in BATCH_JOBS else _run_stream
    result_df = run_job(build_session(options.master), options)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in _JOB_OPTIONS and value is not None
    }
    return BATCH_JOBS[options.job](spark, options.input, **job_kwargs)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_class, table, read_static = STREAM_JOBS[options.job]
    static_inputs = [read_static(spark, options.data_dir)] if read_static else []
    job = job_class(Store(spark, options.output_dir), *static_inputs)
    job.start(
        read_stream(spark, options.input, table), options.interval
    ).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linewise", description="Run a transit timetable job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)

    def add_job_parser(
        name: str, job: object, input_help: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.add_argument("input", help=input_help)
        job_parser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        job_parser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets one"
        )
        return job_parser

    for name, job_func in BATCH_JOBS.items():
        job_parser = add_job_parser(name, job_func, "the folder with the input")
        for parameter in list(inspect.signature(job_func).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            is_required = parameter.default is parameter.empty
            job_parser.add_argument(
                flag, required=is_required, **_JOB_OPTIONS[parameter.name]
            )

    for name, (job_class, table, read_static) in STREAM_JOBS.items():
        job_parser = add_job_parser(
            name, job_class, f"the folder in which Parquet files of {table} arrive"
        )
        job_parser.add_argument(
            "--output-dir",
            required=True,
            help="where the job keeps its tables and checkpoint",
        )
        job_parser.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '1 minute'",
        )
        if read_static:
            job_parser.add_argument(
                "--data-dir", required=True, help="the folder with the static tables"
            )
    return parser
