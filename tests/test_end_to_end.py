"""End-to-end pipeline tests using the Python API and the CLI."""

from collections import Counter

import pytest

from linewise import cli
from linewise.plans import feeds_sql, models_sql
from linewise.plans.end_to_end import FeedRun, run_feed_end_to_end
from linewise.sources.store import MissingTableError, Store
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.inputs import monday_timestamp, write_tables, make_zip_bytes
from tests.support.plain_routes import get_reference_route_jobs


def compute_expected_measures(data_dir):
    def count_rows(query):
        return len(run_duckdb_query(data_dir, query))

    report = run_duckdb_query(data_dir, feeds_sql.CLEANING_REPORT)
    reference = get_reference_route_jobs(data_dir)
    routes = list(reference.plan_fastest_routes())
    status_counts = Counter(route[5] for route in routes)
    code_counts = Counter(
        row[0] for row in run_duckdb_query(data_dir, models_sql.CATEGORY_CODES)
    )
    return [
        ("clean", "rows", sum({row[0]: row[2] for row in report}.values())),
        ("clean", "high_missing_columns", sum(row[4] for row in report)),
        ("clean", "date_columns", 3),
        ("load", "stop_times", count_rows("FROM stop_times")),
        ("load", "trip_segments", count_rows(feeds_sql.TRIP_SEGMENTS)),
        ("route", "nodes", len(reference.names)),
        ("route", "edges", len(reference.edges)),
        *[
            ("route", status, status_counts[status])
            for status in ("ok", "no_path", "unknown_stop")
        ],
        ("route", "total_sec", sum(route[7] or 0 for route in routes)),
        ("train", "total_rows", count_rows(feeds_sql.PLAUSIBLE_SEGMENTS)),
        *[("train", f"{kind}_codes", code_counts[kind]) for kind in ("route", "stop")],
        ("train", "trees", 50),
    ]


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, dirty_dir, tmp_path, monkeypatch
):
    original_route = FeedRun.route

    def route_then_interrupt(run):
        original_route(run)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeedRun, "route", route_then_interrupt)
        run_feed_end_to_end(spark, dirty_dir, str(tmp_path))
    completed_files = {
        *tmp_path.glob("store/*/part-*"),
        *tmp_path.glob("cleaned/*_cleaned.csv/part-*"),
    }

    assert_same_rows(
        run_feed_end_to_end(spark, dirty_dir, str(tmp_path)),
        compute_expected_measures(dirty_dir),
    )
    assert len(completed_files) >= 14 and all(path.exists() for path in completed_files)
    assert_same_rows(
        Store(spark, str(tmp_path)).read("routes"),
        get_reference_route_jobs(dirty_dir).plan_fastest_routes(),
    )


@pytest.mark.parametrize("stage", ["route", "train"])
def test_downstream_stages_require_populated_store(spark, dirty_dir, tmp_path, stage):
    with pytest.raises(MissingTableError, match="no table 'trip_segments'"):
        run_feed_end_to_end(spark, dirty_dir, str(tmp_path), stages=[stage])


def test_cli_computes_routes_from_minimal_zip_feed(spark, tmp_path):
    members = {
        "stops.txt": "stop_id,stop_name\n01,Alder\n02,Birch\n",
        "trips.txt": "route_id,trip_id\nR,t\n",
        "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n"
        "t,,8:00:00,01,1\nt,8:02:00,,02,2\n",
    }
    (tmp_path / "feed.zip").write_bytes(make_zip_bytes(members))
    data_dir = write_tables(tmp_path, {"journey_requests": [(1, None, "01", "02")]})
    options = [
        "--feed-path",
        f"{data_dir}/feed.zip",
        "--output-dir",
        f"{data_dir}/out",
        "--stages",
        "load",
        "route",
    ]
    cli.main(["run_feed_end_to_end", data_dir, *options])
    expected_route = (1, "01", "02", "Alder", "Birch", "ok", ["01", "02"], 120, 2.0, 1)
    assert_same_rows(Store(spark, f"{data_dir}/out").read("routes"), [expected_route])


def test_cli_runs_streaming_job_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"stops": [("A",)], "journey_requests": [(1, monday_timestamp(), "A", "B")]},
    )
    options = [
        "--data-dir",
        data_dir,
        "--output-dir",
        f"{data_dir}/out",
        "--result",
        f"{data_dir}/result",
    ]
    cli.main(["stream_request_demand", f"{data_dir}/journey_*.parquet", *options])
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/result"), [("A", monday_timestamp(), 1, 1)]
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {*cli.BATCH_JOBS, *cli.STREAM_JOBS} <= set(capsys.readouterr().out.split())
