"""Tests comparing approximate job results with exact values."""

import pytest

from linewise.plans.feeds_sql import TRIP_SEGMENTS
from linewise.plans.network import approx_stop_betweenness, approx_stop_closeness
from linewise.plans.service import approx_duration_quantiles, approx_trips_per_stop
from tests.support.compare import assert_same_rows, run_duckdb_query, collect_rows
from tests.support.plain_routes import get_reference_route_jobs


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(
    spark, sample_dir
):
    not_null = "route_id IS NOT NULL AND duration_sec IS NOT NULL"
    query = f"SELECT route_id, list_sort(list(duration_sec)) FROM ({TRIP_SEGMENTS}) WHERE {not_null} GROUP BY ALL"
    durations = dict(run_duckdb_query(sample_dir, query))
    estimates = collect_rows(approx_duration_quantiles(spark, sample_dir))
    assert {row[0]: row[1] for row in estimates} == {
        route: len(values) for route, values in durations.items()
    }
    for route, count, *quantiles in estimates:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(durations[route], start=1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_approx_distinct_trip_counts_are_within_five_percent(spark, sample_dir):
    exact = run_duckdb_query(
        sample_dir,
        """SELECT kind, place, count(*), count(DISTINCT trip_id)
           FROM (SELECT unnest(['stop', 'station', 'all']) AS kind, trip_id,
                        unnest([stop_id, coalesce(parent_station, stop_id), 'all']) AS place
                 FROM stop_times LEFT JOIN stops USING (stop_id) WHERE stop_id IS NOT NULL)
           GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(approx_trips_per_stop(spark, sample_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=1
    )


def test_betweenness_is_exact_for_small_components(spark, dirty_dir):
    exact = [
        (stop, *metrics)
        for stop, metrics in get_reference_route_jobs(dirty_dir).betweenness().items()
    ]
    assert_same_rows(approx_stop_betweenness(spark, dirty_dir), exact)


def test_closeness_is_exact_for_small_components(spark, dirty_dir):
    exact = [
        (stop, *metrics)
        for stop, metrics in get_reference_route_jobs(dirty_dir).closeness().items()
    ]
    assert_same_rows(approx_stop_closeness(spark, dirty_dir), exact)
