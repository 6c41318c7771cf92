from threading import Barrier
from types import SimpleNamespace

import pytest

from linewise.runtime import files, limits
from linewise.runtime.parallel import run_concurrently, get_small_job_concurrency
from linewise.runtime.scratch import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
    get_checkpoint_dir,
    scratch_scope,
)
from tests.support.inputs import override_limits


def make_stub_session(master, conf):
    """Return a SparkSession stub with the given master and configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_dir_is_read_from_cluster_config():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))


@pytest.mark.parametrize("rows", [0, 5])
def test_materialize_measured_returns_row_count(spark, rows):
    df, row_count = materialize_measured(spark.range(rows))
    assert row_count == df.count() == rows
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = run_concurrently(
            spark,
            lambda num_rows: materialize(spark.range(num_rows)).inputFiles(),
            [1, 2],
        )
    assert not any(
        files.exists(spark, path) for paths in scoped_files.values() for path in paths
    )
    assert outer_df.count() == 1


def test_limit_must_be_positive(spark):
    with override_limits(spark, {limits.MAX_GROUP_ROWS: 0}), pytest.raises(
        ValueError, match="maxGroupRows"
    ):
        limits.MAX_GROUP_ROWS.of(spark)


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    result_df = materialize_with_cleanup(spark, build_result)
    assert result_df.count() == 2
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_small_job_concurrency_scales_with_default_parallelism(spark):
    stub_session = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    barrier = Barrier(24, timeout=30)
    arrival_indices = run_concurrently(
        spark,
        lambda _: barrier.wait(),
        range(24),
        get_small_job_concurrency(stub_session),
    )
    assert sorted(arrival_indices.values()) == list(range(24))
